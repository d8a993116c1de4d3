"""Calibration and the purchase model: their laws and their quality on the sample tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.plans import calibration, evaluation, targets
from podium.plans.folds import id_fold
from podium.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.1"))


@pytest.fixture(scope="module")
def calibrated(tables):
    return calibration.calibrate_predictions_frame(tables.preds, tables.members).toPandas()


def test_calibration_rises_with_the_prediction_and_fits_the_labels(tables, calibrated):
    assert calibrated.calibrated.between(0, 1).all()
    ordered = calibrated.fillna({"fold": -1}).sort_values(["run_id", "fold", "pred"])
    assert (ordered.groupby(["run_id", "fold"]).calibrated.diff().dropna() >= -1e-15).all()
    scored = evaluation.scored_predictions(tables.preds, tables.members).select("run_id", "member_id", "target").toPandas()
    both = scored.merge(calibrated, on=["run_id", "member_id"])
    assert len(both) == len(scored)

    def loss(p, y):
        p = p.clip(1e-15, 1 - 1e-15)
        return -np.where(y == 1, np.log(p), np.log(1 - p)).mean()

    for _, run in both.groupby("run_id"):
        assert loss(run.calibrated, run.target) <= loss(run.pred, run.target) + 0.005
        assert abs(run.calibrated.mean() - run.target.mean()) < 0.01


def test_a_folds_own_targets_do_not_matter(tables, calibrated):
    own = (id_fold() == 2) & F.col("target").isNotNull()
    changed = tables.members.withColumn("target", F.when(own, 1 - F.col("target")).otherwise(F.col("target")))
    other = calibration.calibrate_predictions_frame(tables.preds, changed).toPandas()
    both = calibrated.merge(other, on=["run_id", "member_id"])
    same = both.calibrated_x == both.calibrated_y
    assert same[both.fold_x == 2].all() and not same[both.fold_x == 1].all()


def test_without_labels_predictions_stay(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    got = calibration.calibrate_predictions_frame(t.preds, t.members.withColumn("target", F.lit(None).cast("int")))
    assert got.count() > 0 and got.filter("calibrated != pred").count() == 0


def test_purchase_model_ranks_buyers_first_and_ignores_the_holdout_week(tables):
    got = targets.next_purchase_model_frame(tables.members, tables.activity).toPandas()
    truth = targets.member_next_purchase_window_frame(tables.members, tables.activity).toPandas()
    both = truth.merge(got, on="member_id")
    assert len(both) == len(truth) == len(got) and both.p_buy.between(0, 1).all()
    bought = both.buys_in_week == 1
    ranks = both.p_buy.rank()
    auc = (ranks[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / (bought.sum() * (~bought).sum())
    assert auc >= 0.70, auc
    assert abs(both.p_buy.mean() / bought.mean() - 1) < 0.25
    earlier = tables.activity.filter("event_ts < '2026-06-24'")
    again = targets.next_purchase_model_frame(tables.members, earlier).toPandas()
    both = got.merge(again, on="member_id")
    assert np.allclose(both.p_buy_x, both.p_buy_y, atol=1e-6)


def test_purchase_model_without_events(tables):
    got = targets.next_purchase_model_frame(tables.members, tables.activity.limit(0))
    assert got.filter("p_buy = 0").count() == tables.members.count()
