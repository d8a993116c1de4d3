"""Calibration of the runs' probabilities, fitted out of fold.

Each run and fold gets a logistic map of the prediction's log odds (Platt
scaling), fitted to the labelled members of the other folds. Spark reduces a
run to counts over narrow ranges of log odds, whose number is fixed, and the
maps are fitted on those counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.dedupe import latest_predictions
from podium.plans.folds import N_FOLDS, with_id_fold
from podium.session import materialize
from podium.sources.tables import Tables

#: Predictions are held this far from 0 and 1 before their log odds are taken.
MARGIN = 1e-6
#: Ranges for each unit of log odds.
RANGES = 50


def log_odds(pred: Column) -> Column:
    p = F.least(F.greatest(pred, F.lit(MARGIN)), F.lit(1 - MARGIN))
    return F.log(p / (1 - p))


def fit_map(x: np.ndarray, n_pos: np.ndarray, n_neg: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic map with the greatest likelihood.

    The targets are smoothed by one positive and one negative row, so that rows
    of a single class have a solution too. A falling map becomes a level one.
    """
    n, pos, neg = n_pos + n_neg, n_pos.sum(), n_neg.sum()
    target = (n_pos * (pos + 1) / (pos + 2) + n_neg / (neg + 2)) / n
    level = np.array([0.0, np.log((n @ target) / (n @ (1 - target)))])
    loss = lambda w: n @ (np.logaddexp(0, w[0] * x + w[1]) - target * (w[0] * x + w[1]))
    inputs, best = np.stack([x, np.ones_like(x)], axis=1), level
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(inputs @ best)))
        slope = inputs.T @ (n * (p - target))
        step = np.linalg.solve((inputs * (n * p * (1 - p))[:, None]).T @ inputs + 1e-9 * np.eye(2), slope)
        while loss(best - step) > loss(best) and np.abs(step).max() > 1e-12:
            step /= 2
        best = best - step
        if np.abs(step).max() < 1e-10:
            break
    return tuple(map(float, best if best[0] >= 0 else level))


def _fit_run(counts: pd.DataFrame) -> pd.DataFrame:
    """The maps of one run, one for each fold that other folds have rows for."""
    rows = []
    for fold in range(N_FOLDS):
        rest = counts[counts.fold != fold].groupby("range")[["n_pos", "n_neg", "total"]].sum().sort_index()
        if len(rest):
            n_pos, n_neg = rest.n_pos.to_numpy(float), rest.n_neg.to_numpy(float)
            rows.append((counts.run_id.iloc[0], fold, *fit_map(rest.total.to_numpy() / (n_pos + n_neg), n_pos, n_neg)))
    return pd.DataFrame(rows, columns=["run_id", "fold", "slope", "offset"])


def calibrate_predictions_frame(preds: DataFrame, members: DataFrame) -> DataFrame:
    who = with_id_fold(members).select("member_id", "split", "fold", "target")
    rows = materialize(latest_predictions(preds.select("run_id", "member_id", "pred", "written_ts"), require_pred=True)
                       .join(who, "member_id").withColumn("x", log_odds(F.col("pred"))))
    ranges = F.floor(F.col("x") * RANGES).alias("range")
    # The middle of a range stands for its rows, so sums don't depend on their order.
    counts = (rows.filter(F.col("fold").isNotNull() & F.col("target").isNotNull()).groupBy("run_id", "fold", ranges)
              .agg(F.count_if(F.col("target") == 1).alias("n_pos"), F.count_if(F.col("target") != 1).alias("n_neg"))
              .withColumn("total", (F.col("range") + 0.5) / RANGES * (F.col("n_pos") + F.col("n_neg"))))
    maps = counts.groupBy("run_id").applyInPandas(_fit_run, "run_id bigint, fold int, slope double, offset double")
    by_fold = maps.groupBy("run_id").agg(F.map_from_entries(F.collect_list(
        F.struct("fold", F.struct("slope", "offset")))).alias("maps"))

    def corrected(fold: Column) -> Column:
        m = F.try_element_at("maps", fold)
        return F.coalesce(1 / (1 + F.exp(-(m["slope"] * F.col("x") + m["offset"]))), F.col("pred"))

    over_folds = sum((corrected(F.lit(f)) for f in range(N_FOLDS)), F.lit(0.0)) / N_FOLDS
    calibrated = F.when(F.col("maps").isNull(), F.col("pred")).when(F.col("fold").isNull(), over_folds).otherwise(corrected(F.col("fold")))
    return rows.join(by_fold, "run_id", "left").select("run_id", "member_id", "split", "fold", "pred", calibrated.alias("calibrated"))


def calibrate_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Each run's latest predictions beside their calibrated values, for train and test members."""
    t = Tables(spark, base)
    return calibrate_predictions_frame(t.preds, t.members)
