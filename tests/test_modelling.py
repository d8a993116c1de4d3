"""Model jobs on the member feature table. The sample's labels are replaced by
ones made up for the test that follow from the member's plan alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.plans import modelling
from podium.session import materialize


@pytest.fixture(scope="module")
def table(spark, sf001):
    return materialize(modelling.feature_table(spark, sf001))


@pytest.fixture(scope="module")
def by_plan(table):
    return materialize(table.withColumn("target", F.when(F.col("split") == "train", (F.col("plan") == "pro").cast("int"))))


FEATURES = {*modelling.LOG_FEATURES, *modelling.PLAIN_FEATURES, "channel", "plan", "country"}


def test_tree_importance_finds_the_deciding_feature(spark, by_plan):
    got = modelling.gbdt_feature_importance_frame(spark, by_plan).toPandas().sort_values("rank")
    assert set(got.feature) == FEATURES and got["rank"].tolist() == list(range(1, len(got) + 1))
    assert got.feature.iloc[0] == "plan" and got.importance.iloc[0] > 0.9 and got.cv_auc.iloc[0] > 0.99
    assert got.importance.sum() == pytest.approx(1)


def test_permuting_the_deciding_feature_costs_most(spark, by_plan):
    got = modelling.permutation_importance_frame(spark, by_plan).toPandas().set_index("feature")
    assert set(got.index) == FEATURES
    assert got.auc_base.iloc[0] > 0.99 and got.auc_drop.idxmax() == "plan" and got.auc_drop["plan"] > 0.3
    assert got.auc_drop.drop("plan").abs().max() < 0.05


def test_search_ranks_settings_by_their_mean_over_folds(spark, table):
    got = modelling.hyperparameter_search_frame(spark, table, modelling.SEARCH_GRID[1:4:2]).toPandas()
    assert len(got) == 10 and got[got.is_best].setting.nunique() == 1
    means = got.groupby("setting").fold_auc.mean()
    assert got[got.is_best].setting.iloc[0] == means.idxmax()
    assert (got.mean_auc - got.setting.map(means)).abs().max() < 1e-12


def test_adversarial_model_tells_splits_apart_by_features_alone(table):
    dealt = table.withColumn("split", F.when(F.col("plan") == "pro", "test").otherwise("train"))
    got = modelling.adversarial_validation_frame(dealt).toPandas()
    assert len(got) == table.count() and got.p_test.between(0, 1).all()
    assert got[got.split == "test"].p_test.min() > got[got.split == "train"].p_test.max()


def test_segments_are_compact(table):
    got = modelling.kmeans_member_segments_frame(table).toPandas()
    assert len(got) == table.count() and got.segment.between(0, 7).all() and got.segment.nunique() > 4
    # Standardised features have a variance of 1 each around the common mean.
    assert (got.distance ** 2).mean() < 0.5 * len(modelling.SEGMENT_FEATURES)
