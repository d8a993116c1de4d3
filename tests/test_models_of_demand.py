"""The recommendation and demand models: their laws, and their quality on the sample tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.plans import demand, demand_model, ranking, recommend
from podium.session import materialize
from podium.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.1"))


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


def noisy(activity):
    """The same log for a forecast from 2026-06-24 on: later events gone, others delivered twice and written differently."""
    before = activity.filter("event_ts < '2026-06-24'").withColumn("action", F.concat(F.lit(" "), F.upper("action")))
    return before.unionByName(before.withColumn("arrival_ts", F.expr("arrival_ts + INTERVAL '9' DAY")))


def test_recommendations_beat_the_rules(tables):
    recs = materialize(ranking.recommendation_ranker_frame(tables.activity, tables.products))
    got = recs.toPandas().sort_values(["member_id", "rank"])
    assert (got.groupby("member_id")["rank"].apply(list).map(lambda r: r == list(range(1, 13)))).all()
    assert not got.duplicated(["member_id", "product_id"]).any() and got.score.notna().all()
    assert (got.groupby("member_id").score.diff().dropna() <= 0).all()
    served = recommend.recommend_top12_frame(tables.activity, tables.products)
    assert set(got.member_id) == {r.member_id for r in served.select("member_id").distinct().collect()}
    new = recommend.map_at_12_frame(tables.activity, tables.products, recs=recs).first()
    old = recommend.map_at_12_frame(tables.activity, tables.products).first()
    assert new.n_members == old.n_members >= 300 and new.map12 >= old.map12 + 0.02


def test_recommendations_depend_on_earlier_events_alone(small):
    first = ranking.recommendation_ranker_frame(small.activity, small.products).toPandas()
    again = ranking.recommendation_ranker_frame(noisy(small.activity), small.products).toPandas()
    both = first.merge(again, on=["member_id", "rank"])
    assert len(both) == len(first) == len(again) and np.allclose(both.score_x, both.score_y, atol=1e-6)


def test_recommendations_without_purchases_and_with_a_small_catalog(small):
    views = small.activity.filter(F.lower(F.trim("action")) == "view")
    few = small.products.orderBy("product_id").limit(5)
    got = ranking.recommendation_ranker_frame(views, few).groupBy("member_id").count().toPandas()
    assert len(got) > 0 and (got["count"] == 5).all()
    assert ranking.recommendation_ranker_frame(views.limit(0), few).count() == 0


def test_demand_model_beats_the_seasonal_forecast(tables):
    got = demand_model.demand_forecast_model_frame(tables.activity, tables.products).toPandas()
    base = demand.forecast_baseline_frame(demand.daily_product_demand_frame(tables.activity, tables.products)).toPandas()
    both = got.merge(base, on=["product_id", "day"])
    assert len(both) == len(got) == len(base) == 7 * tables.products.count()
    assert (both.actual_x == both.actual_y).all() and got.forecast.notna().all() and (got.forecast >= 0).all()
    error = lambda f: np.sqrt(((f - both.actual_x) ** 2).mean())
    assert both.actual_x.sum() >= 500 and error(both.forecast_x) <= 0.97 * error(both.forecast_y)


def test_demand_model_depends_on_earlier_events_alone(small):
    first = demand_model.demand_forecast_model_frame(small.activity, small.products).toPandas()
    again = demand_model.demand_forecast_model_frame(noisy(small.activity), small.products).toPandas()
    both = first.merge(again, on=["product_id", "day"])
    assert len(both) == len(first) and np.allclose(both.forecast_x, both.forecast_y, atol=1e-9) and again.actual.sum() == 0
    none = demand_model.demand_forecast_model_frame(small.activity.limit(0), small.products).toPandas()
    assert len(none) == len(first) and (none.forecast == 0).all()


def test_best_sellers_are_added_by_many_tasks(spark, monkeypatch):
    """Members are few bytes; what counts is the rows that they become."""
    monkeypatch.setattr(ranking, "ROWS_OF_A_TASK", 100)
    members = spark.range(50).coalesce(1).select(F.lit(1).alias("before"), F.col("id").alias("member_id"))
    popular = spark.range(70).select(F.lit(1).alias("before"), F.col("id").alias("product_id"), F.col("id").alias("buyers"), F.lit(0).alias("interested"))
    rows = ranking._best_sellers(members, popular)
    assert rows.rdd.getNumPartitions() == 31
    assert rows.count() == 50 * ranking.POPULAR_PRODUCTS and rows.agg(F.min("product_id")).first()[0] == 10
