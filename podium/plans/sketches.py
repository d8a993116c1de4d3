"""Approximate aggregates with bounded state: distinct counts by
HyperLogLog++ and quantiles by Greenwald-Khanna summaries, both built into
Spark and merged partially before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import clean_action, strip
from podium.operators.dedupe import first_arrivals
from podium.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch; 5% error is
# then about five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_daily_frame(activity: DataFrame) -> DataFrame:
    a = activity.filter(F.col("member_id").isNotNull()).select(F.to_date("event_ts").alias("event_date"), "member_id")
    return a.groupBy("event_date").agg(
        F.approx_count_distinct("member_id", DISTINCT_RSD).cast("double").alias("n_members_est"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_members_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active members per day, with exact row counts."""
    return approx_distinct_members_daily_frame(Tables(spark, base).activity)


def approx_amount_quantiles_frame(activity: DataFrame) -> DataFrame:
    ev = first_arrivals(activity, ["action", "amount", "currency"])
    ev = ev.filter((clean_action() == "buy") & F.col("amount").isNotNull())
    ev = ev.select(F.upper(strip("currency")).alias("currency"), "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = ev.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of buy amounts per currency."""
    return approx_amount_quantiles_frame(Tables(spark, base).activity)
