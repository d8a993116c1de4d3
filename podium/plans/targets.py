"""What members buy next: targets for a chosen week, a training table of many
weeks, and a model of who buys in the holdout week.

The training table has a row for each member and weekly snapshot. An event
counts for a fixed number of snapshots, which follow from its time, so events
are dealt to snapshots by arithmetic instead of a join on time ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import DAY_MICROS, days_between, micros, sum_money, ts_literal
from podium.plans.features import clean_events, is_action, zero_money
from podium.plans.modelling import logistic
from podium.plans.recommend import HOLDOUT_END, HOLDOUT_START, buys, in_period
from podium.session import materialize
from podium.sources.tables import Tables

FIRST_SNAPSHOT, N_SNAPSHOTS = "2026-02-04", 21
#: Weeks of history behind a snapshot's features.
HISTORY_WEEKS = 4


def member_next_purchase_window_frame(members: DataFrame, activity: DataFrame, start: str = HOLDOUT_START,
                                      end: str = HOLDOUT_END) -> DataFrame:
    first = buys(activity).filter(in_period(start, end)).groupBy("member_id").agg(F.min("event_ts").alias("first_buy_ts"))
    return members.select("member_id", "split", "target").join(first, "member_id", "left").select(
        "member_id", "split", "target", F.col("first_buy_ts").isNotNull().cast("int").alias("buys_in_week"), "first_buy_ts",
        days_between(ts_literal(start), F.col("first_buy_ts")).alias("days_to_buy"))


def member_next_purchase_window(spark: SparkSession, base: str) -> DataFrame:
    """Per member: whether it buys in the holdout week, and how soon."""
    t = Tables(spark, base)
    return member_next_purchase_window_frame(t.members, t.activity)


def purchase_snapshot_table_frame(members: DataFrame, activity: DataFrame, first: str = FIRST_SNAPSHOT,
                                  n_snapshots: int = N_SNAPSHOTS) -> DataFrame:
    week = 7 * DAY_MICROS
    day_of = lambda number: F.date_add(F.to_date(F.lit(first)), (number * 7).cast("int"))
    ev = clean_events(activity, ["arrival_ts", "amount"]).filter(F.col("member_id").isNotNull())
    # The last snapshot up to the event has it in its label, the following ones in their features.
    before = F.floor((micros("event_ts") - micros(ts_literal(first))) / week)
    ev = ev.withColumn("_before", before).withColumn("_number", F.explode(F.sequence("_before", F.col("_before") + HISTORY_WEEKS)))
    ev = ev.filter(F.col("_number").between(0, n_snapshots - 1)).withColumn("snapshot", day_of(F.col("_number")))
    ahead = F.col("_number") == F.col("_before")
    known = ~ahead & (F.col("arrival_ts") < F.col("snapshot").cast("timestamp_ntz"))
    facts = ev.groupBy("snapshot", "member_id").agg(
        F.count_if(known).alias("n_events"), F.count_if(known & is_action("buy")).alias("n_buy"),
        sum_money(F.when(known & is_action("buy"), F.col("amount"))).alias("spend"),
        F.max(F.when(known, F.col("event_ts"))).alias("_last"),
        F.max((ahead & is_action("buy")).cast("int")).alias("label"))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(n_snapshots - 1)))
    rows = members.select("member_id", "joined_ts", numbers.alias("_number")).withColumn("snapshot", day_of(F.col("_number")))
    midnight = F.col("snapshot").cast("timestamp_ntz")
    zero = F.lit(0).cast("bigint")
    return rows.filter(F.col("joined_ts") < midnight).join(facts, ["snapshot", "member_id"], "left").select(
        "snapshot", "member_id", F.coalesce("n_events", zero).alias("n_events"), F.coalesce("n_buy", zero).alias("n_buy"),
        F.coalesce("spend", zero_money()).alias("spend"), days_between(F.col("_last"), midnight).alias("days_since_last"),
        F.coalesce("label", F.lit(0)).alias("label"))


def purchase_snapshot_table(spark: SparkSession, base: str) -> DataFrame:
    """Per weekly snapshot and member: its last four weeks, and whether it buys in the next seven days."""
    t = Tables(spark, base)
    return purchase_snapshot_table_frame(t.members, t.activity)


def next_purchase_model_frame(members: DataFrame, activity: DataFrame) -> DataFrame:
    """A logistic model fitted to the snapshots whose seven days end before the
    holdout week, applied to the snapshot at its start. A member without such
    a snapshot gets the prediction for one without events; with no earlier
    buys, or nothing else, everyone gets the observed rate."""
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    quiet = 7.0 * HISTORY_WEEKS
    inputs = {"events": log("n_events"), "buys": log("n_buy"), "spent": log("spend"),
              "recency": F.log1p(F.coalesce("days_since_last", F.lit(quiet)))}
    table = purchase_snapshot_table_frame(members, activity.filter(F.col("event_ts") < ts_literal(HOLDOUT_START)))
    table = materialize(table.select("snapshot", "member_id", F.col("label").cast("double").alias("label"),
                                     *[c.alias(name) for name, c in inputs.items()]))
    holdout = F.to_date(F.lit(HOLDOUT_START))
    past = table.filter(F.col("snapshot") < holdout)
    rate = past.agg(F.avg("label").alias("rate")).first().rate
    now = members.select("member_id").join(table.filter(F.col("snapshot") == holdout), "member_id", "left")
    now = now.fillna({"events": 0.0, "buys": 0.0, "spent": 0.0}).withColumn("recency", F.coalesce("recency", F.log1p(F.lit(quiet))))
    if rate in (None, 0.0, 1.0):
        return now.select("member_id", F.lit(rate or 0.0).alias("p_buy"))
    assemble = VectorAssembler(inputCols=list(inputs), outputCol="features")
    model = logistic().fit(assemble.transform(past))
    return model.transform(assemble.transform(now)).select("member_id", vector_to_array("probability")[1].alias("p_buy"))


def next_purchase_model(spark: SparkSession, base: str) -> DataFrame:
    """Per member: the probability that it buys in the holdout week, learned from earlier weeks."""
    t = Tables(spark, base)
    return next_purchase_model_frame(t.members, t.activity)
