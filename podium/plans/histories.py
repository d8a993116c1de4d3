"""Whole purchase and activity histories: event sequences for sequence models,
and how soon buyers come back to a product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import micros
from podium.operators.sequence import BUCKET_US, with_neighbors
from podium.plans.cleaning import catalog
from podium.plans.features import events_before_cutoff
from podium.plans.recommend import buys
from podium.session import materialize
from podium.sources.tables import Tables

#: Events in one piece of a history: what a sequence model reads at once.
PIECE = 256
#: The last day of the log; a wait that is still open then is cut off.
LOG_END = "2026-06-30"


def member_event_sequences_frame(members: DataFrame, activity: DataFrame, piece: int = PIECE, bucket_us: int = BUCKET_US) -> DataFrame:
    """The events known at each member's cutoff, in pieces of ``piece`` events
    counted back from the newest (piece 0), each with its events in order.

    Positions are counted over short spans of time, so a member with a large
    share of all events is spread over many tasks, and no row holds more than
    one piece. A member without events has one empty piece.
    """
    ev = events_before_cutoff(activity, members, ["event_id", "product_id", "amount"], known_at_cutoff=True)
    ev = materialize(ev.select("member_id", "event_id", "event_ts", "action", "product_id", "amount",
                               (micros("cutoff_ts") - micros("event_ts")).alias("us_before")))
    counts = ev.groupBy("member_id").agg(F.count("*").alias("n"))
    placed = with_neighbors(ev, "member_id", "event_ts", "event_id", bucket_us=bucket_us).join(counts, "member_id")
    placed = placed.withColumn("piece", F.floor((F.col("n") - F.col("seq")) / piece).cast("int"))
    events = F.sort_array(F.collect_list(F.struct("seq", "action", "product_id", "amount", "us_before"))).alias("e")
    pieces = placed.groupBy("member_id", "piece").agg(events).select(
        "member_id", "piece", F.size("e").alias("n_events"), F.col("e.action").alias("actions"), F.col("e.product_id").alias("product_ids"),
        F.col("e.amount").alias("amounts"), F.col("e.us_before").alias("us_before"))
    out = members.select("member_id", "split", "target").join(pieces, "member_id", "left")
    empty = lambda name: F.coalesce(name, F.array().cast(pieces.schema[name].dataType)).alias(name)
    return out.select("member_id", F.coalesce("piece", F.lit(0)).alias("piece"), "split", "target", F.coalesce("n_events", F.lit(0)).alias("n_events"),
                      *[empty(c) for c in ("actions", "product_ids", "amounts", "us_before")])


def member_event_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each member's whole history before its cutoff as ordered event sequences."""
    t = Tables(spark, base)
    return member_event_sequences_frame(t.members, t.activity)


def repurchase_curve_frame(activity: DataFrame, products: DataFrame, log_end: str = LOG_END) -> DataFrame:
    """Per category and number of days, the chance of a repeated purchase by
    then (the product-limit estimate, in which open waits count for as long as
    they were watched).

    Waits are counted by length first; the curve is computed on these counts,
    at most one row for each category and day.
    """
    days = buys(activity).filter(F.col("member_id").isNotNull()).join(catalog(products, "category"), "product_id")
    days = days.select("member_id", "category", F.to_date("event_ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("member_id", "category").orderBy("day"))  # at most one row a day
    waits = days.select("category", "day", following.alias("next"))
    counts = waits.groupBy("category", F.datediff(F.coalesce("next", F.to_date(F.lit(log_end))), "day").alias("t")).agg(
        F.count("next").alias("n_repeat"), F.count("*").alias("n"))
    by_length = Window.partitionBy("category").orderBy("t")
    at_risk = F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    repeats = counts.withColumn("n_at_risk", at_risk).filter((F.col("n_repeat") > 0) & (F.col("t") > 0))
    still_waiting = F.product(1 - F.col("n_repeat") / F.col("n_at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return repeats.select("category", "t", "n_at_risk", "n_repeat", (1 - still_waiting).alias("p_repeat"))


def repurchase_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per product category, the chance that a buyer has bought again within so many days."""
    t = Tables(spark, base)
    return repurchase_curve_frame(t.activity, t.products)
