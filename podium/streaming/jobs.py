"""Structured Streaming jobs over the activity log and the submission log.

Sources are folders of Parquet files read with the declared schema, in file
order, a bounded number of files per micro-batch. Spark's own state recognises
redeliveries (see :mod:`podium.streaming.state`), so no batch reads earlier
events again. ``foreachBatch`` only writes, into a batch-versioned sink (see
:mod:`podium.streaming.sink`). Progress is checkpointed: a stopped and restarted
job neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import clean_action, micros, seconds_between, sum_money
from podium.plans.leaderboard import global_rank
from podium.sources.tables import SCHEMAS
from podium.streaming.sink import AppendSink, KeyedSink, replace_rows
from podium.streaming.state import first_deliveries, state_on_disk

TOTALS_SCHEMA = "member_id bigint, n_events bigint, n_buy bigint, spend decimal(18,2), last_event_ts timestamp_ntz"
HOURLY_SCHEMA = "window_start timestamp_ntz, action string, n_events bigint"
STANDINGS_STATE_SCHEMA = ("team_id bigint, best struct<k: double, ts: timestamp_ntz, id: bigint, score: double>, "
                          "n_complete bigint")
MAX_LAG_S = 24 * 3600


def file_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything currently in the source, batch by batch, then stop.
    The handler gets the rows that are new or changed with each batch."""
    with state_on_disk(stream.sparkSession):
        q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode("update")
             .trigger(availableNow=True).start())
        q.awaitTermination()


# ------------------------------------------------------------------ dedupe


def streaming_dedupe_job(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Emit each activity event once, as first delivered, to ``out_dir/events``."""
    events = AppendSink(spark, f"{out_dir}/events", SCHEMAS["activity"])
    stream = file_stream(spark, source, "activity", files_per_trigger)
    run_available(first_deliveries(stream), events.write, f"{out_dir}/checkpoint")
    return events.rows()


# ------------------------------------------------------------ member totals


def add_totals(current: DataFrame, batch: DataFrame) -> DataFrame:
    both = current.unionByName(batch)
    return both.groupBy("member_id").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_buy").alias("n_buy"),
        F.sum("spend").cast("decimal(18,2)").alias("spend"), F.max("last_event_ts").alias("last_event_ts"))


def member_deltas(events: DataFrame) -> DataFrame:
    ev = events.withColumn("action", clean_action()).filter(F.col("action").isNotNull()
                                                            & F.col("member_id").isNotNull())
    buy = F.col("action") == "buy"
    return ev.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(buy).alias("n_buy"),
        F.coalesce(sum_money(F.when(buy, F.col("amount"))), F.lit(0).cast("decimal(18,2)")).alias("spend"),
        F.max("event_ts").alias("last_event_ts"))


def streaming_member_totals_job(spark: SparkSession, source: str, out_dir: str,
                                files_per_trigger: int = 1) -> DataFrame:
    """Keep per-member running totals in the keyed table ``out_dir/member_totals``."""
    totals = KeyedSink(spark, f"{out_dir}/member_totals", TOTALS_SCHEMA, add_totals)
    stream = file_stream(spark, source, "activity", files_per_trigger)
    new = first_deliveries(stream.select("event_id", "arrival_ts", "event_ts", "member_id", "action", "amount"))
    run_available(new, lambda batch, batch_id: totals.apply(member_deltas(batch), batch_id), f"{out_dir}/checkpoint")
    return totals.current()


# ------------------------------------------------------------ hourly counts


def full_hour(ts: str) -> Column:
    """``ts`` cut down to the hour, whatever the session's time zone."""
    return F.expr(f"{ts} - make_dt_interval(0, 0, minute({ts}), extract(SECOND FROM {ts}))")


def hourly_action_counts(activity: DataFrame, max_lag_s: int = MAX_LAG_S) -> DataFrame:
    """Events of the stream ``activity`` per hour of event time and action.

    Only rows at most ``max_lag_s`` late count. A copy that still counts comes
    within that time of the event, so the state forgets an event once arrivals are
    twice as far on. (An event stamped more than ``max_lag_s`` ahead of its arrival
    has copies that count for longer; these count again.)
    """
    # Watermarks need a point in time. Arrivals come in order, so none is behind the watermark.
    rows = activity.select("event_id", "event_ts", "arrival_ts", clean_action().alias("action"), F.timestamp_micros(micros("arrival_ts")).alias("at"))
    rows = rows.withWatermark("at", f"{max_lag_s} seconds")
    valid = rows.filter(F.col("action").isNotNull() & (seconds_between("event_ts", "arrival_ts") <= max_lag_s))
    once = valid.dropDuplicatesWithinWatermark(["event_id"])
    return once.groupBy(full_hour("event_ts").alias("window_start"), "action").agg(F.count("*").alias("n_events"))


def streaming_hourly_action_counts_job(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1,
                                       max_lag_s: int = MAX_LAG_S) -> DataFrame:
    """Keep counts by hour and action in the keyed table ``out_dir/hourly_counts``,
    each event once and without rows that arrive more than a day after it.

    A row of the table is final once arrivals are a day past the end of its hour.
    """
    counts = KeyedSink(spark, f"{out_dir}/hourly_counts", HOURLY_SCHEMA, replace_rows(["window_start", "action"]))
    stream = file_stream(spark, source, "activity", files_per_trigger)
    run_available(hourly_action_counts(stream, max_lag_s), counts.apply, f"{out_dir}/checkpoint")
    return counts.current()


# -------------------------------------------------------------- leaderboard


def merge_standings(current: DataFrame, batch: DataFrame) -> DataFrame:
    return current.unionByName(batch).groupBy("team_id").agg(
        F.min("best").alias("best"), F.sum("n_complete").alias("n_complete"))


def standings_from_state(state: DataFrame) -> DataFrame:
    teams = state.select("team_id", F.col("best.score").alias("best_public"), F.col("best.id").alias("best_sub_id"),
                         F.col("best.ts").alias("best_ts"), "n_complete")
    return global_rank(teams, "best_public", "best_ts", "best_sub_id", "public_rank")


def streaming_leaderboard_job(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Maintain the public leaderboard from the submission stream.

    Per team the sink keeps the best counted submission (by score, then
    earliest time, then id) and the count; ranks are computed when the
    standings are read.
    """
    state = KeyedSink(spark, f"{out_dir}/team_state", STANDINGS_STATE_SCHEMA, merge_standings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.filter((F.col("status") == "complete") & F.col("public_score").isNotNull())
        best = F.min(F.struct((-F.col("public_score")).alias("k"), F.col("submitted_ts").alias("ts"),
                              F.col("sub_id").alias("id"), F.col("public_score").alias("score")))
        delta = counted.groupBy("team_id").agg(best.alias("best"), F.count(F.lit(1)).alias("n_complete"))
        state.apply(delta, batch_id)

    run_available(file_stream(spark, source, "submissions", files_per_trigger), handle, f"{out_dir}/checkpoint")
    return standings_from_state(state.current())
