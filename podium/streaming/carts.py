"""Abandoned carts, reported while the activity log streams in.

A cart waits for a purchase of the same product by the same member. Between
batches a small table holds the events of the last two days, which is all that
can still matter. A cart is reported when it leaves that table.

Each cart looks only for the next purchase in the order of time. Many carts and
purchases of one product by one member so cost a sort, not a comparison of every
cart with every purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import clean_action, ts_literal
from podium.operators.dedupe import first_arrivals
from podium.session import materialize
from podium.streaming.jobs import file_stream, run_available
from podium.streaming.sink import AppendSink, KeyedSink

#: Time a member has to buy what is in the cart.
PATIENCE = "INTERVAL 24 HOURS"
#: Rows count up to so long after their event.
MAX_LAG = "INTERVAL 24 HOURS"
#: Later carts aren't reported, since the log ends too soon to settle them.
CARTS_END = "2026-06-28"
SCHEMA = "event_id bigint, member_id bigint, product_id bigint, cart_ts timestamp_ntz, qty int"
RECENT_SCHEMA = "event_id bigint, arrival_ts timestamp_ntz, event_ts timestamp_ntz, member_id bigint, product_id bigint, action string, qty int"


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Carts among ``events`` (each event once) whose product the member didn't buy in time."""
    counted = F.col("member_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("arrival_ts") <= F.col("event_ts") + F.expr(MAX_LAG))
    rows = events.filter(counted & F.col("action").isin("cart", "buy"))
    # Latest first, so that the frame of a cart holds the purchases from its own time on.
    onwards = Window.partitionBy("member_id", "product_id").orderBy(F.col("event_ts").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("bought", F.min(F.when(F.col("action") == "buy", F.col("event_ts"))).over(onwards))
    in_time = F.coalesce(F.col("bought") <= F.col("event_ts") + F.expr(PATIENCE), F.lit(False))
    return rows.filter((F.col("action") == "cart") & ~in_time).select("event_id", "member_id", "product_id", F.col("event_ts").alias("cart_ts"), "qty")


def streaming_abandoned_carts_job(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1, end: str = CARTS_END) -> DataFrame:
    """Append abandoned carts to ``out_dir/carts`` as soon as they are certain.

    After a stop the job goes on from its checkpoint: no cart is lost or
    reported twice."""
    carts = AppendSink(spark, f"{out_dir}/carts", SCHEMA)
    recent = KeyedSink(spark, f"{out_dir}/recent", RECENT_SCHEMA, lambda before, now: now)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if recent.is_committed(batch_id):
            return
        rows = recent.current(before=batch_id).unionByName(batch)
        latest = rows.agg(F.max("arrival_ts").cast("string")).first()[0]
        if latest is None:
            return
        events = materialize(first_arrivals(rows))
        # Rows come in order of arrival. A purchase that still comes and counts is at most MAX_LAG older than the latest row.
        open_from = ts_literal(latest) - F.expr(MAX_LAG) - F.expr(PATIENCE)
        settled = abandoned_carts(events).filter((F.col("cart_ts") < open_from) & (F.col("cart_ts") < ts_literal(end)))
        carts.write(settled, batch_id)
        recent.apply(events.filter(F.col("event_ts") >= open_from), batch_id)

    stream = file_stream(spark, source, "activity", files_per_trigger).withColumn("action", clean_action())
    columns = [c.split()[0] for c in RECENT_SCHEMA.split(", ")]
    run_available(stream.select(*columns), handle, f"{out_dir}/checkpoint")
    return carts.rows()
