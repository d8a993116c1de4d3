"""Per-entity event sequences that stay parallel when one entity is huge.

Lag/lead features, running counts and sessions are naturally written as a
window partitioned by the entity. One entity holding a large share of all
events (a house account, a bot) would then land in a single task. Here the
time axis is cut into fixed buckets: the window runs per (entity, bucket),
and what crosses a bucket edge (the last event of the previous bucket, the
first of the next, the count before the bucket) comes from a per-bucket
summary whose size is bounded by entities times buckets. Sums over the time
before each row cut only the busiest entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.clean import micros
from podium.operators.joins import attach_scalars

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
#: Time buckets of sequences: short, so that the busiest hour of an entity is
#: still spread over several tasks.
BUCKET_US = HOUR_US // 6


def _bucket(ts: str, bucket_us: int):
    return F.floor(micros(ts) / F.lit(bucket_us)).cast("bigint")


def with_neighbors(events: DataFrame, key: str, ts: str, tiebreak: str,
                   prev_cols: Sequence[str] = (), bucket_us: int = BUCKET_US) -> DataFrame:
    """Order each ``key``'s rows by (``ts``, ``tiebreak``) and add:

    - ``seq``: the 1-based position,
    - ``prev_ts`` and ``next_ts``: the neighbouring rows' ``ts``,
    - ``prev_<c>`` for each ``c`` in ``prev_cols``.

    The result is partitioned by (key, ``_b``), the time bucket, which stays
    as a column so later windows can reuse the partitioning.
    """
    ev = events.withColumn("_b", _bucket(ts, bucket_us))
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    ev = ev.withColumn("_rn", F.row_number().over(w))
    ev = ev.withColumn("prev_ts", F.lag(ts).over(w)).withColumn("next_ts", F.lead(ts).over(w))
    for c in prev_cols:
        ev = ev.withColumn(f"prev_{c}", F.lag(c).over(w))

    last = F.max(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"),
                          *[F.col(c).alias(c) for c in prev_cols]))
    summary = ev.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"),
                                       F.min(ts).alias("_first_ts"))
    wb = Window.partitionBy(key).orderBy("_b")
    summary = summary.select(
        key, "_b",
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(wb).alias("_prev_last"),
        F.lead("_first_ts").over(wb).alias("_next_first"))

    ev = ev.join(summary, [key, "_b"])
    first_in_bucket = F.col("_rn") == 1
    ev = ev.withColumn("seq", F.col("_before") + F.col("_rn"))
    ev = ev.withColumn("prev_ts", F.when(first_in_bucket, F.col("_prev_last.t")).otherwise(F.col("prev_ts")))
    for c in prev_cols:
        ev = ev.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col(f"_prev_last.{c}"))
                           .otherwise(F.col(f"prev_{c}")))
    ev = ev.withColumn("next_ts", F.coalesce(F.col("next_ts"), F.col("_next_first")))
    return ev.drop("_rn", "_before", "_prev_last", "_next_first")


def with_running_sum(events: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``order``, on the
    bucket column ``_b`` left by :func:`with_neighbors`."""
    w = Window.partitionBy(key, "_b").orderBy(*order)
    ev = events.withColumn("_in", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = ev.groupBy(key, "_b").agg(F.sum(value).alias("_tot"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_b", F.coalesce(F.sum("_tot").over(wb), F.lit(0)).alias("_off"))
    return (ev.join(totals, [key, "_b"])
            .withColumn(out, F.col("_off") + F.col("_in")).drop("_in", "_off"))


def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that alone have over a tenth of the rows of an average shuffle
    partition, so at most ten for each partition."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    counts = attach_scalars(counts, counts.agg(F.sum("_n").alias("_all")))
    return counts.filter(F.col("_n") * F.lit(10 * partitions) > F.col("_all")).select(key)


def sums_before(events: DataFrame, key: str, ts: str, row_id: str, values: Sequence[str],
                lookbacks_us: dict[str, int], bucket_us: int = HOUR_US, carry: Sequence[str] = (),
                busy: DataFrame | None = None) -> DataFrame:
    """For every row and each named lookback ``L``, the sums of ``values``
    over the same key's rows with time in ``[ts - L, ts)``.

    A row's values join the sums at its time and leave those of lookback ``L``
    after ``ts + L``, so each sum is one running total over both. Only the
    history of the ``busy`` keys (default: those of ``events``) is cut into
    time buckets; all other keys need no summary of what crosses an edge.
    Returns ``row_id``, ``key``, the ``carry`` columns and ``<value>_<name>``
    columns; rows without a key or a time are dropped.
    """
    carry = [c for c in carry if c not in (key, row_id)]
    sums = {f"{v}_{name}": (v, name) for name in lookbacks_us for v in values}
    busy = busy_keys(events, key) if busy is None else busy
    rows = events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, row_id, micros(ts).alias("_pos"), *values, *carry)
    rows = rows.join(F.broadcast(busy.select(key, F.lit(True).alias("_busy"))), key, "left")  # a few keys for each partition
    # Each row once as it joins the sums (null), and once for each lookback that it leaves.
    rows = rows.withColumn("_left", F.explode(F.array(F.lit(None).cast("string"), *[F.lit(name) for name in lookbacks_us])))
    joins = F.col("_left").isNull()
    for name, span in lookbacks_us.items():
        rows = rows.withColumn("_pos", F.when(F.col("_left") == name, F.col("_pos") + F.lit(span)).otherwise(F.col("_pos")))
    rows = rows.select(key, "_busy", F.when(F.col("_busy"), F.floor(F.col("_pos") / F.lit(bucket_us))).alias("_b"), "_pos", joins.alias("_joins"),
                       *[F.when(joins, F.col(c)).alias(c) for c in (row_id, *carry)],
                       *[F.when(joins, F.col(v)).when(F.col("_left") == name, -F.col(v)).alias(s) for s, (v, name) in sums.items()])

    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.filter("_busy").groupBy(key, "_b").agg(*[F.sum(s).alias(s) for s in sums])
    totals = totals.select(key, "_b", *[F.sum(s).over(earlier).alias(f"_{s}_off") for s in sums])
    inside = Window.partitionBy(key, "_b").orderBy("_pos").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *[F.sum(s).over(inside).alias(f"_{s}_in") for s in sums]).filter("_joins").join(totals, [key, "_b"], "left")
    return rows.select(row_id, key, *carry, *[(F.coalesce(f"_{s}_off", F.lit(0)) + F.coalesce(f"_{s}_in", F.lit(0))).alias(s) for s in sums])
