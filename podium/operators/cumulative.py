"""Running sums in a global order without funnelling a group into one task.

A plain ``Window.partitionBy(g).orderBy(v)`` sends every row of a group to a
single task; with a handful of groups (runs, classes, or the whole table)
that is one task per group at any data size. These helpers cut the rows into
ranges of about equal size instead: running sums are taken inside each
(group, range) partition in parallel, and each range adds the total of the
ranges before it, read from a small per-range summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import join_null_safe
from podium.session import materialize


def prefix_sums(df: DataFrame, group: Sequence[str], order: Sequence[Column], sums: Sequence[str],
                ranges: int | None = None, inclusive: bool = False, greatest: Sequence[str] = (),
                bucket: str | None = None) -> DataFrame:
    """Add ``<s>_before`` for each column in ``sums``: its total over the rows
    of the same group that come before this row in ``order``. Columns in
    ``greatest`` get their greatest value over these rows instead, null without any.

    Rows sharing the whole ``order`` key are not distinguished: give each a
    unique key first, or aggregate ties away. With ``inclusive`` the row
    itself is counted too. ``ranges`` defaults to the number of shuffle
    partitions; Spark samples the keys, so outliers don't unbalance them.
    A column ``bucket`` that never falls along ``order`` takes the place of
    these ranges and saves writing the rows.
    """
    if bucket:
        df = df.withColumn("_b", F.col(bucket))
    else:
        ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = df.repartitionByRange(ranges, *[F.col(g) for g in group], *order)
        # Written once: dealing the rows out again might draw other ranges.
        df = materialize(dealt.withColumn("_b", F.spark_partition_id()))
    keys = [*group, "_b"]
    frame_end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    prior = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(*[F.sum(s).alias(f"_{s}_tot") for s in sums], *[F.max(s).alias(f"_{s}_tot") for s in greatest])
    totals = totals.select(*keys, *[F.coalesce(F.sum(f"_{s}_tot").over(prior), F.lit(0)).alias(f"_{s}_off") for s in sums],
                           *[F.max(f"_{s}_tot").over(prior).alias(f"_{s}_off") for s in greatest])
    df = df.select("*", *[F.coalesce(F.sum(s).over(inside), F.lit(0)).alias(f"_{s}_in") for s in sums],
                   *[F.max(s).over(inside).alias(f"_{s}_in") for s in greatest])
    df = join_null_safe(df, totals, keys)
    for s in sums:
        df = df.withColumn(f"{s}_before", F.col(f"_{s}_off") + F.col(f"_{s}_in"))
    for s in greatest:
        df = df.withColumn(f"{s}_before", F.greatest(f"_{s}_off", f"_{s}_in"))
    return df.drop("_b", *[f"_{s}_{end}" for s in (*sums, *greatest) for end in ("in", "off")])


def value_counts_below(df: DataFrame, group: Sequence[str], value: str,
                       ranges: int | None = None) -> DataFrame:
    """Per group and distinct non-null ``value``: ``n_at`` rows holding it,
    ``n_below`` rows holding a smaller value and ``n_total`` rows of the group."""
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("n_at")))
    out = prefix_sums(counts, group, [F.col(value)], ["n_at"], ranges)
    out = out.withColumnRenamed("n_at_before", "n_below")
    if group:
        totals = counts.groupBy(*group).agg(F.sum("n_at").alias("n_total"))
        return join_null_safe(out, totals, list(group))
    total = counts.agg(F.sum("n_at").alias("n_total"))
    return out.withColumn("_k", F.lit(0)).join(total.withColumn("_k", F.lit(0)), "_k").drop("_k")


def average_rank(df: DataFrame, group: Sequence[str], value: str, out: str = "rank",
                 ranges: int | None = None) -> DataFrame:
    """Attach the 1-based rank of ``value`` within its group, ties taking the
    mean of their positions, and ``n``, the group's non-null count. Rows
    with a null value get a null rank."""
    ranks = value_counts_below(df, group, value, ranges).select(
        *group, value,
        (F.col("n_below") + (F.col("n_at") + 1) / 2.0).alias(out),
        F.col("n_total").alias("n"))
    return join_null_safe(df, ranks, [*group, value], "left")
