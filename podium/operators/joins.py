"""Join helpers for what the planner cannot know.

Spark's planner already broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution,
re-decides from run-time sizes and splits skewed partitions of shuffle joins.
The helpers here only cover the cases the planner cannot know about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast; its size is fixed by construction.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps the left key columns."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
