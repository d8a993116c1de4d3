"""Keep one row per key: the first arrival of an event, the latest upload of
a prediction.

Both are top-1-per-key problems. They are written as ``row_number() == 1``
over a window partitioned by the key, which Spark plans as a
``WindowGroupLimit``: each task first keeps its own best row per key, so only
survivors cross the shuffle. The key is a near-unique id, so the shuffle is
not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_arrivals(activity: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the delivery with the smallest ``arrival_ts``.

    Rows equal in ``event_id`` and ``arrival_ts`` are copies, so the choice
    among them does not matter. ``columns`` prunes the scan to what the
    caller needs (``event_id`` and ``arrival_ts`` are always read).
    """
    if columns is not None:
        keep = ["event_id", "arrival_ts"] + [c for c in columns if c not in ("event_id", "arrival_ts")]
        activity = activity.select(*keep)
    return top_one_per_key(activity, ["event_id"], [F.col("arrival_ts").asc()])


def first_arrivals_with_copies(activity: DataFrame) -> DataFrame:
    """Every column of the first delivery of each event, plus ``n_copies``,
    the number of rows delivered for it.

    One aggregation computes both: ``min_by`` keeps the earliest row and
    ``count`` the deliveries; both combine partially before the shuffle.
    """
    cols = activity.columns
    row = F.struct(*cols)
    return (activity.groupBy("event_id")
            .agg(F.min_by(row, "arrival_ts").alias("_r"), F.count(F.lit(1)).alias("n_copies"))
            .select(*[F.col("_r")[c].alias(c) for c in cols], "n_copies"))


def latest_predictions(preds: DataFrame, require_pred: bool = False) -> DataFrame:
    """One row per (run_id, member_id): the upload with the greatest ``written_ts``.

    Uploads equal in run, member and time are copies. A null ``pred`` in the
    latest upload stays: it supersedes earlier values. With
    ``require_pred`` such rows are dropped afterwards.
    """
    latest = top_one_per_key(preds, ["run_id", "member_id"], [F.col("written_ts").desc()])
    if require_pred:
        latest = latest.filter(F.col("pred").isNotNull())
    return latest
