"""Sinks for ``foreachBatch`` that stay exactly once under restarts.

Every micro-batch commits its own folder named after the batch id. A batch
replayed after a failure finds its folder committed and is skipped, so a
restart neither loses nor double-counts rows; a folder counts as committed
once Spark's writer has finished it (its ``_SUCCESS`` marker exists).

- :class:`AppendSink` keeps each batch's rows in its folder; the table is
  the union of the committed folders and nothing is ever rewritten.
- :class:`KeyedSink` holds one row per key; each batch writes a new version
  that merges the previous version with the batch's rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.files import exists, list_names


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:09d}"

    def committed(self) -> list[int]:
        found = [re.fullmatch(r"batch=(\d+)", n) for n in list_names(self.spark, self.path)]
        return sorted(int(m.group(1)) for m in found
                      if m and exists(self.spark, f"{self.folder(int(m.group(1)))}/_SUCCESS"))

    def is_committed(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)


class AppendSink(_BatchFolders):
    """Append-only table made of one folder per committed batch."""

    def rows(self) -> DataFrame:
        """All committed rows."""
        ids = self.committed()
        if not ids:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*[self.folder(b) for b in ids])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if not self.is_committed(batch_id):
            rows.write.mode("overwrite").parquet(self.folder(batch_id))


class KeyedSink(_BatchFolders):
    """One row per key; ``merge(previous, batch_rows)`` builds the next version."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        super().__init__(spark, path, schema)
        self.merge = merge

    def current(self, before: int | None = None) -> DataFrame:
        ids = [b for b in self.committed() if before is None or b < before]
        if not ids:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(self.folder(ids[-1]))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self.is_committed(batch_id):
            return
        merged = self.merge(self.current(before=batch_id), rows)
        merged.write.mode("overwrite").parquet(self.folder(batch_id))


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: a batch row replaces the current row with the same key.

    The batch is read once, as each reading runs the stream's last steps, and their state, anew."""
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        rest = F.struct(*[c for c in current.columns if c not in keys])
        rows = [df.select(*keys, rest.alias("rest"), F.lit(new).alias("new")) for df, new in ((current, False), (batch, True))]
        latest = rows[0].unionByName(rows[1]).groupBy(*keys).agg(F.max_by("rest", "new").alias("rest"))
        return latest.select(*keys, "rest.*").select(*current.columns)
    return merge
