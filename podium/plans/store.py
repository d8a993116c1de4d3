"""A prediction store holding one current prediction per (run, member).

Uploads are merged into the store; the upload with the latest
``written_ts`` wins, exact copies count once and a null prediction in the
latest upload replaces earlier values. Because the winner of every key is
decided by ``written_ts`` alone, merging the same upload again changes
nothing and the order of the uploads does not matter.

Each merge writes a new version folder that holds only the runs of its upload,
one folder each; the current table is every run's newest folder. Runs without
new predictions are neither read nor written, and no folder is ever rewritten,
so a failed merge leaves the current table intact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.dedupe import latest_predictions
from podium.session import new_output_dir
from podium.sources.files import exists, list_names
from podium.sources.tables import SCHEMAS, Tables

STORE_SCHEMA = SCHEMAS["preds"]
STORE_COLUMNS = ["run_id", "member_id", "fold", "pred", "written_ts"]


class PredictionStore:
    """Versioned store table keyed by run_id and member_id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _version_path(self, version: int) -> str:
        return f"{self.path.rstrip('/')}/v={version:06d}"

    def _versions(self) -> list[int]:
        found = [re.fullmatch(r"v=(\d+)", name) for name in list_names(self.spark, self.path)]
        return sorted(int(m.group(1)) for m in found
                      if m and exists(self.spark, f"{self._version_path(int(m.group(1)))}/_SUCCESS"))

    def _run_folders(self) -> dict[str, str]:
        """The newest folder of each run."""
        return {name: f"{self._version_path(version)}/{name}" for version in self._versions()
                for name in list_names(self.spark, self._version_path(version)) if name.startswith("run=")}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(*folders)

    def current(self) -> DataFrame:
        return self._read(list(self._run_folders().values()))

    def merge(self, upload: DataFrame) -> DataFrame:
        """Merge one upload and return the new current table."""
        versions, folders = self._versions(), self._run_folders()
        nxt = (versions[-1] + 1) if versions else 1
        runs = [r.run_id for r in upload.select("run_id").distinct().collect()]  # few, whatever the number of predictions
        touched = ["run=" + ("__HIVE_DEFAULT_PARTITION__" if run is None else str(run)) for run in runs]
        before = self._read([folders[name] for name in touched if name in folders])
        merged = latest_predictions(before.unionByName(upload.select(*STORE_COLUMNS))).withColumn("run", F.col("run_id"))
        # Few files for each run, and several tasks for a large one.
        merged.hint("rebalance", F.col("run")).write.partitionBy("run").mode("error").parquet(self._version_path(nxt))
        return self.current()


def upload_batches(preds: DataFrame, n_batches: int = 3) -> list[DataFrame]:
    """Split the uploads into batches by upload day, so they can be merged
    one after another (days are dealt round-robin, not in order, which also
    exercises order independence)."""
    day = F.datediff(F.to_date("written_ts"), F.lit("2026-01-01"))
    return [preds.filter(F.pmod(day, F.lit(n_batches)) == k) for k in range(n_batches)]


def prediction_store_upsert_frame(spark: SparkSession, preds: DataFrame, path: str | None = None) -> DataFrame:
    store = PredictionStore(spark, path or new_output_dir(spark, "prediction_store"))
    out = store.current()
    for batch in upload_batches(preds):
        out = store.merge(batch)
    return out.select(*STORE_COLUMNS)


def prediction_store_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge all prediction uploads, in batches, into a fresh store and return it."""
    return prediction_store_upsert_frame(spark, Tables(spark, base).preds)
