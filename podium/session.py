"""Session settings and the shared work folder.

The jobs are written for a large cluster: adaptive query execution re-plans
joins and shuffle sizes at run time, splits skewed join partitions and
coalesces small ones. Time arithmetic uses ``timestamp_ntz`` columns, so the
session time zone only matters for rendering; it is pinned to UTC anyway.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. They are safe defaults on a cluster and on a
# laptop; shuffle partition counts are left to the caller because they
# depend on the data size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of tables that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "podium", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is taken from ``spark.checkpoint.dir`` (or a checkpoint folder already
    set on the context), which on a cluster names a folder every executor can
    reach. When neither is set, a session in one process gets a fresh local
    folder; on a cluster, whose executors could not reach that, it is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            # The context keeps checkpoints in a run folder below the one it
            # was given; tables go next to that folder.
            parent = current.rsplit("/", 1)[0]
            return parent[len("file:"):] if parent.startswith("file:") else parent
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="podium-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a table is read by several later steps: it is computed once,
    later plans start from the files (short lineage, quick to analyse), and a
    lost executor costs a re-read, not a recomputation.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, below the shared work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
