"""Ingestion of raw activity and member files into clean tables.

Raw files are read with the declared schema. Rows that break a rule go to a
quarantine table together with the reason; they never reach the clean
table. The clean activity table is partitioned by event date and written
with dynamic partition overwrite, so re-running a load replaces the dates it
covers instead of appending to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import ACTIONS, clean_birth_year, clean_country, clean_income, norm_text
from podium.operators.dedupe import first_arrivals
from podium.session import new_output_dir
from podium.sources.tables import SCHEMAS, table_path

ACTIVITY_COLUMNS = [c.split()[0] for c in SCHEMAS["activity"].split(", ")]
MEMBER_COLUMNS = [c.split()[0] for c in SCHEMAS["members"].split(", ")]


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def activity_rejection(df: DataFrame):
    """The first broken rule of an activity row, or null for a valid row."""
    action = norm_text("action")
    return (F.when(F.col("member_id").isNull(), F.lit("member_id is null"))
            .when(action.isNull() | ~action.isin(ACTIONS), F.lit("unknown action")))


def split_activity(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, quarantined rows with ``reason``)."""
    tagged = raw.withColumn("reason", activity_rejection(raw))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    clean = first_arrivals(valid).withColumn("action", norm_text("action"))
    clean = clean.select(*ACTIVITY_COLUMNS, F.to_date("event_ts").alias("event_date"))
    return clean, quarantine


def ingest_activity_files(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Load raw activity files into ``out_dir/events`` (partitioned by
    event_date) and ``out_dir/quarantine``; returns the clean table.

    Spark deals the dates to writers by size: a busy date is split, quiet
    ones share a task.
    """
    clean, quarantine = split_activity(read_raw(spark, raw_path, "activity"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    (clean.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(f"{out_dir}/events"))
    return spark.read.parquet(f"{out_dir}/events").select(*ACTIVITY_COLUMNS, "event_date")


def ingest_activity(spark: SparkSession, base: str) -> DataFrame:
    """Validate, quarantine, deduplicate and write the activity log; returns the clean events."""
    return ingest_activity_files(spark, table_path(base, "activity"), new_output_dir(spark, "ingest_activity"))


def member_rejection(df: DataFrame):
    split, target = F.col("split"), F.col("target")
    return (F.when(split.isNull() | ~split.isin("train", "test"), F.lit("unknown split"))
            .when((split == "train") & (target.isNull() | ~target.isin(0, 1)), F.lit("train target not 0 or 1"))
            .when((split == "test") & target.isNotNull(), F.lit("test target present"))
            .when(F.col("joined_ts") > F.col("cutoff_ts"), F.lit("joined after cutoff")))


def split_members(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = raw.withColumn("reason", member_rejection(raw))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    clean = valid.withColumn("country", clean_country()).withColumn("channel", norm_text("channel")) \
        .withColumn("birth_year", clean_birth_year()).withColumn("income", clean_income())
    return clean.select(*MEMBER_COLUMNS), quarantine


def ingest_members_files(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    clean, quarantine = split_members(read_raw(spark, raw_path, "members"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out_dir}/members")
    return spark.read.parquet(f"{out_dir}/members")


def ingest_members(spark: SparkSession, base: str) -> DataFrame:
    """Validate, quarantine and standardise the member table; returns the clean members."""
    return ingest_members_files(spark, table_path(base, "members"), new_output_dir(spark, "ingest_members"))
