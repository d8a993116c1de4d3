"""Declared schemas and readers for the contest tables.

Every table is read with its declared schema, so no job pays for schema
inference and a file that drifts from the declared layout fails loudly instead of
silently changing types. Readers return lazy DataFrames: the scan only reads
the columns and row groups the rest of the plan asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "members": (
        "member_id bigint, split string, household_id bigint, joined_ts timestamp_ntz, "
        "cutoff_ts timestamp_ntz, country string, channel string, plan string, "
        "birth_year int, income double, target int"
    ),
    "activity": (
        "event_id bigint, member_id bigint, event_ts timestamp_ntz, arrival_ts timestamp_ntz, "
        "action string, product_id bigint, qty int, amount double, currency string, "
        "device string, session_id string, payload string"
    ),
    "products": (
        "product_id bigint, category string, brand string, price double, "
        "launched_ts timestamp_ntz, title string, description string"
    ),
    "runs": (
        "run_id bigint, model string, random_state int, feature_set string, cv_scheme string, "
        "n_folds int, params string, started_ts timestamp_ntz, notes string"
    ),
    "preds": "run_id bigint, member_id bigint, fold int, pred double, written_ts timestamp_ntz",
    "submissions": (
        "sub_id bigint, team_id bigint, submitted_ts timestamp_ntz, run_id bigint, "
        "description string, status string, public_score double, private_score double, "
        "selected boolean"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table below ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables below one folder: ``Tables(spark, base).members``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
