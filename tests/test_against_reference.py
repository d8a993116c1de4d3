"""Every job with reference SQL gives the same rows as that SQL, on the
sample tables and on the small table set with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest
from podium.plans import ( features, leaderboard,
                           targets)
from support import check_against_reference


ZONE_JOBS = [
    ("rolling_window_features", features.rolling_window_features, ["event_id"]),
    ("member_feature_table", features.member_feature_table, ["member_id"]),
    ("event_lag_features", features.event_lag_features, ["event_id"]),
    ("team_progress_curve", leaderboard.team_progress_curve, ["team_id", "day"]),
    ("purchase_snapshot_table", targets.purchase_snapshot_table, ["snapshot", "member_id"]),
]


@pytest.mark.parametrize("name,job,keys", ZONE_JOBS, ids=[j[0] for j in ZONE_JOBS])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name, job, keys):
    base = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        check_against_reference(job(spark, base), base, name, keys)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
