"""Inputs that the sample tables do not hold, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podium.operators.cumulative import prefix_sums
from podium.plans import cleaning, evaluation, features, leaderboard
from podium.streaming.jobs import full_hour

PREDS = "run_id long, member_id long, fold int, pred double, written_ts timestamp_ntz"
MEMBERS = "member_id long, split string, target int"
NOON = dt.datetime(2026, 6, 1, 12)


def test_prefix_sums_with_an_outlier_ties_and_null_group(spark):
    rows = [(g, i, 1e12 if i == 0 else float(i % 7)) for g in (None, 1, 2) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, id int, v double").withColumn("one", F.lit(1))
    got = {(r.g, r.id): r.one_before for r in prefix_sums(df, ["g"], [F.col("v").desc(), F.col("id")], ["one"], ranges=9).collect()}
    for g in (None, 1, 2):
        order = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[g, r[1]] for r in order] == list(range(400))


def test_auc_of_tiny_predictions(spark):
    rows = [(1, i, 0, (i * 7919 % 1000) * 1e-8, NOON) for i in range(1000)]
    members = [(i, "train", int((i * 7919 % 1000) + (i * 31 % 400) > 700)) for i in range(1000)]
    preds, members = spark.createDataFrame(rows, PREDS), spark.createDataFrame(members, MEMBERS)
    exact = evaluation.oof_auc_by_run_frame(preds, members).first().auc
    assert evaluation.approx_auc_frame(preds, members).first().auc_approx == pytest.approx(exact, abs=1e-3)
    interval = evaluation.bootstrap_auc_interval_frame(preds, members, resamples=200).first()
    assert exact - 0.05 < interval.lo <= exact <= interval.hi < exact + 0.05


def test_interval_beside_a_run_with_one_class(spark):
    rows = [(1, i, 0, i / 40, NOON) for i in range(40)] + [(2, i, 0, i / 40, NOON) for i in range(0, 40, 2)]
    members = spark.createDataFrame([(i, "train", i % 2) for i in range(40)], MEMBERS)
    got = evaluation.bootstrap_auc_interval_frame(spark.createDataFrame(rows, PREDS), members, resamples=50).collect()
    assert [r.run_id for r in got] == [1]


def test_payloads_with_text_behind_an_object(spark):
    payloads = {'{"src":"a"}': True, ' {"src":"a"} ': True, '{"src":"a"} xyz': False, '{"src":"a"}{"b":1}': False, '{"src":"a"},{"b":1}': False,
                '{"src":"a"': False, "[1]": False}
    rows = [(i, NOON, p) for i, p in enumerate(payloads)]
    got = cleaning.parse_payload_frame(spark.createDataFrame(rows, "event_id long, arrival_ts timestamp_ntz, payload string")).collect()
    assert [r.valid for r in sorted(got)] == list(payloads.values())


def test_progress_ends_with_the_contest(spark):
    rows = [(1, dt.datetime(2026, 7, 2), "complete", 0.5), (2, dt.datetime(2026, 6, 30, 23), "complete", 0.6)]
    subs = spark.createDataFrame(rows, "team_id long, submitted_ts timestamp_ntz, status string, public_score double")
    assert [(r.team_id, r.day) for r in leaderboard.team_progress_curve_frame(subs).collect()] == [(2, dt.date(2026, 6, 30))]


def test_full_hour_when_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 5, 250),)], "t timestamp_ntz")
        assert df.select(full_hour("t").alias("h")).first().h == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rolling_windows_of_busy_and_quiet_members(spark):
    day = dt.timedelta(days=1)
    times = {1: [NOON, NOON, NOON + day, NOON + 7 * day, NOON + 7 * day + dt.timedelta(microseconds=1)], 2: [NOON + i * day / 50 for i in range(300)]}
    rows = [(m * 1000 + i, m, t, t, " Buy" if i % 2 else "view", None if i % 3 == 0 else 1.25) for m, ts in times.items() for i, t in enumerate(ts)]
    odd = [(1, None, NOON, NOON, "buy", 5.0), (2, 1, None, NOON, "buy", 5.0), (3, 1, NOON, NOON, "other", 5.0), (4, 1, NOON, NOON, None, 5.0)]
    copies = [(e, m, NOON, NOON + 99 * day, a, 9.0) for e, m, _, _, a, _ in rows[::4]]
    df = spark.createDataFrame(rows + odd + copies, "event_id long, member_id long, event_ts timestamp_ntz, arrival_ts timestamp_ntz, action string, amount double")
    got = {r.event_id: r for r in features.rolling_window_features_frame(df).collect()}
    assert got.keys() == {r[0] for r in rows}
    for event, member, at, *_ in rows:
        before = [r for r in rows if r[1] == member and at - 7 * day <= r[2] < at]
        spent = sum(r[5] or 0 for r in before if r[4] == " Buy")
        assert (got[event].n_24h, got[event].n_7d, float(got[event].buy_amount_7d)) == (sum(r[2] >= at - day for r in before), len(before), spent)
    assert features.rolling_window_features_frame(df.limit(0)).count() == 0
