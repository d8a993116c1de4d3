"""Operators against brute force on small hand-made tables, including a hot
key that holds most rows, ties, nulls and buckets smaller than the data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from podium.operators.cumulative import average_rank, prefix_sums
from podium.operators.metrics import auc_by_group
from podium.operators.sequence import HOUR_US, busy_keys, sums_before, with_neighbors, with_running_sum


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties_and_groups(spark):
    rng = random.Random(3)
    rows = []
    for g in range(3):
        for _ in range(300):
            s = round(rng.random(), 2)  # coarse scores: many ties
            rows.append((g, s, int(rng.random() < s)))
    rows.append((3, 0.5, 1))  # a group with one class only
    df = spark.createDataFrame(rows, "g int, pred double, target int").repartition(7)
    got = {r["g"]: r["auc"] for r in auc_by_group(df, ["g"], ranges=16).collect()}
    for g in range(3):
        sub = [(s, y) for gg, s, y in rows if gg == g]
        assert abs(got[g] - brute_auc([s for s, _ in sub], [y for _, y in sub])) < 1e-12
    assert got[3] is None


def test_prefix_sums_global_order_with_few_buckets(spark):
    rng = random.Random(5)
    vals = [(i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(vals, "id int, v int").withColumn("one", F.lit(1)).repartition(5)
    out = prefix_sums(df, [], [F.col("v"), F.col("id")], ["one"], ranges=4).toPandas()
    order = sorted(vals, key=lambda t: (t[1], t[0]))
    want = {id_: pos for pos, (id_, _) in enumerate(order)}
    assert all(int(r.one_before) == want[int(r.id)] for r in out.itertuples())


def test_average_rank_ties_and_nulls(spark):
    vals = [1.0, 2.0, 2.0, 3.0, None, 3.0, 3.0, 10.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x double")
    out = {r["id"]: r["r"] for r in average_rank(df, [], "x", "r", ranges=2).collect()}
    ranks = pd.Series([v for v in vals if v is not None]).rank(method="average").tolist()
    want = {}
    k = 0
    for i, v in enumerate(vals):
        if v is None:
            want[i] = None
        else:
            want[i] = ranks[k]
            k += 1
    assert out == want


def _events(hot_share: float = 0.6, n: int = 600, seed: int = 11, span_s=10 * 86400):
    """A made-up event log in which member 1 holds most of the rows."""
    rng = random.Random(seed)
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        m = 1 if rng.random() < hot_share else rng.randint(2, 6)
        ts = start + timedelta(seconds=rng.randint(0, span_s))
        if i % 50 == 0 and rows:
            ts = rows[-1][2]  # equal timestamps: ties broken by id
        rows.append((i, m, ts, float(rng.randint(0, 3))))
    return rows


@pytest.mark.parametrize("span_s", [10 * 86400, 3600])  # the second: a busy hour of one member
def test_neighbors_and_running_sum_match_plain_windows(spark, span_s):
    rows = _events(span_s=span_s)
    df = spark.createDataFrame(rows, "event_id long, member_id long, event_ts timestamp_ntz, x double").repartition(4)
    out = with_neighbors(df, "member_id", "event_ts", "event_id", ["x"])
    out = with_running_sum(out, "member_id", ["event_ts", "event_id"], "x", "cum_x").toPandas()
    pdf = pd.DataFrame(rows, columns=["event_id", "member_id", "event_ts", "x"]).sort_values(
        ["member_id", "event_ts", "event_id"])
    pdf["seq"] = pdf.groupby("member_id").cumcount() + 1
    pdf["prev_x"] = pdf.groupby("member_id")["x"].shift(1)
    pdf["next_ts"] = pdf.groupby("member_id")["event_ts"].shift(-1)
    pdf["cum_x"] = pdf.groupby("member_id")["x"].cumsum()
    got = out.set_index("event_id").sort_index()
    want = pdf.set_index("event_id").sort_index()
    assert (got["seq"] == want["seq"]).all()
    assert np.allclose(got["prev_x"].fillna(-1), want["prev_x"].fillna(-1))
    assert (got["next_ts"].fillna(pd.Timestamp(0)) == want["next_ts"].fillna(pd.Timestamp(0))).all()
    assert np.allclose(got["cum_x"], want["cum_x"])


def test_sums_before_matches_brute_force_window(spark):
    rows = _events(n=400)
    df = spark.createDataFrame(rows, "event_id long, member_id long, event_ts timestamp_ntz, x double")
    df = df.withColumn("n", F.lit(1).cast("bigint"))
    out = sums_before(df, "member_id", "event_ts", "event_id", ["n", "x"], {"1d": 24 * HOUR_US}, bucket_us=HOUR_US)
    got = {r["event_id"]: (r["n_1d"], r["x_1d"]) for r in out.collect()}
    for eid, m, ts, _ in rows:
        inside = [x for _, mm, t, x in rows if mm == m and ts - timedelta(days=1) <= t < ts]
        assert got[eid][0] == len(inside)
        assert abs(got[eid][1] - sum(inside)) < 1e-9


def test_sums_before_move_rows_once_and_cut_busy_keys_only(spark):
    df = spark.createDataFrame(_events(n=400), "event_id long, member_id long, event_ts timestamp_ntz, x double")
    plan = sums_before(df, "member_id", "event_ts", "event_id", ["x"], {"1d": 24 * HOUR_US})._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(member_id" in plan and "hashpartitioning(event_id" not in plan
    keys = [(1,)] * 900 + [(None,)] * 500 + [(k,) for k in range(2, 102)]
    assert [r.k for r in busy_keys(spark.createDataFrame(keys, "k long"), "k").collect()] == [1]
