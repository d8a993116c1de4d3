"""Jobs whose result plain SQL cannot state, checked against brute force,
exact counterparts or the laws they promise."""

from __future__ import annotations

import os
from datetime import datetime
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from podium.plans import encoding, evaluation, folds, modelling, recommend, sketches
from podium.sources.tables import Tables
from support import duckdb_result


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_rank_gauss_is_inverse_normal_of_mid_ranks(spark, sf001, tables):
    got = encoding.rank_gauss(spark, sf001).toPandas().set_index("member_id")["income_g"]
    m = tables.members.select("member_id", "income").toPandas().set_index("member_id")["income"]
    m = m.where(m >= 0)
    r = m.rank(method="average")
    n = m.notna().sum()
    want = ((r - 0.5) / n).map(lambda u: None if pd.isna(u) else NormalDist().inv_cdf(u))
    both = pd.concat([got, want.rename("want")], axis=1)
    assert (both["income_g"].isna() == both["want"].isna()).all()
    ok = both.dropna()
    assert np.allclose(ok["income_g"], ok["want"], atol=1e-9)
    order = pd.concat([m.rename("x"), got], axis=1).dropna().sort_values("x")
    assert (order["income_g"].diff().dropna() >= -1e-12).all()


def test_stratified_sample_keeps_class_counts_and_is_repeatable(spark, sf001, tables):
    s1 = folds.stratified_sample(spark, sf001).toPandas()
    s2 = folds.stratified_sample_frame(tables.members.repartition(5)).toPandas()
    assert sorted(s1.member_id) == sorted(s2.member_id)
    pop = tables.members.filter("split = 'train' AND target IS NOT NULL").groupBy("target").count().toPandas()
    for t, c in zip(pop["target"], pop["count"]):
        assert (s1.target == t).sum() == int(np.floor(0.1 * c + 0.5))
    assert s1.member_id.is_unique


def test_stratified_folds_balanced_within_class(spark, sf001):
    f = folds.stratified_kfold_assign(spark, sf001).toPandas()
    for _, g in f.groupby("target"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_time_series_folds_keep_the_gap(spark, sf001, tables):
    f = folds.time_series_folds(spark, sf001).toPandas()
    cut = tables.members.select("member_id", "cutoff_ts").toPandas()
    f = f.merge(cut, on="member_id")
    for _, g in f.groupby("fold"):
        tr, va = g[g.role == "train"].cutoff_ts, g[g.role == "valid"].cutoff_ts
        if len(tr) and len(va):
            assert (va.min() - tr.max()) >= pd.Timedelta(days=7)


def test_target_encoding_fold_law(spark, tables):
    m = tables.members
    base = encoding.target_encode_oof_frame(m).toPandas().set_index("member_id")
    fold0 = folds.kfold_assign_frame(m).filter("fold = 0").select("member_id", F.lit(True).alias("_f0"))
    flipped = m.join(fold0, "member_id", "left").withColumn(
        "target", F.when(F.col("_f0") & F.col("target").isNotNull(), 1 - F.col("target")).otherwise(F.col("target"))
    ).drop("_f0")
    after = encoding.target_encode_oof_frame(flipped).toPandas().set_index("member_id")
    in0 = base.fold == 0
    assert np.allclose(base.loc[in0, "te"], after.loc[base.index[in0], "te"])


def test_approx_auc_close_to_exact(spark, sf001):
    a = evaluation.approx_auc(spark, sf001).toPandas().set_index("run_id").sort_index()
    e = evaluation.oof_auc_by_run(spark, sf001).toPandas().set_index("run_id").sort_index()
    assert (a.n == e.n).all() and (a.n_pos == e.n_pos).all()
    assert (abs(a.auc_approx - e.auc) <= 0.001).all()


def delong_se(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    v10 = np.array([((p > neg) + 0.5 * (p == neg)).mean() for p in pos])
    v01 = np.array([((pos > n) + 0.5 * (pos == n)).mean() for n in neg])
    return np.sqrt(v10.var(ddof=1) / len(pos) + v01.var(ddof=1) / len(neg))


def test_bootstrap_interval_brackets_auc_and_matches_delong(spark, sf001, tables):
    b = evaluation.bootstrap_auc_interval(spark, sf001).toPandas()
    scored = evaluation.scored_predictions(tables.preds, tables.members).toPandas()
    assert (b.n_resamples >= 200).all()
    for r in b.itertuples():
        s = scored[scored.run_id == r.run_id]
        se = delong_se(s.pred.to_numpy(), s.target.to_numpy())
        assert r.lo <= r.auc <= r.hi
        assert abs(r.lo - (r.auc - 1.96 * se)) <= 0.01
        assert abs(r.hi - (r.auc + 1.96 * se)) <= 0.01


def test_sketches_within_their_error(spark, sf001):
    d = sketches.approx_distinct_members_daily(spark, sf001).toPandas()
    exact = duckdb_result(sf001, """SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT member_id) AS n,
                                    count(*) AS r FROM activity WHERE member_id IS NOT NULL GROUP BY 1""")
    d["event_date"] = pd.to_datetime(d.event_date)
    exact["event_date"] = pd.to_datetime(exact.event_date)
    j = d.merge(exact, on="event_date")
    assert len(j) == len(d) == len(exact)
    assert (abs(j.n_members_est - j.n) <= 0.05 * j.n).all() and (j.n_rows == j.r).all()

    q = sketches.approx_amount_quantiles(spark, sf001).toPandas()
    amounts = duckdb_result(sf001, """
        WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) rn
                                   FROM activity) WHERE rn = 1)
        SELECT upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency, amount FROM ev
        WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'buy' AND amount IS NOT NULL""")
    for r in q.itertuples():
        vals = np.sort(amounts[amounts.currency.isna()].amount if r.currency is None
                       else amounts[amounts.currency == r.currency].amount)
        assert r.n == len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - qq * len(vals))) <= 0.01 * len(vals) + 1


def test_similar_products_against_exact_jaccard(spark, sf001):
    got = recommend.similar_products_approx(spark, sf001).toPandas()
    buys = duckdb_result(sf001, """
        WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) rn
                                   FROM activity) WHERE rn = 1)
        SELECT DISTINCT product_id, member_id FROM ev
        WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'buy'
          AND member_id IS NOT NULL AND product_id IS NOT NULL""")
    sets = {p: set(g.member_id) for p, g in buys.groupby("product_id")}
    sets = {p: s for p, s in sets.items() if len(s) >= 5}
    prods = sorted(sets)
    truth = {}
    for i, a in enumerate(prods):
        for b in prods[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                truth[(a, b)] = inter / len(sets[a] | sets[b])
    listed = {(int(r.product_a), int(r.product_b)): r.jaccard_est for r in got.itertuples()}
    for pair, j in truth.items():
        if j >= 0.6:
            assert pair in listed
    for pair, est in listed.items():
        assert truth.get(pair, 0.0) >= 0.3
        assert abs(est - truth[pair]) <= 0.1


def test_cv_train_predict_quality_and_fold_law(spark, data_root, tables):
    big = Tables(spark, os.path.join(data_root, "sf0.1"))
    table = modelling.feature_table(spark, os.path.join(data_root, "sf0.1"))
    p = modelling.cv_train_predict_frame(table).toPandas()
    t = big.members.select("member_id", "target").toPandas()
    j = p.merge(t, on="member_id")
    j = j[(j.split == "train") & j.target.notna()]
    assert len(j) >= 1000
    order = j.pred.rank(method="average")
    pos = (j.target == 1).sum()
    auc = (order[j.target == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(j) - pos))
    assert auc >= 0.60
    assert p.pred.between(0, 1).all() and p.pred.notna().all()
    assert p[p.split == "test"].fold.isna().all()


def test_prediction_store_is_order_free_and_idempotent(spark, tables, tmp_path):
    from podium.plans.store import PredictionStore, upload_batches

    batches = upload_batches(tables.preds)
    a = PredictionStore(spark, str(tmp_path / "a"))
    for b in batches:
        a.merge(b)
    a.merge(batches[0])
    z = PredictionStore(spark, str(tmp_path / "z"))
    for b in reversed(batches):
        z.merge(b)
    cols = ["run_id", "member_id", "fold", "pred", "written_ts"]
    left = a.current().toPandas().sort_values(cols[:2]).reset_index(drop=True)
    right = z.current().toPandas().sort_values(cols[:2]).reset_index(drop=True)
    pd.testing.assert_frame_equal(left[cols], right[cols])


def test_prediction_store_leaves_other_runs_alone(spark, tmp_path):
    from podium.plans.store import STORE_SCHEMA, PredictionStore

    day = lambda d: datetime(2026, 6, d)
    upload = lambda *rows: spark.createDataFrame(list(rows), STORE_SCHEMA)
    store = PredictionStore(spark, str(tmp_path / "store"))
    store.merge(upload((1, 5, 0, 0.1, day(1)), (2, 5, 0, 0.2, day(1)), (None, 5, 0, 0.3, day(1))))
    current = store.merge(upload((2, 5, 0, 0.4, day(2)), (2, 6, 0, 0.5, day(2)), (None, 5, 0, 0.9, day(1))))
    assert sorted(p.name for p in (tmp_path / "store" / "v=000002").glob("run=*")) == ["run=2", "run=__HIVE_DEFAULT_PARTITION__"]
    assert {(r.run_id, r.member_id): r.pred for r in current.collect() if r.run_id} == {(1, 5): 0.1, (2, 5): 0.4, (2, 6): 0.5}
    assert store.merge(upload()).count() == current.count() == 4
