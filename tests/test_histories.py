"""Event sequences and learned factors, against plain counts over the sample tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from podium.functions.clean import clean_action
from podium.operators.dedupe import first_arrivals
from podium.plans import factors, histories
from podium.plans.recommend import HOLDOUT_START, buys
from podium.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_hold_each_known_event_once_in_order(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    events = first_arrivals(t.activity).withColumn("action", clean_action()).toPandas()
    members = t.members.toPandas().set_index("member_id")
    events = events[events.action.notna() & events.member_id.isin(members.index)]
    cutoff = events.member_id.map(members.cutoff_ts)
    events = events.assign(before=(cutoff - events.event_ts).dt.total_seconds())[(events.event_ts < cutoff) & (events.arrival_ts < cutoff)]
    want = {m: g.sort_values(["event_ts", "event_id"]) for m, g in events.groupby("member_id")}

    got = histories.member_event_sequences_frame(t.members, t.activity, piece=7).toPandas()
    assert not got.duplicated(["member_id", "piece"]).any() and set(got.member_id) == set(members.index)
    assert (got.n_events[got.piece > 0] > 0).all() and got.n_events.max() == 7
    for member, pieces in got.sort_values("piece", ascending=False).groupby("member_id", sort=False):
        assert list(pieces.piece) == list(range(len(pieces)))[::-1] and (pieces.n_events.iloc[1:] == 7).all() | (len(pieces) == 1)
        joined = {c: [v for row in pieces[c] for v in row] for c in ("actions", "product_ids", "amounts", "us_before")}
        if member not in want:
            assert joined["actions"] == [] and list(pieces.n_events) == [0]
            continue
        g = want[member]
        assert joined["actions"] == list(g.action)
        np.testing.assert_allclose(np.array(joined["us_before"]) / 1e6, g.before, atol=1e-5)
        np.testing.assert_array_equal(np.array(joined["amounts"], float), g.amount.to_numpy(float))
        np.testing.assert_array_equal(np.array(joined["product_ids"], float), g.product_id.to_numpy(float))


def test_factors_rank_later_purchases_high(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    got = factors.interaction_factors_frame(t.activity, t.products).toPandas()
    sides = {kind: g.reset_index(drop=True) for kind, g in got.groupby("kind")}
    assert not got.duplicated(["kind", "id"]).any()
    members, products = (np.vstack(sides[k].factors) for k in ("member", "product"))
    assert members.shape[1] == products.shape[1] <= 128 and np.isfinite(members).all() and np.isfinite(products).all()
    places = {k: {i: n for n, i in enumerate(sides[k].id)} for k in sides}
    later = buys(t.activity).filter(f"event_ts >= '{HOLDOUT_START}' AND event_ts < '2026-07-01'").select("member_id", "product_id").distinct().toPandas()
    later = later[later.member_id.isin(places["member"]) & later.product_id.isin(places["product"])]
    assert later.member_id.nunique() >= 300

    def share(member: int, product: int) -> float:
        scores = products @ members[places["member"][member]]
        own = scores[places["product"][product]]
        return ((scores < own).sum() + ((scores == own).sum() - 1) / 2) / (len(scores) - 1)

    shares = later.assign(share=[share(m, p) for m, p in zip(later.member_id, later.product_id)]).groupby("member_id").share.mean()
    assert shares.mean() >= 0.75, shares.mean()


def test_no_interactions_give_no_factors(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    assert factors.interaction_factors_frame(t.activity.limit(0), t.products).count() == 0
