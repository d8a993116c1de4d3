"""Ingestion reruns and streaming jobs on small made-up inputs."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from podium.sources.ingest import ingest_activity_files
from podium.sources.tables import SCHEMAS
from podium.streaming import carts, jobs
from podium.streaming.sink import replace_rows


def _activity_rows():
    """A made-up activity log: copies, a redelivery, a row too late, an
    unknown action and a null member."""
    t0 = datetime(2026, 3, 1, 10, 0, 0)
    base = dict(product_id=7, qty=1, amount=5.0, currency="EUR", device="web", session_id="00000000000000aa",
                payload='{"src":"ad","ab":"A","lat_ms":5}')
    rows = []

    def add(eid, member, ev, arr, action):
        rows.append(dict(event_id=eid, member_id=member, event_ts=ev, arrival_ts=arr, action=action, **base))

    add(1, 10, t0, t0 + timedelta(seconds=2), "buy")
    add(1, 10, t0, t0 + timedelta(seconds=2), "buy")             # exact copy
    add(1, 10, t0, t0 + timedelta(hours=30), "buy")              # late redelivery
    add(2, 10, t0 + timedelta(minutes=5), t0 + timedelta(hours=26), " View")  # more than a day late
    add(3, 11, t0 + timedelta(days=1), t0 + timedelta(days=1, seconds=1), "LOGIN")
    add(4, None, t0 + timedelta(days=1), t0 + timedelta(days=1, seconds=3), "view")
    add(5, 11, t0 + timedelta(days=2), t0 + timedelta(days=2, seconds=3), "refund")
    return rows


COLUMNS = [c.split()[0] for c in SCHEMAS["activity"].split(", ")]


def _write_files(spark, rows, folder, n_files):
    """Write the rows in arrival order as ``n_files`` consecutive files."""
    ordered = sorted(rows, key=lambda r: r["arrival_ts"])
    for k in range(n_files):
        chunk = ordered[k * len(ordered) // n_files:(k + 1) * len(ordered) // n_files]
        spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in chunk], SCHEMAS["activity"]).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part={k:04d}"))


def test_ingest_rerun_replaces_dates(spark, tmp_path):
    raw = str(tmp_path / "raw")
    _write_files(spark, _activity_rows(), raw, 1)
    out = str(tmp_path / "out")
    first = ingest_activity_files(spark, f"{raw}/part=*", out).toPandas()
    second = ingest_activity_files(spark, f"{raw}/part=*", out).toPandas()
    assert sorted(first.event_id) == sorted(second.event_id) == [1, 2, 3]
    assert set(second.action) == {"buy", "view", "login"}
    q = spark.read.parquet(f"{out}/quarantine").toPandas()
    assert sorted(q.reason) == ["member_id is null", "unknown action"]


def test_streams_count_each_event_once(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_files(spark, _activity_rows(), src, 3)
    dedup = jobs.streaming_dedupe_job(spark, f"{src}/part=*", str(tmp_path / "d")).toPandas()
    assert sorted(dedup.event_id) == [1, 2, 3, 4, 5]
    first = dedup[dedup.event_id == 1].iloc[0]
    assert first.arrival_ts == datetime(2026, 3, 1, 10, 0, 2)

    totals = jobs.streaming_member_totals_job(spark, f"{src}/part=*", str(tmp_path / "t")).toPandas()
    totals = totals.set_index("member_id")
    assert totals.loc[10, "n_events"] == 2 and totals.loc[10, "n_buy"] == 1
    assert float(totals.loc[10, "spend"]) == 5.0
    assert totals.loc[11, "n_events"] == 1

    hourly = jobs.streaming_hourly_action_counts_job(spark, f"{src}/part=*", str(tmp_path / "h")).toPandas()
    assert sorted(zip(hourly.action, hourly.n_events)) == [("buy", 1), ("login", 1), ("view", 1)]


def test_stream_restart_does_not_double_count(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = _activity_rows()
    _write_files(spark, rows[:3], src + "/a", 1)
    out = str(tmp_path / "t")
    os.makedirs(src + "/live")
    shutil.copytree(src + "/a/part=0000", src + "/live/part=0000")
    jobs.streaming_member_totals_job(spark, f"{src}/live/part=*", out)
    again = jobs.streaming_member_totals_job(spark, f"{src}/live/part=*", out).toPandas()
    assert again.set_index("member_id").loc[10, "n_events"] == 1
    _write_files(spark, rows[3:], src + "/b", 1)
    shutil.copytree(src + "/b/part=0000", src + "/live/part=0001")
    final = jobs.streaming_member_totals_job(spark, f"{src}/live/part=*", out).toPandas().set_index("member_id")
    assert final.loc[10, "n_events"] == 2 and final.loc[11, "n_events"] == 1


def test_late_copies_after_a_restart_are_dropped(spark, tmp_path):
    """The late copy of event 1 and a new event come in after the restart."""
    rows = sorted(_activity_rows(), key=lambda r: r["arrival_ts"])
    source, live, out = str(tmp_path / "all"), tmp_path / "live", str(tmp_path / "out")
    _write_files(spark, rows, source, 2)
    live.mkdir()
    shutil.copytree(f"{source}/part=0000", live / "part=0000")
    first = jobs.streaming_dedupe_job(spark, f"{live}/part=*", out).toPandas()
    shutil.copytree(f"{source}/part=0001", live / "part=0001")
    last = jobs.streaming_dedupe_job(spark, f"{live}/part=*", out).toPandas()
    assert 1 in set(first.event_id) and len(first) < len(last)
    assert sorted(last.event_id) == [1, 2, 3, 4, 5]
    assert last.set_index("event_id").arrival_ts[1] == datetime(2026, 3, 1, 10, 0, 2)


def test_abandoned_carts_over_a_restart(spark, tmp_path):
    """A made-up log in three files; the job runs after the second and again after the last."""
    t0, hour = datetime(2026, 3, 1, 10), timedelta(hours=1)
    rows = []

    def add(eid, member, product, at, action, late=timedelta(seconds=1)):
        rows.append(dict(event_id=eid, member_id=member, product_id=product, event_ts=at, arrival_ts=at + late, action=action, qty=eid, amount=None,
                         currency=None, device=None, session_id="a", payload=None))

    add(1, 10, 7, t0, " CART")  # bought at the last moment
    add(2, 10, 7, t0 + 24 * hour, "buy")
    add(3, 10, 8, t0 + hour, "cart")  # bought a second too late
    add(4, 10, 8, t0 + 25 * hour + timedelta(seconds=1), "buy")
    add(5, 11, 7, t0 + hour, "cart")  # the purchase arrives too late to count
    add(6, 11, 7, t0 + 2 * hour, "buy", 25 * hour)
    add(7, 12, 7, t0 + 2 * hour, "cart")  # delivered again; bought, with the news a day late
    rows.append(rows[-1] | dict(arrival_ts=t0 + 3 * hour))
    add(8, 12, 7, t0 + 3 * hour, "buy", 24 * hour)
    add(9, None, 7, t0, "cart")
    add(10, 13, 7, t0 + 40 * hour, "cart")  # settled only after the restart
    add(11, 13, 7, t0 + 200 * hour, "login")
    add(12, 13, 7, t0 + 201 * hour, "login")
    source, live, out = str(tmp_path / "all"), tmp_path / "live", str(tmp_path / "out")
    _write_files(spark, rows, source, 3)
    live.mkdir()
    for part in (0, 1):
        shutil.copytree(f"{source}/part={part:04d}", live / f"part={part:04d}")
    first = carts.streaming_abandoned_carts_job(spark, f"{live}/part=*", out).toPandas()
    shutil.copytree(f"{source}/part=0002", live / "part=0002")
    last = carts.streaming_abandoned_carts_job(spark, f"{live}/part=*", out).toPandas()
    assert set(first.event_id) < {3, 5, 10}
    assert sorted(last.event_id) == [3, 5, 10] and (last.qty == last.event_id).all()


def test_many_carts_of_one_product_by_one_member(spark):
    """Made-up events: a cart every minute and a purchase every two days. No cart is compared with every purchase."""
    at = F.expr("TIMESTAMP_NTZ'2026-03-01 00:00:00' + make_dt_interval(0, 0, CAST(id AS int), 0)")
    rows = spark.range(5 * 1440).select(F.col("id").alias("event_id"), at.alias("event_ts"), at.alias("arrival_ts"), F.lit(10).alias("member_id"),
                                        F.lit(7).alias("product_id"), F.when(F.col("id") % 2880 == 0, "buy").otherwise("cart").alias("action"), F.lit(1).alias("qty"))
    left = carts.abandoned_carts(rows)
    assert "Join" not in left._jdf.queryExecution().executedPlan().toString()
    ids = {r.event_id for r in left.select("event_id").collect()}
    assert ids == {i for i in range(5 * 1440) if i % 2880 and not (2880 - i % 2880 <= 1440 and i < 5760)}


def test_replacing_rows_reads_a_batch_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "k bigint, action string, n bigint"
    current = spark.createDataFrame([(1, "buy", 5), (2, "buy", 6), (None, "view", 7)], schema)
    batch = spark.createDataFrame([(2, "buy", 8), (3, "cart", 9), (None, "view", 10)], schema).mapInArrow(count, schema)
    rows = replace_rows(["k", "action"])(current, batch).collect()
    assert {tuple(r) for r in rows} == {(1, "buy", 5), (2, "buy", 8), (3, "cart", 9), (None, "view", 10)} and len(rows) == 4
    assert read.value == 3
