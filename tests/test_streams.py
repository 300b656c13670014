"""Streams over change files: batch boundaries, late rows, replays and restarts must not
change the final answer, which must equal the batch reduction of the whole feed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import cdc, mart, staging
from marketlake.operators.silver import partition_date
from marketlake.plans import streams
from marketlake.plans.base import Staged
from marketlake.sources import bronze as bz
from marketlake.sources import fs
from marketlake.streaming import batches, counts, land, live_mart, upsert
from marketlake.tables import read_table, utc_instant

SCHEMA = ("op string, extracted_at timestamp, change_seq bigint, order_id string, customer_id string, "
          "order_status string, order_purchase_timestamp date, order_approved_at date, "
          "order_delivered_carrier_date date, order_delivered_customer_date date, "
          "order_estimated_delivery_date date")
T0 = dt.datetime(2023, 1, 1, 10, 0, 0)
# The feed's file layout: capture time as zone-less microseconds holding UTC wall-clock time.
FEED_ARROW = pa.schema([("op", pa.string()), ("extracted_at", pa.timestamp("us")), ("change_seq", pa.int64()),
                        ("order_id", pa.string()), ("customer_id", pa.string()), ("order_status", pa.string())]
                       + [(c, pa.date32()) for c in ("order_purchase_timestamp", "order_approved_at",
                                                     "order_delivered_carrier_date", "order_delivered_customer_date",
                                                     "order_estimated_delivery_date")])


def change(op, hour, seq, key, value):
    return (op, T0 + dt.timedelta(hours=hour), seq, key, "c", value, None, None, None, None, None)


# Made-up change feed for the test. Arrival order. Key 2's update (captured at hour 2) arrives after its delete (hour 3);
# key 4's two updates share a capture time and arrive in reverse sequence order; key 5's
# insert is replayed later.
ARRIVALS = [
    [change("I", 1, 1, "k1", "a"), change("I", 1, 3, "k2", "a"), change("I", 1, 6, "k3", "a")],
    [change("U", 2, 2, "k1", "b"), change("D", 3, 5, "k2", "a"), change("D", 2, 7, "k3", "a")],
    [change("U", 2, 4, "k2", "b"), change("I", 3, 8, "k3", "c"), change("U", 2, 10, "k4", "y")],
    [change("U", 2, 9, "k4", "x"), change("I", 1, 11, "k5", "a")],
    [change("I", 1, 11, "k5", "a"), change("U", 2, 2, "k1", "b")],
]


@pytest.fixture()
def feed(spark):
    """Write the arrivals as one Parquet file per batch; returns (folder, writer of batch i)."""
    folder = tempfile.mkdtemp(prefix="feed-")

    def write(i):
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in ARRIVALS[i]], schema=FEED_ARROW)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder, write


def _snapshot(spark):
    return spark.createDataFrame([("k0", "c", "snap", None, None, None, None, None),
                                  ("k1", "c", "snap", None, None, None, None, None)],
                                 "order_id string, customer_id string, order_status string, order_purchase_timestamp date, "
                                 "order_approved_at date, order_delivered_carrier_date date, "
                                 "order_delivered_customer_date date, order_estimated_delivery_date date")


def _stream(spark, folder):
    return land.change_stream(spark, folder, max_files_per_trigger=1)


def _finish(q):
    q.awaitTermination()
    assert q.exception() is None


def test_batch_reduction_matches_hand_answer(spark):
    changes = spark.createDataFrame([r for batch in ARRIVALS for r in batch], SCHEMA)
    cur = {r.order_id: r.order_status for r in cdc.cdc_current(_snapshot(spark), changes).collect()}
    assert cur == {"k0": "snap", "k1": "b", "k3": "c", "k4": "y", "k5": "a"}


def test_upsert_stream_survives_restarts(spark, feed):
    folder, write = feed
    run = tempfile.mkdtemp(prefix="upsert-")
    expected = None
    for i in range(len(ARRIVALS)):
        write(i)
        # A fresh start from the same checkpoint after every file: a stop and restart.
        _finish(upsert.cdc_apply(_stream(spark, folder), _snapshot(spark), f"{run}/state", f"{run}/ckpt"))
    got = {r.order_id: r.order_status for r in upsert.latest_orders(spark, f"{run}/state").collect()}
    changes = spark.createDataFrame([r for batch in ARRIVALS for r in batch], SCHEMA)
    expected = {r.order_id: r.order_status for r in cdc.cdc_current(_snapshot(spark), changes).collect()}
    assert got == expected


def test_replayed_batch_is_not_applied_twice(spark):
    run = tempfile.mkdtemp(prefix="replay-")
    gen = upsert.open_feed(_snapshot(spark), f"{run}/state")
    assert upsert.open_feed(_snapshot(spark), f"{run}/state") == gen
    batch = spark.createDataFrame(ARRIVALS[0], SCHEMA)
    assert bz.bronze_append_batch(spark, batch, gen, 0)
    assert not bz.bronze_append_batch(spark, batch, gen, 0)


def test_landing_keeps_every_row_once_across_restarts(spark, feed):
    folder, write = feed
    run = tempfile.mkdtemp(prefix="land-")
    gens = bz.bronze_snapshot(spark, {"shop_orders": _snapshot(spark)}, f"{run}/bronze", T0)
    gen = gens["shop_orders"]
    for i in range(len(ARRIVALS)):
        write(i)
        _finish(land.cdc_land(_stream(spark, folder), gen, bz.checkpoint_for(gen, "land")))
        _finish(land.cdc_land(_stream(spark, folder), gen, bz.checkpoint_for(gen, "land")))
    rows = bz.read_bronze(spark, f"{run}/bronze", "shop_orders").where("change_seq <> -1")
    assert rows.count() == sum(len(b) for b in ARRIVALS)
    assert sorted(r.change_seq for r in rows.collect()) == sorted(r[2] for b in ARRIVALS for r in b)
    assert bz.read_bronze(spark, f"{run}/bronze", "shop_orders").where("change_seq = -1").count() == 2


def test_hourly_counts_take_late_rows_and_skip_replays(spark, feed):
    folder, write = feed
    run = tempfile.mkdtemp(prefix="hourly-")
    for i in range(len(ARRIVALS)):
        write(i)
        _finish(counts.status_changes_per_hour(_stream(spark, folder), f"{run}/out", f"{run}/ckpt"))
    got = {(r.window_start.hour, r.op): r.changes for r in counts.read_hourly_counts(spark, f"{run}/out").collect()}
    distinct = {r[2]: r for b in ARRIVALS for r in b}.values()
    expected = {}
    for r in distinct:
        key = (r[1].hour, r[0])
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_live_status_counts_follow_the_current_table(spark, feed):
    folder, write = feed
    run = tempfile.mkdtemp(prefix="counts-")
    for i in range(len(ARRIVALS)):
        write(i)
        _finish(counts.current_status_counts(_stream(spark, folder), _snapshot(spark), f"{run}/state",
                                             f"{run}/counts", f"{run}/ckpt"))
    got = {r.order_status: r.orders for r in counts.read_status_counts(spark, f"{run}/counts").collect()}
    assert got == {"snap": 1, "b": 1, "c": 1, "y": 1, "a": 1}


def test_capture_times_are_utc_instants_in_any_session_zone(spark, feed):
    from marketlake.tables import utc_instant
    folder, write = feed
    write(0)
    raw = spark.read.parquet(folder)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        micros = raw.select(F.unix_micros(utc_instant("extracted_at", raw.schema["extracted_at"].dataType))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int((T0 + dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_a_feed_of_several_files_gives_the_same_orders(spark, sf001, tmp_path):
    for name in ("shop_orders", "order_changes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    whole, parts = (streams.cdc_apply_stream(spark, root) for root in (sf001, str(tmp_path)))
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty() and not whole.isEmpty()


def test_small_files_appear_whole_or_not_at_all(spark, tmp_path):
    fs.write_text(spark, f"{tmp_path}/a.json", "one")
    with pytest.raises(FileExistsError):
        fs.write_text(spark, f"{tmp_path}/a.json", "two")
    assert fs.read_text(spark, f"{tmp_path}/a.json") == "one"
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["a.json"]


def test_utc_times_survive_a_repeated_local_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2022-11-06 05:30:00'), (TIMESTAMP_NTZ'2022-11-06 06:30:00') AS t(at)")
        seconds = [r[0] for r in times.select(utc_instant("at", times.schema["at"].dataType).cast("long")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(seconds) == [1667712600, 1667716200]


def test_part_of_a_batch_is_not_read_and_its_retry_adds_nothing_twice(spark, sf001, tmp_path):
    orders = {"shop_orders": read_table(spark, sf001, "shop_orders").limit(5)}
    changes = read_table(spark, sf001, "order_changes").limit(40).coalesce(1)
    gen = bz.bronze_snapshot(spark, orders, str(tmp_path), dt.datetime(2018, 1, 1))["shop_orders"]
    bz.bronze_write(changes, gen, "batch-000000000000")
    (tmp_path / "shop_orders" / gen.rsplit("/", 1)[1] / "batch-000000000000" / "_SUCCESS").unlink()
    assert bz.read_bronze(spark, str(tmp_path), "shop_orders").count() == 5
    assert bz.bronze_append_batch(spark, changes, gen, 0)
    assert not bz.bronze_append_batch(spark, changes, gen, 0)
    assert bz.read_bronze(spark, str(tmp_path), "shop_orders").count() == 45


def test_landing_after_a_reload_brings_no_old_changes_back(spark, sf001, tmp_path):
    orders = {"shop_orders": read_table(spark, sf001, "shop_orders").limit(5)}
    changes = read_table(spark, sf001, "order_changes")
    feed, bronze = str(tmp_path / "feed"), str(tmp_path / "bronze")
    changes.limit(40).write.parquet(feed)
    for day, landed in ((1, 40), (2, 0)):
        gen = bz.bronze_snapshot(spark, orders, bronze, dt.datetime(2018, 1, day))["shop_orders"]
        _finish(land.cdc_land(land.change_stream(spark, feed), gen, bz.landing_checkpoint(gen)))
        assert bz.read_bronze(spark, bronze, "shop_orders").count() == 5 + landed
    changes.limit(3).write.mode("append").parquet(feed)
    _finish(land.cdc_land(land.change_stream(spark, feed), gen, bz.landing_checkpoint(gen)))
    assert bz.read_bronze(spark, bronze, "shop_orders").count() == 8


def test_live_mart_follows_small_batches_and_restarts(spark, sf001, tmp_path):
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    changes, orders, s = read_table(spark, sf001, "order_changes"), read_table(spark, sf001, "shop_orders"), Staged(spark, sf001)
    staged = {"items": s.items, "products": s.products, "reviews": s.reviews, "payments": s.payments}
    # Made-up order of arrival: rows shuffled over files, the last of which repeats a third of all rows.
    parts = changes.randomSplit([0.5, 0.3, 0.2], seed=3) + [changes.sample(0.3, seed=4)]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):
            _finish(live_mart.live_orders_mart(land.change_stream(spark, feed, 1), orders, staged, run, f"{run}/ckpt", {"availableNow": True}))
    found = live_mart.read_live_mart(spark, run)
    current = staging.stg_orders(partition_date(cdc.cdc_current(orders, changes)))
    expected = mart.orders_obt(current, s.items, s.products, s.reviews, s.payments)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()
    # The live table has one folder for the snapshot and one for each batch.
    assert len(batches.published(spark, f"{run}/wide")) == 1 + len(parts)
