"""Streaming jobs over the exported change feed, each run to completion (``availableNow``)
and then restarted once from its checkpoint, which must add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.base import Staged
from marketlake.plans.changes import CDC_CURRENT_SQL
from marketlake.plans.mart import ORDERS_OBT_SQL
from marketlake.session import new_run_dir
from marketlake.sources import bronze as bz
from marketlake.streaming import counts, land, live_mart, upsert
from marketlake.tables import read_table, table_path

# Reference SQL (DuckDB) for the streams' final results.
BRONZE_CHANGES_LAND_SQL = "SELECT * FROM order_changes"
CDC_APPLY_STREAM_SQL = CDC_CURRENT_SQL
STATUS_CHANGES_PER_HOUR_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, extracted_at) AS window_start, op,
       CAST(count(DISTINCT change_seq) AS BIGINT) AS changes
FROM order_changes GROUP BY 1, 2"""
CURRENT_STATUS_COUNTS_STREAM_SQL = ("SELECT lower(trim(order_status)) AS order_status, CAST(count(*) AS BIGINT) AS orders FROM ("
                                    + CDC_CURRENT_SQL + ") GROUP BY 1")


# The wide table over current orders: the mart's own statement, reading them in place of the snapshot.
LIVE_ORDERS_MART_SQL = ORDERS_OBT_SQL.replace("shop_orders", f"({CDC_CURRENT_SQL})")


def _run_twice(start) -> None:
    """Run a stream to the end of its input, then restart it from the same checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def bronze_changes_land(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot orders into bronze, land the change feed as micro-batches; read the changes back."""
    run = new_run_dir(spark, "bronze_changes_land")
    gens = bz.bronze_snapshot(spark, {"shop_orders": read_table(spark, root, "shop_orders")}, f"{run}/bronze",
                              dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    gen = gens["shop_orders"]
    ckpt = bz.landing_checkpoint(gen)
    _run_twice(lambda: land.cdc_land(land.change_stream(spark, table_path(root, "order_changes")), gen, ckpt))
    changes = bz.read_bronze(spark, f"{run}/bronze", "shop_orders")
    return changes.where("change_seq <> -1")


def cdc_apply_stream(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the current orders table from the change stream; read the published table."""
    run = new_run_dir(spark, "cdc_apply")
    snapshot = read_table(spark, root, "shop_orders")
    _run_twice(lambda: upsert.cdc_apply(land.change_stream(spark, table_path(root, "order_changes")), snapshot, f"{run}/state",
                                        f"{run}/checkpoint"))
    return upsert.latest_orders(spark, f"{run}/state")


def status_changes_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes per capture hour and operation, maintained by a streaming aggregate."""
    run = new_run_dir(spark, "hourly_changes")
    _run_twice(lambda: counts.status_changes_per_hour(land.change_stream(spark, table_path(root, "order_changes")),
                                                      f"{run}/out", f"{run}/checkpoint"))
    return counts.read_hourly_counts(spark, f"{run}/out")


def current_status_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live number of current orders per status as the change stream is applied."""
    run = new_run_dir(spark, "status_counts")
    snapshot = read_table(spark, root, "shop_orders")
    _run_twice(lambda: counts.current_status_counts(land.change_stream(spark, table_path(root, "order_changes")), snapshot,
                                                    f"{run}/state", f"{run}/counts", f"{run}/checkpoint"))
    return counts.read_status_counts(spark, f"{run}/counts")


def live_orders_mart(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored wide orders table current while order changes stream in; read it at the end."""
    run = new_run_dir(spark, "live_orders_mart")
    s = Staged(spark, root)
    staged = {"items": s.items, "products": s.products, "reviews": s.reviews, "payments": s.payments}
    _run_twice(lambda: live_mart.live_orders_mart(land.change_stream(spark, table_path(root, "order_changes")), read_table(spark, root, "shop_orders"),
                                                  staged, run, f"{run}/checkpoint", {"availableNow": True}))
    return live_mart.read_live_mart(spark, run)
