"""Current orders kept from a change stream.

Changes are only ever appended: the snapshot and then every micro-batch land in bronze, one
folder each, and current rows are the latest version of every key. A batch that comes again
after a restart finds its folder and adds nothing, and a late update cannot revive a key that
was deleted after it was captured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import cdc
from marketlake.sources import bronze as bz
from marketlake.streaming.land import cdc_land

TABLE = "shop_orders"


def open_feed(snapshot: DataFrame, root: str) -> str:
    """Folder that changes land in, which holds the snapshot; a restart finds it there."""
    spark = snapshot.sparkSession
    return (bz.current_generation(spark, f"{root}/{TABLE}")
            or bz.bronze_snapshot(spark, {TABLE: snapshot}, root, dt.datetime.now(dt.timezone.utc))[TABLE])


def latest_orders(spark: SparkSession, root: str, only: DataFrame | None = None, until: int | None = None) -> DataFrame:
    """Latest version of every order, deletes removed; of the orders in ``only`` after batch ``until``, if given."""
    rows = cdc.landed_versions(bz.read_bronze(spark, root, TABLE, until=until))
    if only is not None:
        rows = rows.join(only, "order_id", "left_semi")
    return cdc.latest_versions(rows, "order_id", cdc.ORDER_VALUE_COLUMNS).where("op <> 'D'").select(*cdc.ORDER_VALUE_COLUMNS)


def cdc_apply(stream: DataFrame, snapshot: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the orders under ``root`` up to date as change batches arrive; see :func:`latest_orders`."""
    return cdc_land(stream, open_feed(snapshot, root), checkpoint, trigger)
