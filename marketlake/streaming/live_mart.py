"""The wide orders table, kept current while order changes stream in.

The table starts from the snapshot. Every batch computes anew only the orders that it touches
and publishes their rows as one more folder, so its cost follows the batch. Readers take every
order's rows from the last batch that touched it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import mart, staging
from marketlake.operators.silver import partition_date
from marketlake.sources import bronze as bz
from marketlake.streaming import upsert
from marketlake.streaming.batches import is_published, publish_batch, published
from marketlake.streaming.land import PRODUCTION_TRIGGER


def _wide(orders: DataFrame, staged: Mapping[str, DataFrame], only: DataFrame | None = None) -> DataFrame:
    def some(name: str) -> DataFrame:
        return staged[name] if only is None else staged[name].join(only, "order_id", "left_semi")

    return mart.orders_obt(staging.stg_orders(partition_date(orders)), some("items"), staged["products"], some("reviews"), some("payments"))


def live_orders_mart(stream: DataFrame, snapshot: DataFrame, staged: Mapping[str, DataFrame], root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the wide table under ``root`` current, by default with a batch every 120 seconds.

    ``staged`` holds the staged ``items``, ``products``, ``reviews`` and ``payments``, which
    stand still. A batch is landed first and published last; both happen once, so a stop in
    between repeats the rest of the batch only.
    """
    spark, orders, wide = snapshot.sparkSession, f"{root}/orders", f"{root}/wide"
    gen = upsert.open_feed(snapshot, orders)
    if not is_published(spark, wide, -1):
        publish_batch(_wide(snapshot, staged).withColumn("batch", F.lit(-1).cast("long")), wide, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bz.bronze_append_batch(spark, batch, gen, batch_id)
        if is_published(spark, wide, batch_id):
            return
        touched = batch.select("order_id").distinct()
        rows = _wide(upsert.latest_orders(spark, orders, touched, batch_id), staged, touched)
        # An order without rows leaves one without a product, which hides its earlier rows.
        publish_batch(touched.join(rows, "order_id", "left").withColumn("batch", F.lit(batch_id).cast("long")), wide, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or PRODUCTION_TRIGGER)).start()


def read_live_mart(spark: SparkSession, root: str) -> DataFrame:
    """The wide table as of the last published batch."""
    rows = spark.read.parquet(*published(spark, f"{root}/wide"))
    last = rows.where("batch >= 0").groupBy("order_id").agg(F.max("batch").alias("last"))
    return (rows.join(last, "order_id", "left").where("batch = coalesce(last, -1) and product_id is not null").select(*mart.OBT_COLUMNS))
