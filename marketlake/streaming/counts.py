"""Streaming counts over the change feed: changes per capture hour, and live status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.scalar import normalized_label
from marketlake.sources import bronze as bz
from marketlake.streaming import upsert
from marketlake.streaming.batches import is_published, publish_batch, published


# ------------------------------------------------------------------ changes per hour
def hourly_change_counts(stream: DataFrame) -> DataFrame:
    """Distinct changes per tumbling UTC hour of capture and operation, as a streaming frame.

    Replays are exact copies of a change (same ``change_seq``), so deduplicating on it
    counts each change once. No watermark is set: a change arriving late still lands in
    its hour. The deduplication state therefore remembers every change id seen; at scale
    run it on the RocksDB state store provider, which keeps that state on local disk.
    """
    return (stream.dropDuplicates(["change_seq"])
            .groupBy(F.window("extracted_at", "1 hour").alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(F.col("w.start").alias("window_start"), "op", "changes"))


def status_changes_per_hour(stream: DataFrame, out_root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Maintain hourly change counts; each micro-batch publishes the whole count table.

    The table has one row per hour and operation, so it stays small; publishing it whole
    (complete output mode) means a reader only ever opens the newest folder.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, out_root, batch_id)

    writer = (hourly_change_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current counts: the newest published table."""
    paths = published(spark, out_root)
    if not paths:
        return spark.createDataFrame([], "window_start timestamp, op string, changes bigint")
    return spark.read.parquet(paths[-1]).select("window_start", "op", "changes")


# ------------------------------------------------------------------ live status counts
def _status_counts(orders: DataFrame, sign: int) -> DataFrame:
    return orders.groupBy(normalized_label("order_status").alias("order_status")).agg((F.count(F.lit(1)) * sign).alias("orders"))


def _latest_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    paths = published(spark, counts_root)
    return spark.read.parquet(paths[-1])


def current_status_counts(stream: DataFrame, snapshot: DataFrame, state_root: str, counts_root: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the number of current orders per (normalised) status as changes stream in.

    Each batch is appended to the landed changes (see ``streaming.upsert``). The counts then
    change by the difference between the orders that it touches after and before it, so only
    their versions are shuffled. Landing and publishing happen once per batch, so a restart at
    any point neither loses nor doubles.
    """
    spark = stream.sparkSession
    gen = upsert.open_feed(snapshot, state_root)
    if not is_published(spark, counts_root, -1):
        publish_batch(_status_counts(upsert.latest_orders(spark, state_root, until=-1), 1), counts_root, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bz.bronze_append_batch(spark, batch, gen, batch_id)
        if is_published(spark, counts_root, batch_id):
            return
        touched = batch.select("order_id").distinct()
        after, before = (_status_counts(upsert.latest_orders(spark, state_root, touched, until), sign)
                         for until, sign in ((batch_id, 1), (batch_id - 1, -1)))
        counts = (_latest_counts(spark, counts_root).unionByName(after).unionByName(before).groupBy("order_status")
                  .agg(F.sum("orders").cast("long").alias("orders")).where("orders <> 0"))
        publish_batch(counts, counts_root, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_status_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    return _latest_counts(spark, counts_root).select("order_status", F.col("orders").cast("long").alias("orders"))
