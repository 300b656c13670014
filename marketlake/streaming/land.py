"""Land the change feed in bronze: one folder per micro-batch beside the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.sources import bronze as bz
from marketlake.sources import fs
from marketlake.tables import ORDER_CHANGES, utc_instant

PRODUCTION_TRIGGER = {"processingTime": "120 seconds"}


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change files at ``path``, one file or a folder of them, as a stream of typed rows.

    Capture times stored as zone-less UTC wall-clock values become instants.
    """
    raw_schema = spark.read.parquet(path).schema
    reader = spark.readStream
    if fs.is_file(spark, path):
        # A stream reads folders; one file is its folder with all other names left out.
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.schema(raw_schema).parquet(path)
    return stream.withColumn("extracted_at", utc_instant("extracted_at", raw_schema["extracted_at"].dataType)) \
        .select(*ORDER_CHANGES.columns)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def cdc_land(stream: DataFrame, gen_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep appending change rows to a bronze generation, one folder per micro-batch.

    Production runs use ``PRODUCTION_TRIGGER`` (a batch every 120 seconds); tests and
    catch-up runs use ``availableNow``. Landing is idempotent per batch id, so a batch
    replayed from the checkpoint after a stop is not landed twice.
    """
    spark = stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        bz.bronze_append_batch(spark, batch, gen_dir, batch_id)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
