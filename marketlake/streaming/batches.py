"""Results that a stream publishes batch by batch, each whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import fs


def is_published(spark: SparkSession, root: str, batch_id: int) -> bool:
    return fs.exists(spark, f"{root}/batch-{batch_id + 1:012d}/_SUCCESS")


def publish_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one batch's output folder once: staged privately, then moved into place."""
    spark = df.sparkSession
    if is_published(spark, root, batch_id):
        return False
    target = f"{root}/batch-{batch_id + 1:012d}"
    staging = f"{root}/_staging/{batch_id + 1:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if not fs.rename(spark, staging, target):
        raise RuntimeError(f"could not publish {target}")
    return True


def published(spark: SparkSession, root: str) -> list[str]:
    """Folders of all published batches, oldest first."""
    return [f"{root}/{d}" for d in fs.list_dirs(spark, root)
            if d.startswith("batch-") and fs.exists(spark, f"{root}/{d}/_SUCCESS")]
