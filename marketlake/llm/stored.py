"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import new_run_dir
from marketlake.sources import fs

#: Most rows and bytes that go to Python at once. Texts are long, and every task holds such a
#: batch several times.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000,
           "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
#: Delete shuffled rows when the query that shuffled them ends, and not some time later.
CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def small_batches(spark: SparkSession) -> dict[str, str]:
    """Send rows to Python in small batches from now on; returns the settings as they were."""
    return _changed(spark, BATCHES)


def _changed(spark: SparkSession, settings: dict) -> dict[str, str]:
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    return usual


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``frame``, written once and read back.

    Later steps then neither repeat the work nor depend on the executors that did it, and the
    disk holds the shuffled rows of one step at a time.
    """
    spark, path = frame.sparkSession, new_run_dir(frame.sparkSession, purpose)
    usual = _changed(spark, BATCHES | CLEANUP)
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    found = spark.read.schema(frame.schema).parquet(path)
    _folders[found] = path
    return found


def discard(*frames: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote and that nothing will read again."""
    for frame in frames:
        fs.remove_own(frame.sparkSession, _folders.pop(frame))
