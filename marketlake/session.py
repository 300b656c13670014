"""Session helpers: a tuned SparkSession for jobs and tests, and scratch locations.

Jobs never pick a machine-local folder on their own: scratch output goes under the
shared folder named by ``spark.checkpoint.dir``. Only when that setting is absent and
Spark runs in local mode (a laptop or a unit test) is a private temporary folder created
and recorded in it; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


#: Setting that names the folder of a lasting lake.
LAKE_ROOT = "spark.marketlake.lake.root"


def build_session(master: str = "local[8]", app_name: str = "marketlake",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set: on a cluster it must name a folder on "
                             "shared storage that every executor can read and write")
        root = tempfile.mkdtemp(prefix="marketlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession, purpose: str) -> str:
    """Folder of the lake's layers: the setting ``spark.marketlake.lake.root``, or a fresh
    run folder where it is unset, so that trial runs never touch a lasting lake."""
    return (spark.conf.get(LAKE_ROOT, None) or new_run_dir(spark, purpose)).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared checkpoint root for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{ensure_checkpoint_dir(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"
