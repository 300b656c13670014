"""Silver and gold tables, the catalog, and SQL over the lake.

A lake table is a folder of *versions*: ``<layer_root>/<table>/version-<id>/``. A write
always creates a new version (Spark's committer marks it complete with ``_SUCCESS``)
and the catalog entry is then pointed at it, so a rerun replaces what queries see
without deleting the files a concurrent reader may still be scanning.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import descriptions
from marketlake.frames import union_all
from marketlake.sources import fs

ROWS_PER_FILE = 5_000_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _new_version() -> str:
    return f"version-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [v for v in fs.list_dirs(spark, table_dir)
            if v.startswith("version-") and fs.exists(spark, f"{table_dir}/{v}/_SUCCESS")]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    vs = versions(spark, table_dir)
    return f"{table_dir}/{vs[-1]}" if vs else None


def silver_write(df: DataFrame, layer_root: str, table: str, partition_by=(),
                 rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write a new compressed Parquet version of a table, optionally partitioned.

    Rows are rebalanced on the partition columns first: adaptive execution then splits
    a crowded partition value over several writers instead of one task writing it all,
    while each task still writes few partition folders (few, large files).
    """
    path = f"{layer_root}/{table}/{_new_version()}"
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("errorifexists").option("compression", "snappy").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, path: str, partition_by=()) -> DataFrame:
    """Read one version; partition columns come back as text, never inferred numbers."""
    if not partition_by:
        return spark.read.parquet(path)
    data_schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    schema = T.StructType([f for f in data_schema.fields if f.name not in partition_by]
                          + [T.StructField(c, T.StringType()) for c in partition_by])
    return spark.read.schema(schema).parquet(path)


def _comment(text: str | None) -> str:
    return " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if text else ""


def _ddl(schema: T.StructType, notes: dict[str, str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{_comment(notes.get(f.name))}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if absent, at ``location`` when given (it only ever holds
    external tables and views, so nothing is stored there)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replaceable(spark: SparkSession, database: str, table: str) -> bool:
    """True if the name is free or holds an external table or view, which can be re-pointed
    without touching any data; a managed table is never dropped."""
    if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
        return True
    kind = spark.catalog.getTable(f"{database}.{table}").tableType
    if kind not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{database}.{table} is a {kind} table; refusing to replace it")
    return True


def register_table(spark: SparkSession, database: str, table: str, path: str, partition_by=(),
                   db_location: str | None = None) -> str:
    """Point a catalog table at a stored version (an external table) and load its partitions.

    Tables and columns that :mod:`marketlake.descriptions` knows carry their description.
    """
    schema = read_version(spark, path, partition_by).schema
    name = f"`{database}`.`{table}`"
    ensure_database(spark, database, db_location)
    replaceable(spark, database, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema, descriptions.COLUMNS.get(table, {}))}) USING parquet{parts} "
              f"LOCATION '{path}'{_comment(descriptions.TABLES.get(table))}")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return f"{database}.{table}"


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    cols = []
    level = path
    while True:
        subs = [d for d in fs.list_dirs(spark, level) if "=" in d]
        if not subs:
            return cols
        cols.append(subs[0].split("=", 1)[0])
        level = f"{level}/{subs[0]}"


def lake_crawl(spark: SparkSession, layer_root: str, database: str) -> DataFrame:
    """Find a layer's tables, schemas and partitions, register them, and size each partition.

    Every table folder's newest complete version is registered under the folder's name,
    its partition columns declared as text. Returns one row per table and partition
    with rows, files and bytes, computed from the files' own metadata columns.
    """
    reports = []
    for table in fs.list_dirs(spark, layer_root):
        path = latest_version(spark, f"{layer_root}/{table}")
        if path is None:
            continue
        parts = _partition_columns(spark, path)
        name = register_table(spark, database, table, path, parts, f"{layer_root}/_catalog")
        t = spark.table(name)
        # A NULL partition value is stored under Hive's default partition name.
        label = (F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(NULL_PARTITION)))
                                    for c in parts]) if parts else F.lit(""))
        # A file counts where its first row is met, so no row has to be grouped by its file.
        first = F.col("_metadata.row_index") == 0
        reports.append(t.groupBy(label.alias("partition")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(first).alias("files"), F.sum(F.when(first, F.col("_metadata.file_size"))).alias("bytes"))
            .select(F.lit(table).alias("table_name"), "partition", "rows", "files", "bytes"))
    if not reports:
        return spark.createDataFrame([], "table_name string, partition string, rows bigint, files bigint, bytes bigint")
    out = union_all(reports)
    return out


def external_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a lake table in place by its catalog name."""
    return spark.table(f"`{database}`.`{table}`")


def adhoc_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL (Spark's dialect) over catalog tables of any layer, with named args."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def materialize_view(spark: SparkSession, name: str, sql: str) -> str:
    """Publish a model as a view; its SQL is resolved at query time (late binding)."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS {sql}")
    return name


def materialize_table(spark: SparkSession, df: DataFrame, layer_root: str, database: str, table: str,
                      partition_by=()) -> str:
    """Rebuild a model in full as a stored table: a new version, then the catalog moves to it."""
    path = silver_write(df, layer_root, table, partition_by)
    return register_table(spark, database, table, path, partition_by, db_location=f"{layer_root}/_catalog")
