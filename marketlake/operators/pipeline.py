"""The refinement pipeline: bronze to silver, staging views and the gold mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.frames import union_all
from marketlake.operators import cdc, mart, quality, silver, staging
from marketlake.sources import bronze as bz
from marketlake.sources import fs
from marketlake.sources.lake import ensure_database, lake_crawl, materialize_table, materialize_view, replaceable, silver_write
from marketlake.streaming.land import cdc_land, change_stream
from marketlake.tables import ORDER_CHANGES, SILVER_TABLES, SPECS

SILVER_PARTITIONS = {"shop_orders": ("purchase_month",)}


def land_sources(spark: SparkSession, tables: dict[str, DataFrame], changes: DataFrame | None,
                 bronze_root: str, extracted_at) -> dict[str, str]:
    """Snapshot every source table into bronze, then land the orders change feed after it."""
    gens = bz.bronze_snapshot(spark, tables, bronze_root, extracted_at)
    if changes is not None:
        bz.bronze_append_batch(spark, changes.select(*ORDER_CHANGES.columns), gens["shop_orders"], 0)
    return gens


def silver_frames(spark: SparkSession, bronze_root: str) -> dict[str, DataFrame]:
    """The eight silver tables as DataFrames over the current bronze generations.

    Orders are the snapshot reduced with every landed change (latest version wins,
    deletes remove the key), with the purchase date and its month partition; items gain
    a repeatable row id; geolocation gains zip prefix levels; the rest keep every row.
    """
    out = {}
    for name in SILVER_TABLES:
        schema = ORDER_CHANGES.schema if name == "shop_orders" else None
        raw = bz.read_bronze(spark, bronze_root, name, schema)
        if name == "shop_orders":
            snapshot = raw.where(F.col("change_seq") == -1).select(*cdc.ORDER_VALUE_COLUMNS)
            changes = raw.where(F.col("change_seq") != -1)
            df = silver.purchase_month(silver.partition_date(cdc.cdc_current(snapshot, changes)))
        else:
            df = raw.select(*SPECS[name].columns)
            if name == "order_items":
                df = silver.row_key(df)
            elif name == "geolocation":
                df = silver.zip_levels(df)
        out[name] = df
    return out


def bronze_to_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> dict[str, str]:
    """Write the eight silver tables (new versions); returns table -> stored version path."""
    frames = silver_frames(spark, bronze_root)

    def write(name: str) -> tuple[str, str]:
        return name, silver_write(frames[name], silver_root, name, SILVER_PARTITIONS.get(name, ()))

    return dict(bz.for_each_table(write, frames))


def register_bronze(spark: SparkSession, bronze_root: str, database: str = "bronze") -> list[str]:
    """Register each bronze table's current generation (snapshot and batches) by name.

    Folders that a merge replaced are retired first, for the catalog reads a generation whole.
    """
    names = []
    ensure_database(spark, database, f"{bronze_root}/_catalog")
    for table in fs.list_dirs(spark, bronze_root):
        gen = bz.current_generation(spark, f"{bronze_root}/{table}")
        if gen is None:
            continue
        bz.retire_merged(spark, gen)
        replaceable(spark, database, table)
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.sql(f"CREATE TABLE `{database}`.`{table}` USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{gen}'")
        names.append(f"{database}.{table}")
    return names


def publish_staging_views(spark: SparkSession, silver_db: str = "silver", staging_db: str = "staging",
                          db_location: str | None = None) -> list[str]:
    """Create or replace the seven staging views over the silver tables, by name."""
    ensure_database(spark, staging_db, db_location)
    names = []
    for model, (source, _) in staging.STAGING_MODELS.items():
        name = f"`{staging_db}`.`{model}`"
        materialize_view(spark, name, staging.staging_sql(model, f"`{silver_db}`.`{source}`"))
        names.append(f"{staging_db}.{model}")
    return names


def build_mart(spark: SparkSession, gold_root: str, staging_db: str = "staging", gold_db: str = "gold") -> str:
    """Rebuild the wide orders table in full from the staging views and store it in gold."""
    v = {m: spark.table(f"`{staging_db}`.`{m}`") for m in staging.STAGING_MODELS}
    obt = mart.orders_obt(v["stg_orders"], v["stg_order_items"], v["stg_products"], v["stg_order_reviews"],
                          v["stg_order_payments"])
    return materialize_table(spark, obt, gold_root, gold_db, "orders_obt")


def store_quality_report(spark: SparkSession, silver_db: str, gold_root: str, gold_db: str = "gold") -> str:
    """Run the declared silver checks and store their report as a gold table."""
    tables = {t: spark.table(f"`{silver_db}`.`{t}`") for t in SILVER_TABLES}
    report = quality.quality_report(tables, quality.silver_rules())
    return materialize_table(spark, report, gold_root, gold_db, "quality_report")


def lake_upkeep(spark: SparkSession, sources: dict[str, DataFrame], changes_path: str, root: str) -> dict[tuple[str, str], int]:
    """Bring the lasting lake at ``root`` up to date; returns the rows of every table by layer and name.

    A source table is copied to bronze only if the lake has no snapshot of it yet. Of the order
    changes, only files that have come to ``changes_path`` since the last run are landed; the
    landing stream's checkpoint remembers the others. Silver tables, their catalog entries and
    the wide orders table are then renewed at the same root. After a stop, the next run goes on
    where this one ended.
    """
    bronze_root, silver_root, gold_root = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    fresh = {name: df for name, df in sources.items() if bz.current_generation(spark, f"{bronze_root}/{name}") is None}
    if fresh:
        bz.bronze_snapshot(spark, fresh, bronze_root, dt.datetime.now(dt.timezone.utc))
    orders = bz.current_generation(spark, f"{bronze_root}/shop_orders")
    landing = cdc_land(change_stream(spark, changes_path), orders, bz.landing_checkpoint(orders))
    landing.awaitTermination()
    names = register_bronze(spark, bronze_root)
    bronze_to_silver(spark, bronze_root, silver_root)
    silver_rows = lake_crawl(spark, silver_root, "silver").groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()
    publish_staging_views(spark, "silver", "staging", f"{silver_root}/_catalog_staging")
    names.append(build_mart(spark, gold_root))
    counts = union_all([spark.table(n).agg(F.count("*").alias("rows")).select(F.lit(n).alias("name"), "rows") for n in names])
    found = {tuple(r.name.split(".", 1)): r.rows for r in counts.collect()}
    return found | {("silver", r.table_name): r.rows for r in silver_rows}
