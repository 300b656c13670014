"""Jobs that move data through the lake: bronze copies, silver refinement, catalog,
ad hoc SQL, exports, staging views and the end-to-end refresh.

Jobs that fill the lake write under ``spark.marketlake.lake.root``; where it is unset, and for
all other jobs, a fresh run folder under ``spark.checkpoint.dir`` takes what they store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.frames import union_all
from marketlake.operators import pipeline
from marketlake.plans import mart as mart_jobs
from marketlake.plans.changes import CDC_CURRENT_SQL
from marketlake.session import lake_root, new_run_dir
from marketlake.sources import bronze as bz
from marketlake.sources import files
from marketlake.sources.lake import adhoc_sql as run_sql
from marketlake.sources.lake import lake_crawl as crawl
from marketlake.tables import SOURCE_TABLES, SILVER_TABLES, read_table

# Reference SQL (DuckDB) for the jobs whose answer does not depend on file layout or time.
BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(1 AS BIGINT) AS extracted_at_values "
    f"FROM {t.name}" for t in SOURCE_TABLES)
BRONZE_TO_SILVER_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in SILVER_TABLES
     if t != "shop_orders"]
    + ["SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM (" + CDC_CURRENT_SQL + ")"])
STAGING_VIEWS_PUBLISH_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'stg_{t}' AS view_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
     for t in ("customers", "sellers", "products")]
    + ["SELECT 'stg_orders', CAST(count(*) AS BIGINT) FROM (" + CDC_CURRENT_SQL + ")"]
    + [f"SELECT 'stg_{t}', CAST(count(*) AS BIGINT) FROM {t}" for t in ("order_items", "order_payments", "order_reviews")])
RESULT_EXPORT_SQL = mart_jobs.TOP_CATEGORIES_SQL


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, root, spec.name) for spec in SOURCE_TABLES}


def _row_counts(spark: SparkSession, stored: dict[str, str] | DataFrame) -> DataFrame:
    """Rows of each stored table, given their paths or the report of a crawl.

    Paths are counted in one job (Parquet counts read file footers). A report has the rows of every
    partition already, so no table is read again; it names no table without rows.
    """
    if isinstance(stored, DataFrame):
        return stored.groupBy("table_name").agg(F.sum("rows").alias("rows"))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in stored.items()]
    out = union_all(parts)
    return out


def _landed_lake(spark: SparkSession, root: str, purpose: str) -> tuple[str, str, str]:
    """Snapshot the sources plus the change feed into bronze; returns (run, bronze, silver) roots."""
    run = lake_root(spark, purpose)
    bronze_root, silver_root = f"{run}/bronze", f"{run}/silver"
    pipeline.land_sources(spark, _source_tables(spark, root), read_table(spark, root, "order_changes"),
                          bronze_root, _now())
    return run, bronze_root, silver_root


def bronze_snapshot(spark: SparkSession, root: str, extracted_at: dt.datetime | None = None) -> DataFrame:
    """Snapshot all nine source tables into bronze; one row per table with rows written."""
    run = new_run_dir(spark, "bronze_snapshot")
    bronze_root = f"{run}/bronze"
    gens = bz.bronze_snapshot(spark, _source_tables(spark, root), bronze_root, extracted_at or _now())
    parts = [bz.read_bronze(spark, bronze_root, name)
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("extracted_at").alias("extracted_at_values"))
             .select(F.lit(name).alias("table_name"), "rows", "extracted_at_values") for name in gens]
    out = union_all(parts)
    return out


def bronze_reload(spark: SparkSession, root: str) -> DataFrame:
    """Land a snapshot plus the change feed, then reload from a fresh snapshot; read orders back."""
    run = new_run_dir(spark, "bronze_reload")
    bronze_root = f"{run}/bronze"
    orders = {"shop_orders": read_table(spark, root, "shop_orders")}
    pipeline.land_sources(spark, orders, read_table(spark, root, "order_changes"), bronze_root,
                          _now() - dt.timedelta(hours=1))
    bz.bronze_reload(spark, orders, bronze_root, _now())
    return bz.read_bronze(spark, bronze_root, "shop_orders").select(
        "op", "extracted_at", "change_seq", "order_id", "order_status")


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Land the sources in bronze, write the eight silver tables; rows per silver table."""
    _, bronze_root, silver_root = _landed_lake(spark, root, "bronze_to_silver")
    paths = pipeline.bronze_to_silver(spark, bronze_root, silver_root)
    return _row_counts(spark, paths)


def lake_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Build silver, then crawl it: register every table and size every partition."""
    _, bronze_root, silver_root = _landed_lake(spark, root, "lake_crawl")
    pipeline.bronze_to_silver(spark, bronze_root, silver_root)
    return crawl(spark, silver_root, "silver")


# An ad hoc question over two layers at once: how many raw change rows stand behind the
# current orders of each status.
ADHOC_QUESTION = """
SELECT lower(trim(s.order_status)) AS order_status, count(DISTINCT s.order_id) AS current_orders,
       count(b.change_seq) AS bronze_rows
FROM silver.shop_orders s LEFT JOIN bronze.shop_orders b ON s.order_id = b.order_id
WHERE s.order_purchase_date >= :since
GROUP BY lower(trim(s.order_status))
"""


def adhoc_sql(spark: SparkSession, root: str, text: str = ADHOC_QUESTION,
              args: dict | None = None) -> DataFrame:
    """Register bronze and silver by name and run a user's SQL over them."""
    _, bronze_root, silver_root = _landed_lake(spark, root, "adhoc_sql")
    pipeline.bronze_to_silver(spark, bronze_root, silver_root)
    crawl(spark, silver_root, "silver")
    pipeline.register_bronze(spark, bronze_root, "bronze")
    return run_sql(spark, text, args if args is not None else {"since": dt.date(2000, 1, 1)})


EXPORT_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("product_category", T.StringType()),
    T.StructField("gmv", T.DoubleType()), T.StructField("item_quantity", T.LongType()),
])


def result_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the top categories as CSV and Parquet to a new results folder; read Parquet back."""
    run = new_run_dir(spark, "result_export")
    result = mart_jobs.top_categories(spark, root, 10, "gmv")
    files.result_export(result, f"{run}/csv", "csv")
    files.result_export(result, f"{run}/parquet", "parquet")
    return files.result_read(spark, f"{run}/parquet", EXPORT_SCHEMA, "parquet")


def staging_views_publish(spark: SparkSession, root: str) -> DataFrame:
    """Build and crawl silver, publish the seven staging views; rows each view returns now."""
    _, bronze_root, silver_root = _landed_lake(spark, root, "staging_views")
    pipeline.bronze_to_silver(spark, bronze_root, silver_root)
    crawl(spark, silver_root, "silver")
    views = pipeline.publish_staging_views(spark, "silver", "staging", f"{silver_root}/_catalog_staging")
    parts = [spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v.split(".", 1)[1]).alias("view_name"), "rows")
             for v in views]
    out = union_all(parts)
    return out


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end run: silver, catalog, quality report, staging views, gold mart.

    Quality failures are reported (and stored), never raised. One row per stage.
    """
    run, bronze_root, silver_root = _landed_lake(spark, root, "lake_refresh")
    gold_root = f"{run}/gold"
    paths = pipeline.bronze_to_silver(spark, bronze_root, silver_root)
    crawled = {r.table_name: r.rows for r in _row_counts(spark, crawl(spark, silver_root, "silver")).collect()}
    report = pipeline.store_quality_report(spark, "silver", gold_root, "gold")
    failing = spark.table(report).where(F.col("failures") > 0).count()
    views = pipeline.publish_staging_views(spark, "silver", "staging", f"{silver_root}/_catalog_staging")
    obt = pipeline.build_mart(spark, gold_root, "staging", "gold")
    mart_rows = spark.table(obt).count()
    # A lasting lake can have other silver tables beside those written by this run.
    rows = [("silver", sum(crawled.get(table, 0) for table in paths)), ("catalog", len(crawled)), ("quality", failing),
            ("staging", len(views)), ("mart", mart_rows)]
    return spark.createDataFrame(rows, "stage string, rows bigint")

