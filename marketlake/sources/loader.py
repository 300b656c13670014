"""Load the source tables from delimited files into typed catalog tables, parents first.

Each table is parsed into its declared types and written once to a new version folder
(which forces every column through the parser, so a malformed value fails the load),
then its primary key and foreign keys are checked against the parents already stored.
Only a table that passes is registered in the catalog; the first failure stops the
load. A rerun writes new versions and re-points the catalog, so it replaces rather
than appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.operators.quality import check_foreign_key, check_primary_key
from marketlake.session import new_run_dir
from marketlake.sources.files import csv_load
from marketlake.sources.lake import register_table, silver_write
from marketlake.tables import SOURCE_TABLES, TableSpec

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("load_order", T.IntegerType()),
    T.StructField("rows_read", T.LongType()), T.StructField("loaded", T.BooleanType()),
    T.StructField("violation", T.StringType()),
])


def first_violation(df: DataFrame, spec: TableSpec, stored: dict[str, DataFrame]) -> str | None:
    """The first broken constraint of a table: its primary key, then each foreign key."""
    if spec.primary_key and not check_primary_key(df, list(spec.primary_key)).isEmpty():
        return "primary_key"
    for fk in spec.foreign_keys:
        parent = stored.get(fk.parent)
        if parent is None:
            continue
        if not check_foreign_key(df, parent, fk.column, fk.parent_column).isEmpty():
            return f"foreign_key:{fk.column}"
    return None


def dataset_load(spark: SparkSession, sources: dict[str, str], lake_root: str, database: str = "raw",
                 specs: tuple[TableSpec, ...] = SOURCE_TABLES) -> DataFrame:
    """Load each table's file in ``specs`` order; returns one report row per table.

    ``sources`` maps table names to CSV paths. Report columns: table_name, load_order,
    rows_read, loaded, violation (NULL, 'primary_key' or 'foreign_key:<column>').
    """
    stored: dict[str, DataFrame] = {}
    report = []
    failed = False
    for order, spec in enumerate(specs, start=1):
        if failed or spec.name not in sources:
            report.append((spec.name, order, None, False, None))
            continue
        parsed = csv_load(spark, sources[spec.name], spec.schema, multiline=spec.free_text)
        # Keys are checked on a scratch copy, so a table that fails never reaches the lake.
        scratch = new_run_dir(spark, f"load-{spec.name}")
        parsed.write.parquet(scratch)
        typed = spark.read.schema(spec.schema).parquet(scratch)
        rows = typed.count()
        violation = first_violation(typed, spec, stored)
        if violation is None:
            path = silver_write(typed, lake_root, spec.name)
            register_table(spark, database, spec.name, path, db_location=f"{lake_root}/_catalog")
            stored[spec.name] = spark.table(f"`{database}`.`{spec.name}`")
            report.append((spec.name, order, rows, True, None))
        else:
            failed = True
            report.append((spec.name, order, rows, False, violation))
    return spark.createDataFrame(report, LOAD_REPORT)
