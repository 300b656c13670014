"""Delimited-file sources and result exports.

CSV follows the usual database export convention: a header line, fields bound to the
declared schema by position, ``"`` both quoting and escaping (a doubled quote), a bare
empty field meaning NULL and a quoted empty field meaning empty text. Spark reads both
kinds of empty as NULL unless ``nullValue`` is a value that never occurs, so a sentinel
is used on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_SENTINEL = "\u0000<null>\u0000"


def csv_load(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read CSV with a header into declared types; a malformed row fails the read.

    ``multiline`` allows quoted line breaks in free text; it stops Spark from splitting a
    file, so tables without free text should pass ``False`` to keep parallel reads of
    large files. ``FAILFAST`` checks only the columns a query reads: store the result
    (see ``dataset_load``) to validate every column.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("quote", '"').option("escape", '"').option("multiLine", multiline)
            .option("nullValue", NULL_SENTINEL).option("enforceSchema", True).csv(path))


def csv_write(df: DataFrame, path: str) -> None:
    """Write CSV with a header that :func:`csv_load` reads back unchanged."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').csv(path))


def result_export(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save a query result to a new folder in ``fmt`` (parquet, csv, json or orc)."""
    if fmt == "csv":
        csv_write(df, path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)
    return path


def result_read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read an exported result back with the result's schema."""
    if fmt == "csv":
        return csv_load(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)
