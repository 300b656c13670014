"""Bronze-to-silver transforms: corrected types, derived columns and row identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.scalar import as_int, fold_accents, zip_prefix_levels

# Rows of one exploded id range; bounds the work one task does for a group of
# identical rows, however large that group is.
ROW_KEY_CHUNK = 100_000


def conform_types(df: DataFrame, schema: T.StructType, round_to_int: bool = True) -> DataFrame:
    """Cast every column of ``df`` to the type ``schema`` declares for it, in one ``select``.

    Integer targets are rounded half to even first (counts often arrive as floats) and a
    value that cannot be represented fails the job instead of being altered.
    """
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.IntegerType) and round_to_int:
            cols.append(as_int(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


PRODUCT_TYPES = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.DoubleType()),
    T.StructField("product_length_cm", T.DoubleType()),
    T.StructField("product_height_cm", T.DoubleType()),
    T.StructField("product_width_cm", T.DoubleType()),
])


def conform_product_types(products: DataFrame) -> DataFrame:
    """Products with counts as int (rounded half to even) and measures as double."""
    return conform_types(products, PRODUCT_TYPES)


def partition_date(df: DataFrame, src: str = "order_purchase_timestamp",
                   dst: str = "order_purchase_date") -> DataFrame:
    """Add the date of a timestamp (or date) column, the silver orders' partition source."""
    return df.withColumn(dst, F.to_date(F.col(src)))


def purchase_month(df: DataFrame, src: str = "order_purchase_date",
                   dst: str = "purchase_month") -> DataFrame:
    """Add the 'yyyy-MM' text of a date, the silver orders' partition column."""
    return df.withColumn(dst, F.date_format(F.col(src), "yyyy-MM"))


def zip_levels(df: DataFrame, col: str = "geolocation_zip_code_prefix") -> DataFrame:
    """Add ``<col>_1`` .. ``<col>_4``: the first one to four characters of a zip prefix."""
    return df.withColumns({f"{col}_{n}": c for n, c in zip((1, 2, 3, 4), zip_prefix_levels(col))})


def fold_city(df: DataFrame, col: str, dst: str | None = None) -> DataFrame:
    """Fold accented Latin letters of a text column into ``dst`` (default: in place)."""
    return df.withColumn(dst or col, fold_accents(col))


def row_key(df: DataFrame, name: str = "order_item_id") -> DataFrame:
    """Add a unique, repeatable text id to every row of a keyless table.

    Identical rows cannot be told apart, so a set of ``k`` identical rows gets the ids
    ``hash(row, 1) .. hash(row, k)``: the same ``k`` ids on every run, whatever the
    partitioning. The rows are counted per distinct value (partial aggregation first,
    so repeated rows never crowd one task), then each distinct row is re-expanded ``k``
    times, in chunks of at most ``ROW_KEY_CHUNK`` ids that are spread over tasks, so even a
    group holding a third of the table is not produced by one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / ROW_KEY_CHUNK).cast("int"))))
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in cols])
    lo = F.col("_chunk") * ROW_KEY_CHUNK + 1
    hi = F.least(F.col("_copies").cast("long"), (F.col("_chunk") + 1).cast("long") * ROW_KEY_CHUNK)
    expanded = spread.withColumn("_n", F.explode(F.sequence(lo.cast("long"), hi)))
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols], F.col("_n").alias("_n"))), 256)
    return expanded.select(*cols, key.alias(name))
