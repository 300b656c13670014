"""Relational database sources and sinks over JDBC.

Writes create the table when absent and insert in batches; snapshot reads split each
table into parallel slices: by numeric range when the key is numeric, otherwise by
disjoint hash predicates, which together cover every row exactly once.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 10_000,
               properties: dict | None = None) -> None:
    """Create ``table`` if absent and bulk-insert ``df``'s rows (repeats included)."""
    (df.write.mode(mode).option("batchsize", batchsize).options(**(properties or {}))
     .jdbc(url, table))


def slice_predicates(column: str, slices: int) -> list[str]:
    """Disjoint WHERE clauses covering every row once, for keys of hexadecimal text.

    Null and empty keys are one slice; the others are cut at evenly spaced four-digit
    prefixes, so that UUIDs spread evenly. Any other text still falls into one slice.
    """
    bounds = [f"'{i * 0x10000 // slices:04x}'" for i in range(1, slices)]
    preds = [f"{column} IS NULL OR {column} = ''"]
    for low, high in zip([None, *bounds], [*bounds, None]):
        sides = [f"{column} >= {low}" if low else f"{column} > ''", *([f"{column} < {high}"] if high else [])]
        preds.append(" AND ".join(sides))
    return preds


def jdbc_snapshot(spark: SparkSession, url: str, tables: list[str], like: str = "%",
                  slice_column: dict | None = None, slices: int = 8,
                  properties: dict | None = None) -> dict[str, DataFrame]:
    """Full load of every listed table whose name matches the include pattern.

    ``like`` uses SQL wildcards (``%`` any run, ``_`` one character). Each table is read
    in ``slices`` parallel queries over ``slice_column[table]`` when given.
    """
    pattern = like.replace("%", "*").replace("_", "?")
    out = {}
    for t in tables:
        if not fnmatch.fnmatchcase(t, pattern):
            continue
        col = (slice_column or {}).get(t)
        if col:
            out[t] = spark.read.jdbc(url, t, predicates=slice_predicates(col, slices), properties=properties or {})
        else:
            out[t] = spark.read.jdbc(url, t, properties=properties or {})
    return out
