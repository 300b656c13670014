"""Data-quality checks. Each returns the rows that break its rule; empty means pass.

NULL handling follows SQL: a NULL never fails ``unique`` or ``accepted_values``, and
``foreign_key`` ignores NULL child keys. The suite runner reports failures per rule and
never raises, so a load or refresh can carry on and store the report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from marketlake.frames import union_all

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def check_unique(df: DataFrame, cols) -> DataFrame:
    """Non-NULL values of ``cols`` occurring more than once, with their occurrences."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return (df.select(*cols).dropna(subset=cols).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str, report_cols=None) -> DataFrame:
    """Rows whose ``col`` is NULL (empty or blank text is not NULL)."""
    out = df.where(F.col(col).isNull())
    return out.select(*report_cols) if report_cols else out


def check_accepted_values(df: DataFrame, col: str, values, report_cols=None) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values``."""
    out = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return out.select(*report_cols) if report_cols else out


def check_primary_key(df: DataFrame, cols) -> DataFrame:
    """Key values that have a NULL part or occur more than once, with their occurrences."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | any_null))


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str, parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent; repeated rows appear as often as they occur."""
    keys = parent.select(F.col(parent_col or on).alias(on))
    return child.where(F.col(on).isNotNull()).join(keys, on, "left_anti").select(*child.columns)


def _valid_text(c, data_type: T.DataType, uuid: bool):
    if uuid:
        return c.rlike(UUID_PATTERN)
    return c.try_cast(data_type).isNotNull()


def check_types(raw: DataFrame, schema: T.StructType, uuid_columns=()) -> DataFrame:
    """Text values a typed load would refuse: not a valid UUID, integer, float or date.

    ``raw`` holds the columns as text. Returns ``(column_name, expected_type, value,
    occurrences)`` per distinct failing value; NULL and empty text are never failures.
    """
    checks = []
    for f in schema.fields:
        if f.name not in raw.columns:
            continue
        uuid = f.name in set(uuid_columns)
        if isinstance(f.dataType, T.StringType) and not uuid:
            continue
        c = F.col(f.name)
        bad = c.isNotNull() & (F.trim(c) != "") & ~_valid_text(F.trim(c), f.dataType, uuid)
        checks.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                           F.lit("uuid" if uuid else f.dataType.simpleString()).alias("expected_type"),
                                           c.alias("value"))))
    if not checks:
        return raw.sparkSession.createDataFrame([], "column_name string, expected_type string, value string, occurrences bigint")
    failures = raw.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
    return (failures.groupBy("f.column_name", "f.expected_type", "f.value")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def type_report(raw: DataFrame, table: str, schema: T.StructType, uuid_columns=()) -> DataFrame:
    """Per column of one raw table: values checked and values a typed load would refuse."""
    aggs = []
    for f in schema.fields:
        if f.name not in raw.columns:
            continue
        uuid = f.name in set(uuid_columns)
        if isinstance(f.dataType, T.StringType) and not uuid:
            continue
        c = F.col(f.name)
        present = c.isNotNull() & (F.trim(c) != "")
        bad = present & ~_valid_text(F.trim(c), f.dataType, uuid)
        aggs.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.lit("uuid" if uuid else f.dataType.simpleString()).alias("expected_type"),
                             F.count(F.when(present, 1)).alias("checked"),
                             F.count(F.when(bad, 1)).alias("failures"),
                             F.min(F.when(bad, c)).alias("example")))
    if not aggs:
        return raw.sparkSession.createDataFrame(
            [], "table_name string, column_name string, expected_type string, checked bigint, failures bigint, "
                "example string")
    one = raw.agg(F.array(*aggs).alias("cols"))
    return one.select(F.lit(table).alias("table_name"), F.inline("cols"))


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str           # 'unique', 'not_null' or 'accepted_values'
    values: tuple = ()


def silver_rules() -> list[Rule]:
    """The twenty declared checks on the silver tables."""
    rules = []
    for table, col in (("customers", "customer_id"), ("customers", "customer_unique_id"),
                       ("order_items", "order_item_id"), ("order_reviews", "review_id"),
                       ("shop_orders", "order_id"), ("products", "product_id"), ("sellers", "seller_id")):
        rules += [Rule(table, col, "unique"), Rule(table, col, "not_null")]
    for table, col in (("order_items", "order_id"), ("order_items", "product_id"), ("order_items", "seller_id"),
                       ("order_payments", "order_id"), ("shop_orders", "customer_id")):
        rules.append(Rule(table, col, "not_null"))
    rules.append(Rule("order_reviews", "review_score", "accepted_values", (1, 2, 3, 4, 5)))
    return rules


def quality_report(tables: dict[str, DataFrame], rules) -> DataFrame:
    """One ``(table_name, column_name, check_name, failures)`` row per rule.

    Row-level rules (not_null, accepted_values) of a table share one conditional
    aggregate, so each table is scanned once for them; each ``unique`` rule is one
    grouping with partial aggregation.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        df = tables[table]
        row_rules = [r for r in table_rules if r.check in ("not_null", "accepted_values")]
        if row_rules:
            aggs = []
            for r in row_rules:
                c = F.col(r.column)
                bad = c.isNull() if r.check == "not_null" else (c.isNotNull() & ~c.isin(list(r.values)))
                aggs.append(F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check_name"),
                                     F.count(F.when(bad, 1)).alias("failures")))
            parts.append(df.agg(F.array(*aggs).alias("r"))
                         .select(F.lit(table).alias("table_name"), F.inline("r")))
        for r in table_rules:
            if r.check == "unique":
                dup = check_unique(df, [r.column])
                parts.append(dup.agg(F.count(F.lit(1)).alias("failures"))
                             .select(F.lit(table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                     F.lit("unique").alias("check_name"), "failures"))
    out = union_all(parts)
    return out.select("table_name", "column_name", "check_name", F.col("failures").cast("long"))
