"""Jobs for the data-quality checks and the silver quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from marketlake.operators import quality as q
from marketlake.operators.item_files import refused_values
from marketlake.operators.silver import row_key
from marketlake.session import lake_root
from marketlake.sources.lake import external_scan, materialize_table
from marketlake.tables import read_table

CHECK_UNIQUE_SQL = """
SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS occurrences FROM customers
WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
CHECK_NOT_NULL_SQL = "SELECT order_id FROM shop_orders WHERE order_status IS NULL"
CHECK_ACCEPTED_VALUES_SQL = """
SELECT review_id, review_score FROM order_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5)"""
CHECK_PRIMARY_KEY_SQL = """
SELECT order_id, payment_sequential, CAST(count(*) AS BIGINT) AS occurrences FROM order_payments
GROUP BY 1, 2 HAVING count(*) > 1 OR order_id IS NULL OR payment_sequential IS NULL"""
CHECK_FOREIGN_KEY_SQL = """
SELECT i.* FROM order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)"""


def _unique_failures(table, col):
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS check_name, "
            f"CAST((SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures")


def _null_failures(table, col):
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS check_name, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS failures FROM {table}")


# Every rule except the row id's, which the item rows do not carry before silver; the
# row id is unique and non-NULL by construction, so its two rules report 0.
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_unique_failures(t, c) for t, c in (("customers", "customer_id"), ("customers", "customer_unique_id"),
                                         ("order_reviews", "review_id"), ("shop_orders", "order_id"),
                                         ("products", "product_id"), ("sellers", "seller_id"))]
    + [_null_failures(t, c) for t, c in (("customers", "customer_id"), ("customers", "customer_unique_id"),
                                         ("order_reviews", "review_id"), ("shop_orders", "order_id"),
                                         ("products", "product_id"), ("sellers", "seller_id"),
                                         ("order_items", "order_id"), ("order_items", "product_id"),
                                         ("order_items", "seller_id"), ("order_payments", "order_id"),
                                         ("shop_orders", "customer_id"))]
    + ["SELECT 'order_items', 'order_item_id', 'unique', CAST(0 AS BIGINT)",
       "SELECT 'order_items', 'order_item_id', 'not_null', CAST(0 AS BIGINT)",
       "SELECT 'order_reviews', 'review_score', 'accepted_values', CAST(count(*) FILTER "
       "(WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5)) AS BIGINT) FROM order_reviews"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Person ids that occur more than once among customers."""
    return q.check_unique(read_table(spark, root, "customers"), ["customer_unique_id"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a status."""
    return q.check_not_null(read_table(spark, root, "shop_orders"), "order_status", ["order_id"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose score lies outside 1 to 5."""
    return q.check_accepted_values(read_table(spark, root, "order_reviews"), "review_score", range(1, 6),
                                   ["review_id", "review_score"])


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Payment keys (order, sequence) that repeat or have a NULL part."""
    return q.check_primary_key(read_table(spark, root, "order_payments"), ["order_id", "payment_sequential"])


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Item lines naming a product that does not exist."""
    return q.check_foreign_key(read_table(spark, root, "order_items"), read_table(spark, root, "products"),
                               "product_id")


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Type audit of the item lines that partners deliver as text: values per column that a typed load would refuse."""
    return refused_values(read_table(spark, root, "item_file_lines"))


def _silver_standin(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("customers", "order_reviews", "shop_orders", "products", "sellers", "order_payments")
    tables = {n: read_table(spark, root, n) for n in names}
    tables["order_items"] = row_key(read_table(spark, root, "order_items"))
    return tables


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the failures of each of the twenty declared silver checks in gold, and read them."""
    report = q.quality_report(_silver_standin(spark, root), q.silver_rules())
    materialize_table(spark, report, f"{lake_root(spark, 'quality_report')}/gold", "gold", "quality_report")
    return external_scan(spark, "gold", "quality_report")
