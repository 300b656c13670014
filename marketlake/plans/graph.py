"""Jobs for approximate aggregates and co-purchase analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import approx, graph
from marketlake.plans.base import Staged
from marketlake.tables import read_table

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 5"""


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying persons per purchase month (HyperLogLog++)."""
    return approx.approx_distinct_buyers_by_month(read_table(spark, root, "shop_orders"),
                                                  read_table(spark, root, "customers"))


def approx_delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile delivery days."""
    return approx.approx_delivery_days_quantiles(read_table(spark, root, "shop_orders"),
                                                 read_table(spark, root, "customers"))


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: priced lines and approximate price quartiles."""
    s = Staged(spark, root)
    products = s.products.select("product_id", F.col("product_category_name").alias("product_category"))
    lines = s.items.select("product_id", "unit_price").join(products, "product_id", "inner")
    return approx.approx_price_quantiles_by_category(lines)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the most item lines."""
    return approx.approx_top_products(read_table(spark, root, "order_items"))


def basket_pairs(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    return graph.basket_pairs(read_table(spark, root, "order_items"), min_orders)


def product_copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of products over the co-purchase graph."""
    return graph.copurchase_pagerank(read_table(spark, root, "order_items"))
