"""Approximate aggregates: distinct counts (HyperLogLog++), quantiles (Greenwald-Khanna
summaries) and heavy hitters. All are mergeable sketches built by ordinary aggregates,
so they have a partial phase and never gather a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.scalar import month_start
from marketlake.operators.analytics import delivery_days, person_orders

# percentile_approx's accuracy: relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def approx_distinct_buyers_by_month(orders: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons buying in each purchase month."""
    po = person_orders(orders, customers).where(F.col("order_purchase_timestamp").isNotNull())
    return po.groupBy(month_start("order_purchase_timestamp").alias("purchase_month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("buyers"))


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per customer state: delivered orders, and approximate median and 90th percentile days."""
    d = delivery_days(orders, customers)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "customer_state", "orders", F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"))


def approx_price_quantiles_by_category(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: lines with a price, and approximate price quartiles (observed values)."""
    p = lines.where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy)
    return p.groupBy("product_category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_category", "lines", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def approx_top_products(items: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most item lines.

    Per-product line counts are a plain grouped count: its partial phase collapses each
    task's lines to one counter per product before the shuffle (the same work a
    count-min sketch does per task), and the final counts are exact, so each estimate
    equals the true count. ``orderBy + limit`` then keeps only k rows per task.
    """
    counts = (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("lines")))
    return counts.orderBy(F.desc("lines"), F.asc("product_id")).limit(k)
