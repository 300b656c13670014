"""Reports over the wide orders table: GMV, categories, sellers, payments and reviews.

Reports read the *item grain* (the mart without its review/payment fan-out) and the
*order score* (one mean review score per order). Distinct counts are written as two
aggregation levels (first per order, then per group), which keeps the partial,
map-side phase of each aggregation and avoids Spark's distinct-aggregate expansion.
Rankings break ties on the group key ascending, NULLs last. Top-k uses ``orderBy +
limit`` (a distributed ``TakeOrderedAndProject``) or a per-group ``row_number``, never
an unpartitioned window over unbounded data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.ranking import dense_rank_within

PERIODS = {
    "day": ["order_purchase_date"],
    "month": ["order_purchase_year", "order_purchase_month"],
    "quarter": ["order_purchase_year", "order_purchase_quarter"],
    "year": ["order_purchase_year"],
}


def _per_order(grain: DataFrame, *keys: str) -> DataFrame:
    """Sum GMV and units per order (and keys); the grain is already clustered by order."""
    return grain.groupBy("order_id", *keys).agg(F.sum("gmv").alias("gmv"),
                                                F.sum("item_quantity").alias("item_quantity"))


def gmv_total(grain: DataFrame) -> DataFrame:
    """Gross merchandise value, units and distinct orders over the whole item grain."""
    return (_per_order(grain)
            .agg(F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"),
                 F.count(F.lit(1)).alias("orders")))


def gmv_by_period(grain: DataFrame, grain_name: str = "month") -> DataFrame:
    """GMV, units and distinct orders per purchase day, month, quarter or year."""
    keys = PERIODS[grain_name]
    return (_per_order(grain, *keys).groupBy(*keys)
            .agg(F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"),
                 F.count(F.lit(1)).alias("orders")))


def gmv_month_growth(by_month: DataFrame) -> DataFrame:
    """Month-over-month growth: each month's GMV against the calendar month just before.

    The previous month is found by an equi-join on a month index, not by a ``lag`` over
    an unpartitioned window; a missing previous month gives NULL.
    """
    idx = F.col("order_purchase_year") * 12 + F.col("order_purchase_month") - 1
    cur = by_month.select("order_purchase_year", "order_purchase_month", "gmv", idx.alias("_idx"))
    prev = by_month.select((idx + 1).alias("_idx"), F.col("gmv").alias("prev_gmv"))
    growth = F.when(F.col("prev_gmv").isNull() | (F.col("prev_gmv") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("gmv") - F.col("prev_gmv")) / F.col("prev_gmv"))
    return (cur.join(prev, "_idx", "left")
            .select("order_purchase_year", "order_purchase_month", "gmv", "prev_gmv", growth.alias("growth")))


def category_month_growth(grain: DataFrame) -> DataFrame:
    """Per product category and purchase month: GMV, units, distinct orders and growth.

    Growth compares a category's GMV with the same category's calendar month just
    before (NULL when that month is absent or has no GMV). As in
    :func:`gmv_month_growth` the previous month is an equi-join on a month index, so no
    window holds a category's months; a NULL category is a group of its own and is
    matched null-safely.
    """
    keys = ["product_category", "order_purchase_year", "order_purchase_month"]
    by = (_per_order(grain, *keys).groupBy(*keys)
          .agg(F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"),
               F.count(F.lit(1)).alias("orders")))
    idx = F.col("order_purchase_year") * 12 + F.col("order_purchase_month") - 1
    cur = by.withColumn("_idx", idx)
    prev = by.select(F.col("product_category").alias("_cat"), (idx + 1).alias("_prev_idx"),
                     F.col("gmv").alias("prev_gmv"))
    on = F.col("product_category").eqNullSafe(F.col("_cat")) & (F.col("_idx") == F.col("_prev_idx"))
    growth = F.when(F.col("prev_gmv").isNull() | (F.col("prev_gmv") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("gmv") - F.col("prev_gmv")) / F.col("prev_gmv"))
    return cur.join(prev, on, "left").select(*keys, "gmv", "item_quantity", "orders", "prev_gmv",
                                             growth.alias("growth"))


def _top_k(agg: DataFrame, k: int, by: str, key: str, columns: list[str]) -> DataFrame:
    order = [F.col(by).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = agg.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *columns)


def top_categories(grain: DataFrame, k: int = 10, by: str = "gmv") -> DataFrame:
    """The k best-selling product categories by GMV (or units); NULL is one category."""
    agg = grain.groupBy("product_category").agg(
        F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"))
    return _top_k(agg, k, by, "product_category", ["product_category", "gmv", "item_quantity"])


def _per_seller(grain: DataFrame, *keys: str) -> DataFrame:
    per_order = _per_order(grain, "seller_id", *keys)
    return per_order.groupBy("seller_id", *keys).agg(
        F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"),
        F.count(F.lit(1)).alias("orders"))


def top_sellers(grain: DataFrame, k: int = 10, by: str = "gmv") -> DataFrame:
    """The k top sellers by GMV (or units), with units and distinct orders."""
    return _top_k(_per_seller(grain), k, by, "seller_id", ["seller_id", "gmv", "item_quantity", "orders"])


def payment_methods(grain: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders of the wide table per payment type, and their share of all its orders.

    An order paying two ways counts under both, so shares can total more than 1. An
    order with no payment (or a NULL type) counts under NULL. The total is a scalar
    subquery, not a cross join.
    """
    orders = grain.select("order_id").distinct()
    typed = (orders.join(stg_payments.select("order_id", "payment_type"), "order_id", "left")
             .select("payment_type", "order_id").distinct())
    total = orders.agg(F.count(F.lit(1))).scalar()
    return (typed.groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders"))
            .select("payment_type", "orders", (F.col("orders") / total).alias("share")))


def payment_methods_from_obt(obt: DataFrame) -> DataFrame:
    """The same report read from a stored wide table."""
    pairs = obt.select("payment_type", "order_id").distinct()
    total = obt.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    return (pairs.groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders"))
            .select("payment_type", "orders", (F.col("orders") / total).alias("share")))


def _scored_orders(grain: DataFrame, scores: DataFrame, *keys: str) -> DataFrame:
    """Distinct (keys, order) pairs with the order's score attached."""
    return grain.select("order_id", *keys).distinct().join(scores, "order_id", "left")


def average_reviews(grain: DataFrame, scores: DataFrame, keys=("product_category",)) -> DataFrame:
    """Mean order score per group, each order counted once; ``orders_scored`` counts them."""
    keys = list(keys)
    scored = _scored_orders(grain, scores, *keys)
    return scored.groupBy(*keys).agg(F.avg("order_score").alias("avg_score"),
                                     F.count("order_score").alias("orders_scored"))


def seller_performance(grain: DataFrame, scores: DataFrame, *period: str) -> DataFrame:
    """Per seller (and period): GMV, units, distinct orders and mean order score."""
    per_order = _per_order(grain, "seller_id", *period).join(scores, "order_id", "left")
    return per_order.groupBy("seller_id", *period).agg(
        F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"),
        F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("avg_score"))


def seller_over_time(grain: DataFrame, scores: DataFrame, grain_name: str = "month") -> DataFrame:
    """:func:`seller_performance` per seller and purchase period."""
    return seller_performance(grain, scores, *PERIODS[grain_name])


def seller_monthly_rank(over_time: DataFrame) -> DataFrame:
    """Sellers ranked by GMV within each purchase month (dense rank, NULL GMV last).

    A month can hold any number of sellers, so the rank is computed by
    :func:`marketlake.operators.ranking.dense_rank_within`, which spreads a month's
    values over many tasks instead of one window partition per month.
    """
    ranked = dense_rank_within(over_time.select("order_purchase_year", "order_purchase_month", "seller_id", "gmv"),
                               ["order_purchase_year", "order_purchase_month"], "gmv")
    return ranked.select("order_purchase_year", "order_purchase_month", "seller_id", "gmv", "rank")


def seller_cumulative_gmv(grain: DataFrame) -> DataFrame:
    """Per seller and purchase day: that day's GMV and the seller's running total.

    Lines are first summed per (seller, day), so the window per seller holds at most one
    row per day, however many lines a busy seller has. Orders without a purchase date
    form one day, placed after all dated ones.
    """
    daily = grain.groupBy("seller_id", "order_purchase_date").agg(F.sum("gmv").alias("day_gmv"))
    w = (Window.partitionBy("seller_id").orderBy(F.col("order_purchase_date").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("seller_id", "order_purchase_date", "day_gmv",
                        F.sum("day_gmv").over(w).alias("cumulative_gmv"))


def seller_top_categories(grain: DataFrame, k: int = 3, by: str = "gmv") -> DataFrame:
    """Each seller's k best-selling categories (NULL one category), ranks without ties."""
    agg = grain.groupBy("seller_id", "product_category").agg(
        F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"))
    w = Window.partitionBy("seller_id").orderBy(F.col(by).desc_nulls_last(),
                                                F.col("product_category").asc_nulls_last())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("seller_id", "rank", "product_category", "gmv", "item_quantity"))


def seller_rated_products(grain: DataFrame, scores: DataFrame, k: int = 3, min_orders: int = 1) -> DataFrame:
    """Each seller's k top- and k bottom-rated products by mean order score.

    Only orders with a score count; products with fewer than ``min_orders`` of them
    are left out. A product may appear on both sides. The ``row_number <= k`` filters
    plan as window group limits, so each seller's candidates are cut to k per task
    before the final window.
    """
    scored = _scored_orders(grain, scores, "seller_id", "product_id").where(F.col("order_score").isNotNull())
    rated = (scored.groupBy("seller_id", "product_id")
             .agg(F.avg("order_score").alias("avg_score"), F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    sides = []
    for side, score_order in (("top", F.col("avg_score").desc()), ("bottom", F.col("avg_score").asc())):
        w = Window.partitionBy("seller_id").orderBy(score_order, F.col("product_id").asc_nulls_last())
        sides.append(rated.withColumn("rank", F.row_number().over(w).cast("int"))
                     .where(F.col("rank") <= k).withColumn("side", F.lit(side)))
    return sides[0].unionByName(sides[1]).select("seller_id", "side", "rank", "product_id", "avg_score", "orders")


def gmv_by_customer_state(grain: DataFrame, customers: DataFrame, scores: DataFrame) -> DataFrame:
    """GMV, units, distinct orders and mean order score per customer state (NULL: unknown)."""
    per_order = _per_order(grain, "customer_id").join(scores, "order_id", "left")
    located = per_order.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return located.groupBy("customer_state").agg(
        F.sum("gmv").alias("gmv"), F.sum("item_quantity").cast("long").alias("item_quantity"),
        F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("avg_score"))


def state_flows(grain: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """GMV and distinct orders from each seller state to each customer state.

    Lines are summed per (order, seller) first; the seller lookup is an equi-join that
    adaptive execution splits when one seller dominates.
    """
    per_pair = _per_order(grain, "seller_id", "customer_id")
    j = (per_pair.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
         .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    per_order = j.groupBy("seller_state", "customer_state", "order_id").agg(F.sum("gmv").alias("gmv"))
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("orders"))
