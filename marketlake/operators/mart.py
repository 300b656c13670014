"""Joins and the wide orders table (the gold mart) with its two de-fanned projections.

All joins are single-column equi-joins on ``order_id`` or ``product_id``; no join
algorithm is forced. Catalyst and adaptive execution pick broadcast or sort-merge from
measured sizes, and the order-level joins share one ``order_id`` partitioning, so each
input is shuffled at most once on its way into the mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBT_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_date", "order_purchase_year",
    "order_purchase_month", "order_purchase_quarter", "review_score", "payment_type",
    "payment_installments", "seller_id", "product_id", "product_category", "item_quantity", "gmv",
]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_date",
                 "order_purchase_year", "order_purchase_month", "order_purchase_quarter"]
ITEM_GROUP_COLUMNS = ["order_id", "seller_id", "product_id", "product_category", "item_quantity", "gmv"]
ITEM_GRAIN_COLUMNS = ORDER_COLUMNS + ["seller_id", "product_id", "product_category", "item_quantity", "gmv"]


def join_item_products(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Item lines with their product's (lower-cased) category; unknown products drop out."""
    products = stg_products.select("product_id", "product_category_name")
    return (stg_items.join(products, "product_id", "inner")
            .select("order_id", "seller_id", "product_id", "product_category_name",
                    "item_quantity", "gmv"))


def summarized_items(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Item quantity and GMV summed per order, seller, product and category.

    The category is a function of the product (``product_id`` is the products key), so
    lines are summed per (order, seller, product) *before* the product join: the join
    then sees one row per group instead of one per line, and the aggregation's
    partial (map-side) phase absorbs repeated lines. Lines whose product is unknown are
    dropped by the inner join exactly as if the join came first.
    """
    groups = (stg_items.groupBy("order_id", "seller_id", "product_id")
              .agg(F.sum("item_quantity").cast("long").alias("item_quantity"),
                   F.sum("gmv").alias("gmv")))
    products = stg_products.select("product_id", F.col("product_category_name").alias("product_category"))
    return groups.join(products, "product_id", "inner").select(*ITEM_GROUP_COLUMNS)


def join_order_reviews(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Orders left-joined to reviews: one row per review, or one NULL row if unreviewed."""
    return (stg_orders.join(stg_reviews.select("order_id", "review_id", "review_score"), "order_id", "left")
            .select("order_id", "order_status", "review_id", "review_score"))


def join_order_payments(orders_reviews: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Reviews-joined orders left-joined to payments, so reviews and payments multiply."""
    return (orders_reviews.join(stg_payments, "order_id", "left")
            .select("order_id", "review_score", "payment_type", "payment_installments"))


def summarized_orders(stg_orders: DataFrame, stg_reviews: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Order columns with review score and payment type; despite the name, no aggregate."""
    return (stg_orders.select(*ORDER_COLUMNS)
            .join(stg_reviews.select("order_id", "review_score"), "order_id", "left")
            .join(stg_payments, "order_id", "left")
            .select(*ORDER_COLUMNS, "review_score", "payment_type", "payment_installments"))


def join_order_items(orders_side: DataFrame, items_side: DataFrame) -> DataFrame:
    """Inner join of the order side and item groups on ``order_id``."""
    return orders_side.join(items_side, "order_id", "inner")


def item_grain(stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """The wide table without its review and payment fan-out: one row per order group.

    Equal to the distinct rows of the wide table after dropping review score, payment
    type and instalments, computed without building the fan-out. Item lines (with their
    product's category) are joined to the order columns *first*; the sum per order,
    seller, product and category then reuses the ``order_id`` partitioning of that join
    (the order columns are fixed by the key), so the lines are shuffled once for the
    order join and not again for the aggregation or for the later review and payment
    joins. Every shuffle here comes from the planner, so adaptive execution may split a
    skewed ``order_id`` partition.
    """
    lines = join_item_products(stg_items, stg_products).withColumnRenamed("product_category_name", "product_category")
    joined = stg_orders.select(*ORDER_COLUMNS).join(lines, "order_id", "inner")
    return (joined.groupBy(*ORDER_COLUMNS, "seller_id", "product_id", "product_category")
            .agg(F.sum("item_quantity").cast("long").alias("item_quantity"), F.sum("gmv").alias("gmv"))
            .select(*ITEM_GRAIN_COLUMNS))


def obt_from_grain(grain: DataFrame, stg_reviews: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Fan the item grain out by the order's reviews and payments (left joins on the order)."""
    return (grain.join(stg_reviews.select("order_id", "review_score"), "order_id", "left")
            .join(stg_payments.select("order_id", "payment_type", "payment_installments"), "order_id", "left")
            .select(*OBT_COLUMNS))


def orders_obt(stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame,
               stg_reviews: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """The wide orders table, fan-out kept.

    Every order with at least one known-product item group yields
    ``groups x max(1, reviews) x max(1, payments)`` rows, each carrying the group's full
    quantity and GMV. It equals summarized orders inner-joined to summarized items on
    ``order_id``; because all joins share that key, it is built as the item grain
    left-joined to reviews and payments, which is the same relation. Reports must undo
    the fan-out (see :func:`item_grain`).
    """
    return obt_from_grain(item_grain(stg_orders, stg_items, stg_products), stg_reviews, stg_payments)


def item_grain_from_obt(obt: DataFrame) -> DataFrame:
    """The same projection taken from a stored wide table."""
    return obt.drop("review_score", "payment_type", "payment_installments").distinct()


def order_scores(grain: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """One mean review score per order of the wide table; NULL when no score is known.

    In the wide table each review of an order repeats equally often, so the mean over
    the table's rows equals the mean over the order's reviews, computed here directly
    from the reviews of the orders present in the item grain.
    """
    orders = grain.select("order_id").distinct()
    return orders.join(review_means(stg_reviews), "order_id", "left").select("order_id", "order_score")


def review_means(stg_reviews: DataFrame) -> DataFrame:
    """Mean score of each reviewed order's reviews.

    Left-joined onto rows that come from the item grain, it gives each order's score
    without computing the grain a second time: the join itself keeps only mart orders.
    """
    return stg_reviews.groupBy("order_id").agg(F.avg("review_score").alias("order_score"))


def order_review_score(stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame,
                       stg_reviews: DataFrame) -> DataFrame:
    """:func:`order_scores` from the staged tables."""
    return order_scores(item_grain(stg_orders, stg_items, stg_products), stg_reviews)


def order_review_score_from_obt(obt: DataFrame) -> DataFrame:
    """Order scores taken from a stored wide table (the mean over its rows)."""
    return obt.groupBy("order_id").agg(F.avg("review_score").alias("order_score"))


def seller_drilldown(obt: DataFrame, seller_id: str | Column) -> DataFrame:
    """Restrict the wide table, and so any report on it, to one seller."""
    return obt.where(F.col("seller_id") == F.lit(seller_id))


def busiest_seller(items: DataFrame) -> DataFrame:
    """One-row frame: the seller with the most item lines (ties: smallest id)."""
    return (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").count()
            .orderBy(F.desc("count"), F.asc("seller_id")).limit(1).select("seller_id"))
