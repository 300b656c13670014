"""Jobs for the staging models, the joins, the wide orders table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import mart, reports, staging
from marketlake.plans.base import Staged, silver_items_standin, silver_orders_standin
from marketlake.session import lake_root
from marketlake.sources.lake import external_scan, materialize_table
from marketlake.tables import read_table

# ---------------------------------------------------------------- reference SQL
# Staged sources and the mart's building blocks in DuckDB SQL; every statement below
# starts from these common table expressions.
STAGED_SQL = """
WITH stg_o AS (
  SELECT order_id, customer_id, lower(order_status) AS order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
         CAST(order_approved_at AS DATE) AS order_approved_date,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
         CAST(year(order_purchase_timestamp) AS INTEGER) AS order_purchase_year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS order_purchase_month,
         CAST(quarter(order_purchase_timestamp) AS INTEGER) AS order_purchase_quarter
  FROM shop_orders),
stg_i AS (
  SELECT order_id, CAST(order_item_qty AS INTEGER) AS item_quantity, product_id, seller_id,
         shipping_limit_date, CAST(price AS DOUBLE) AS unit_price,
         CAST(freight_value AS DOUBLE) AS freight_value,
         CAST(order_item_qty AS DOUBLE) * CAST(price AS DOUBLE) + CAST(freight_value AS DOUBLE) AS gmv
  FROM order_items),
stg_p AS (
  SELECT product_id, lower(product_category_name) AS product_category_name,
         CAST(round_even(CAST(product_name_length AS DOUBLE), 0) AS INTEGER) AS product_name_length,
         CAST(round_even(CAST(product_description_length AS DOUBLE), 0) AS INTEGER) AS product_description_length,
         CAST(round_even(CAST(product_photos_qty AS DOUBLE), 0) AS INTEGER) AS product_photos_qty,
         CAST(product_weight_g AS DOUBLE) AS product_weight_g,
         CAST(product_length_cm AS DOUBLE) AS product_length_cm,
         CAST(product_height_cm AS DOUBLE) AS product_height_cm,
         CAST(product_width_cm AS DOUBLE) AS product_width_cm
  FROM products),
stg_r AS (
  SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
         review_comment_title, review_comment_message, review_creation_date,
         CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp
  FROM order_reviews),
stg_pay AS (
  SELECT order_id, lower(payment_type) AS payment_type,
         CAST(payment_installments AS INTEGER) AS payment_installments
  FROM order_payments),
sum_items AS (
  SELECT i.order_id, i.seller_id, p.product_id, p.product_category_name AS product_category,
         CAST(sum(i.item_quantity) AS BIGINT) AS item_quantity, sum(i.gmv) AS gmv
  FROM stg_i i JOIN stg_p p ON i.product_id = p.product_id
  GROUP BY i.order_id, i.seller_id, p.product_id, p.product_category_name),
sum_orders AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_date, o.order_purchase_year,
         o.order_purchase_month, o.order_purchase_quarter, r.review_score, pay.payment_type,
         pay.payment_installments
  FROM stg_o o LEFT JOIN stg_r r ON o.order_id = r.order_id
               LEFT JOIN stg_pay pay ON o.order_id = pay.order_id),
obt AS (
  SELECT so.order_id, so.customer_id, so.order_status, so.order_purchase_date,
         so.order_purchase_year, so.order_purchase_month, so.order_purchase_quarter,
         so.review_score, so.payment_type, so.payment_installments,
         si.seller_id, si.product_id, si.product_category, si.item_quantity, si.gmv
  FROM sum_orders so JOIN sum_items si ON so.order_id = si.order_id),
grain AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_date, order_purchase_year,
         order_purchase_month, order_purchase_quarter, seller_id, product_id, product_category,
         item_quantity, gmv
  FROM obt),
oscore AS (
  SELECT order_id, avg(review_score) AS order_score FROM obt GROUP BY order_id)
"""

STG_CUSTOMERS_SQL = STAGED_SQL + "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers"
STG_SELLERS_SQL = STAGED_SQL + "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers"
STG_PRODUCTS_SQL = STAGED_SQL + "SELECT * FROM stg_p"
STG_ORDERS_SQL = STAGED_SQL + "SELECT * FROM stg_o"
STG_ORDER_PAYMENTS_SQL = STAGED_SQL + "SELECT * FROM stg_pay"
STG_ORDER_REVIEWS_SQL = STAGED_SQL + "SELECT * FROM stg_r"
ITEMS_WITH_PRODUCTS_SQL = STAGED_SQL + """
SELECT i.order_id, i.seller_id, i.product_id, p.product_category_name, i.item_quantity, i.gmv
FROM stg_i i JOIN stg_p p ON i.product_id = p.product_id"""
ORDERS_WITH_REVIEWS_SQL = STAGED_SQL + """
SELECT o.order_id, o.order_status, r.review_id, r.review_score
FROM stg_o o LEFT JOIN stg_r r ON o.order_id = r.order_id"""
ORDERS_WITH_REVIEWS_PAYMENTS_SQL = STAGED_SQL + """
SELECT o.order_id, r.review_score, pay.payment_type, pay.payment_installments
FROM stg_o o LEFT JOIN stg_r r ON o.order_id = r.order_id
             LEFT JOIN stg_pay pay ON o.order_id = pay.order_id"""
SUMMARIZED_ITEMS_SQL = STAGED_SQL + "SELECT * FROM sum_items"
SUMMARIZED_ORDERS_SQL = STAGED_SQL + "SELECT * FROM sum_orders"
ORDERS_OBT_SQL = STAGED_SQL + "SELECT * FROM obt"
OBT_ITEM_GRAIN_SQL = STAGED_SQL + "SELECT * FROM grain"
ORDER_REVIEW_SCORE_SQL = STAGED_SQL + "SELECT * FROM oscore"
SELLER_DRILLDOWN_SQL = STAGED_SQL + """
, busiest AS (
  SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL
  GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1)
SELECT obt.* FROM obt JOIN busiest ON obt.seller_id = busiest.seller_id"""
GMV_TOTAL_SQL = STAGED_SQL + """
SELECT sum(gmv) AS gmv, CAST(sum(item_quantity) AS BIGINT) AS item_quantity,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM grain"""
GMV_BY_PERIOD_SQL = STAGED_SQL + """
SELECT order_purchase_year, order_purchase_month, sum(gmv) AS gmv,
       CAST(sum(item_quantity) AS BIGINT) AS item_quantity, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM grain GROUP BY order_purchase_year, order_purchase_month"""
GMV_MONTH_GROWTH_SQL = STAGED_SQL + """
, m AS (
  SELECT order_purchase_year, order_purchase_month, sum(gmv) AS gmv,
         order_purchase_year * 12 + order_purchase_month - 1 AS idx
  FROM grain GROUP BY order_purchase_year, order_purchase_month)
SELECT a.order_purchase_year, a.order_purchase_month, a.gmv, b.gmv AS prev_gmv,
       CASE WHEN b.gmv IS NULL OR b.gmv = 0 THEN NULL ELSE (a.gmv - b.gmv) / b.gmv END AS growth
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1"""
CATEGORY_MONTH_GROWTH_SQL = STAGED_SQL + """
, m AS (
  SELECT product_category, order_purchase_year, order_purchase_month, sum(gmv) AS gmv,
         CAST(sum(item_quantity) AS BIGINT) AS item_quantity, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         order_purchase_year * 12 + order_purchase_month - 1 AS idx
  FROM grain GROUP BY product_category, order_purchase_year, order_purchase_month)
SELECT a.product_category, a.order_purchase_year, a.order_purchase_month, a.gmv, a.item_quantity, a.orders,
       b.gmv AS prev_gmv,
       CASE WHEN b.gmv IS NULL OR b.gmv = 0 THEN NULL ELSE (a.gmv - b.gmv) / b.gmv END AS growth
FROM m a LEFT JOIN m b ON b.product_category IS NOT DISTINCT FROM a.product_category AND b.idx = a.idx - 1"""
TOP_CATEGORIES_SQL = STAGED_SQL + """
, c AS (SELECT product_category, sum(gmv) AS gmv, CAST(sum(item_quantity) AS BIGINT) AS item_quantity
        FROM grain GROUP BY product_category)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gmv DESC NULLS LAST, product_category ASC NULLS LAST) AS INTEGER) AS rank,
         product_category, gmv, item_quantity FROM c) WHERE rank <= 10"""
TOP_SELLERS_SQL = STAGED_SQL + """
, s AS (SELECT seller_id, sum(gmv) AS gmv, CAST(sum(item_quantity) AS BIGINT) AS item_quantity,
               CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM grain GROUP BY seller_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gmv DESC NULLS LAST, seller_id ASC NULLS LAST) AS INTEGER) AS rank,
         seller_id, gmv, item_quantity, orders FROM s) WHERE rank <= 10"""
PAYMENT_METHODS_SQL = STAGED_SQL + """
SELECT payment_type, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM obt) AS share
FROM obt GROUP BY payment_type"""
AVERAGE_REVIEWS_SQL = STAGED_SQL + """
, pairs AS (SELECT DISTINCT product_category, order_id FROM grain)
SELECT p.product_category, avg(s.order_score) AS avg_score, CAST(count(s.order_score) AS BIGINT) AS orders_scored
FROM pairs p LEFT JOIN oscore s ON p.order_id = s.order_id GROUP BY p.product_category"""
SELLER_PERFORMANCE_SQL = STAGED_SQL + """
, so AS (SELECT seller_id, order_id, sum(gmv) AS gmv, sum(item_quantity) AS item_quantity
         FROM grain GROUP BY seller_id, order_id)
SELECT so.seller_id, sum(gmv) AS gmv, CAST(sum(item_quantity) AS BIGINT) AS item_quantity,
       CAST(count(*) AS BIGINT) AS orders, avg(s.order_score) AS avg_score
FROM so LEFT JOIN oscore s ON so.order_id = s.order_id GROUP BY so.seller_id"""
SELLER_OVER_TIME_SQL = STAGED_SQL + """
, so AS (SELECT seller_id, order_purchase_year, order_purchase_month, order_id, sum(gmv) AS gmv,
                sum(item_quantity) AS item_quantity
         FROM grain GROUP BY seller_id, order_purchase_year, order_purchase_month, order_id)
SELECT so.seller_id, so.order_purchase_year, so.order_purchase_month, sum(gmv) AS gmv,
       CAST(sum(item_quantity) AS BIGINT) AS item_quantity, CAST(count(*) AS BIGINT) AS orders,
       avg(s.order_score) AS avg_score
FROM so LEFT JOIN oscore s ON so.order_id = s.order_id
GROUP BY so.seller_id, so.order_purchase_year, so.order_purchase_month"""
SELLER_MONTHLY_RANK_SQL = STAGED_SQL + """
, m AS (SELECT seller_id, order_purchase_year, order_purchase_month, sum(gmv) AS gmv
        FROM grain GROUP BY seller_id, order_purchase_year, order_purchase_month)
SELECT order_purchase_year, order_purchase_month, seller_id, gmv,
       CAST(dense_rank() OVER (PARTITION BY order_purchase_year, order_purchase_month
                               ORDER BY gmv DESC NULLS LAST) AS INTEGER) AS rank
FROM m"""
SELLER_CUMULATIVE_GMV_SQL = STAGED_SQL + """
, d AS (SELECT seller_id, order_purchase_date, sum(gmv) AS day_gmv FROM grain
        GROUP BY seller_id, order_purchase_date)
SELECT seller_id, order_purchase_date, day_gmv,
       sum(day_gmv) OVER (PARTITION BY seller_id ORDER BY order_purchase_date ASC NULLS LAST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_gmv
FROM d"""
SELLER_TOP_CATEGORIES_SQL = STAGED_SQL + """
, c AS (SELECT seller_id, product_category, sum(gmv) AS gmv, CAST(sum(item_quantity) AS BIGINT) AS item_quantity
        FROM grain GROUP BY seller_id, product_category)
SELECT seller_id, rank, product_category, gmv, item_quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY gmv DESC NULLS LAST,
                                    product_category ASC NULLS LAST) AS INTEGER) AS rank FROM c)
WHERE rank <= 3"""
SELLER_RATED_PRODUCTS_SQL = STAGED_SQL + """
, pairs AS (SELECT DISTINCT seller_id, product_id, order_id FROM grain),
r AS (SELECT p.seller_id, p.product_id, avg(s.order_score) AS avg_score, CAST(count(*) AS BIGINT) AS orders
      FROM pairs p JOIN oscore s ON p.order_id = s.order_id WHERE s.order_score IS NOT NULL
      GROUP BY p.seller_id, p.product_id HAVING count(*) >= 1)
SELECT seller_id, side, rank, product_id, avg_score, orders FROM (
  SELECT seller_id, 'top' AS side, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY avg_score DESC,
         product_id ASC NULLS LAST) AS INTEGER) AS rank, product_id, avg_score, orders FROM r
  UNION ALL
  SELECT seller_id, 'bottom' AS side, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY avg_score ASC,
         product_id ASC NULLS LAST) AS INTEGER) AS rank, product_id, avg_score, orders FROM r)
WHERE rank <= 3"""

GMV_BY_CUSTOMER_STATE_SQL = STAGED_SQL + """
, po AS (SELECT order_id, customer_id, sum(gmv) AS gmv, sum(item_quantity) AS item_quantity
         FROM grain GROUP BY order_id, customer_id)
SELECT c.customer_state, sum(po.gmv) AS gmv, CAST(sum(po.item_quantity) AS BIGINT) AS item_quantity,
       CAST(count(*) AS BIGINT) AS orders, avg(s.order_score) AS avg_score
FROM po LEFT JOIN oscore s ON po.order_id = s.order_id
        LEFT JOIN customers c ON po.customer_id = c.customer_id
GROUP BY c.customer_state"""
STATE_FLOWS_SQL = STAGED_SQL + """
, j AS (SELECT s.seller_state, c.customer_state, g.order_id, g.gmv
        FROM grain g LEFT JOIN sellers s ON g.seller_id = s.seller_id
                     LEFT JOIN customers c ON g.customer_id = c.customer_id)
SELECT seller_state, customer_state, sum(gmv) AS gmv, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM j GROUP BY seller_state, customer_state"""


# ---------------------------------------------------------------- staging
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers."""
    return staging.stg_customers(read_table(spark, root, "customers"))


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Staged sellers."""
    return staging.stg_sellers(read_table(spark, root, "sellers"))


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products."""
    return staging.stg_products(read_table(spark, root, "products"))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with purchase date parts."""
    return staging.stg_orders(silver_orders_standin(spark, root))


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged item lines with row id and line value."""
    return staging.stg_order_items(silver_items_standin(spark, root, with_row_key=True))


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments."""
    return staging.stg_order_payments(read_table(spark, root, "order_payments"))


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews."""
    return staging.stg_order_reviews(read_table(spark, root, "order_reviews"))


# ---------------------------------------------------------------- joins and mart
def items_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Item lines joined to their products; unknown products drop out."""
    s = Staged(spark, root)
    return mart.join_item_products(s.items, s.products)


def orders_with_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Orders left-joined to their reviews."""
    s = Staged(spark, root)
    return mart.join_order_reviews(s.orders, s.reviews)


def orders_with_reviews_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders left-joined to reviews and then to payments."""
    s = Staged(spark, root)
    return mart.join_order_payments(mart.join_order_reviews(s.orders, s.reviews), s.payments)


def summarized_items(spark: SparkSession, root: str) -> DataFrame:
    """Item quantity and GMV per order, seller, product and category."""
    s = Staged(spark, root)
    return mart.summarized_items(s.items, s.products)


def summarized_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with review scores and payment types (no aggregate)."""
    s = Staged(spark, root)
    return mart.summarized_orders(s.orders, s.reviews, s.payments)


def orders_obt(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the wide orders table in gold, review and payment fan-out kept, and read it."""
    materialize_table(spark, Staged(spark, root).obt(), f"{lake_root(spark, 'orders_obt')}/gold", "gold", "orders_obt")
    return external_scan(spark, "gold", "orders_obt")


def obt_item_grain(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with its review and payment fan-out undone."""
    return Staged(spark, root).grain()


def order_review_score(spark: SparkSession, root: str) -> DataFrame:
    """One mean review score per order of the wide table."""
    return Staged(spark, root).scores()


def seller_drilldown(spark: SparkSession, root: str, seller_id: str | None = None) -> DataFrame:
    """The wide table restricted to one seller (default: the one with the most item lines)."""
    # A subquery's value is a plain filter, which the planner moves below the joins.
    chosen = F.lit(seller_id) if seller_id else mart.busiest_seller(read_table(spark, root, "order_items")).scalar()
    return mart.seller_drilldown(Staged(spark, root).obt(), chosen)


# ---------------------------------------------------------------- reports
def gmv_total(spark: SparkSession, root: str) -> DataFrame:
    """GMV, units and orders over the whole wide table, fan-out undone."""
    return reports.gmv_total(Staged(spark, root).grain())


def gmv_by_period(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """GMV, units and orders per purchase period (default: month)."""
    return reports.gmv_by_period(Staged(spark, root).grain(), grain)


def gmv_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month GMV growth against the calendar month before."""
    return reports.gmv_month_growth(reports.gmv_by_period(Staged(spark, root).grain(), "month"))


def category_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per category and purchase month: GMV, units, orders and growth against the month before."""
    return reports.category_month_growth(Staged(spark, root).grain())


def top_categories(spark: SparkSession, root: str, k: int = 10, by: str = "gmv") -> DataFrame:
    """The best-selling product categories by GMV."""
    return reports.top_categories(Staged(spark, root).grain(), k, by)


def top_sellers(spark: SparkSession, root: str, k: int = 10, by: str = "gmv") -> DataFrame:
    """The top sellers by GMV."""
    return reports.top_sellers(Staged(spark, root).grain(), k, by)


def payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the wide table per payment type and their share."""
    s = Staged(spark, root)
    return reports.payment_methods(s.grain(), s.payments)


def average_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Mean order score per product category, each order counted once."""
    s = Staged(spark, root)
    return reports.average_reviews(s.grain(), s.review_means())


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: GMV, units, orders and mean order score."""
    s = Staged(spark, root)
    return reports.seller_performance(s.grain(), s.review_means())


def seller_over_time(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Per seller and purchase month: GMV, units, orders and mean order score."""
    s = Staged(spark, root)
    return reports.seller_over_time(s.grain(), s.review_means(), grain)


def seller_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked by GMV within each purchase month."""
    by_month = (Staged(spark, root).grain()
                .groupBy("seller_id", "order_purchase_year", "order_purchase_month")
                .agg(F.sum("gmv").alias("gmv")))
    return reports.seller_monthly_rank(by_month)


def seller_cumulative_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and purchase day: the day's GMV and the running total."""
    return reports.seller_cumulative_gmv(Staged(spark, root).grain())


def seller_top_categories(spark: SparkSession, root: str, k: int = 3, by: str = "gmv") -> DataFrame:
    """Each seller's best-selling categories by GMV."""
    return reports.seller_top_categories(Staged(spark, root).grain(), k, by)


def seller_rated_products(spark: SparkSession, root: str, k: int = 3, min_orders: int = 1) -> DataFrame:
    """Each seller's top- and bottom-rated products by mean order score."""
    s = Staged(spark, root)
    return reports.seller_rated_products(s.grain(), s.review_means(), k, min_orders)


def gmv_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """GMV, units, orders and mean order score per customer state."""
    s = Staged(spark, root)
    return reports.gmv_by_customer_state(s.grain(), read_table(spark, root, "customers"), s.review_means())


def state_flows(spark: SparkSession, root: str) -> DataFrame:
    """GMV and orders from each seller state to each customer state."""
    return reports.state_flows(Staged(spark, root).grain(), read_table(spark, root, "customers"),
                               read_table(spark, root, "sellers"))
