"""Jobs for delivery, shipping, review, customer, payment, freight and geography analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analytics as a
from marketlake.operators import staging
from marketlake.plans.base import silver_items_standin
from marketlake.tables import read_table

# Reference SQL (DuckDB) for each job's answer.
DELIVERY_PERFORMANCE_BY_STATE_SQL = """
SELECT c.customer_state, CAST(count(*) AS BIGINT) AS orders,
       avg(date_diff('day', o.order_purchase_timestamp, o.order_delivered_customer_date)) AS avg_delivery_days,
       avg(CASE WHEN o.order_estimated_delivery_date IS NOT NULL
                 AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END) AS late_share
FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE lower(trim(o.order_status)) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state"""
DELIVERY_ESTIMATE_ACCURACY_SQL = """
WITH d AS (
  SELECT c.customer_state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
         date_diff('day', o.order_delivered_customer_date, o.order_estimated_delivery_date) AS early
  FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
  WHERE lower(trim(o.order_status)) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
SELECT customer_state, purchase_month, CAST(count(*) AS BIGINT) AS orders, avg(early) AS avg_days_early,
       stddev_samp(early) AS stddev_days_early, avg(CASE WHEN early >= 0 THEN 1 ELSE 0 END) AS on_time_share
FROM d GROUP BY customer_state, purchase_month"""
SELLER_LATE_SHIPPING_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT i.seller_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       sum(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 ELSE 0 END) / count(*) AS late_share
FROM i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL
GROUP BY i.seller_id"""
REVIEW_VS_DELAY_SQL = """
WITH j AS (
  SELECT r.review_score, date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS d
  FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
  WHERE r.review_score BETWEEN 1 AND 5 AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL)
SELECT CASE WHEN d <= 0 THEN 'on_time' WHEN d <= 7 THEN '1-7' WHEN d <= 14 THEN '8-14' ELSE '15+' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS low_share
FROM j GROUP BY 1"""
PERSONS_CTE = """
WITH po AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS purchase
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL)
"""
CUSTOMER_COHORTS_SQL = PERSONS_CTE + """
, pm AS (SELECT DISTINCT person, CAST(date_trunc('month', purchase) AS DATE) AS month FROM po WHERE purchase IS NOT NULL),
coh AS (SELECT person, min(month) AS cohort_month FROM pm GROUP BY person),
agg AS (SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, pm.month) AS INTEGER) AS months_since,
               CAST(count(*) AS BIGINT) AS persons
        FROM pm JOIN coh ON pm.person = coh.person GROUP BY 1, 2),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT agg.cohort_month, months_since, persons, CAST(cohort_size AS BIGINT) AS cohort_size,
       persons / cohort_size AS retention
FROM agg JOIN size ON agg.cohort_month = size.cohort_month"""
CUSTOMER_RFM_SQL = PERSONS_CTE + """
, paid AS (SELECT order_id, sum(CAST(payment_value AS DOUBLE)) AS paid
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT po.person AS customer_unique_id, max(purchase) AS last_purchase,
       CAST(date_diff('day', max(purchase), (SELECT max(order_purchase_timestamp) FROM shop_orders)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT po.order_id) AS BIGINT) AS orders, sum(coalesce(paid.paid, 0.0)) AS monetary
FROM po LEFT JOIN paid ON po.order_id = paid.order_id GROUP BY po.person"""
ORDER_STATUS_FUNNEL_SQL = """
SELECT lower(trim(order_status)) AS order_status, CAST(count(*) AS BIGINT) AS orders,
       count(*) / (SELECT count(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY 1"""
INSTALLMENTS_PROFILE_SQL = """
SELECT lower(trim(payment_type)) AS payment_type, CAST(payment_installments AS INTEGER) AS payment_installments,
       CAST(count(*) AS BIGINT) AS payments, sum(CAST(payment_value AS DOUBLE)) AS total_value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2"""
REVIEW_ANSWER_TIME_SQL = """
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS creation_month, CAST(count(*) AS BIGINT) AS reviews,
       avg(date_diff('day', review_creation_date, review_answer_timestamp)) AS avg_answer_days
FROM order_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY 1"""
FREIGHT_SHARE_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT lower(p.product_category_name) AS product_category, CAST(i.freight_value AS DOUBLE) AS freight,
         CAST(i.order_item_qty AS DOUBLE) * CAST(i.price AS DOUBLE) + CAST(i.freight_value AS DOUBLE) AS value
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE i.order_item_qty IS NOT NULL AND i.price IS NOT NULL AND i.freight_value IS NOT NULL)
SELECT product_category, CAST(count(*) AS BIGINT) AS lines, sum(freight) AS freight, sum(value) AS value,
       CASE WHEN sum(value) = 0 THEN NULL ELSE sum(freight) / sum(value) END AS freight_share
FROM l GROUP BY 1"""
PAYMENT_RECONCILIATION_SQL = """
WITH v AS (SELECT order_id, sum(CAST(order_item_qty AS DOUBLE) * CAST(price AS DOUBLE) + CAST(freight_value AS DOUBLE)) AS items_value
           FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(CAST(payment_value AS DOUBLE)) AS paid FROM order_payments GROUP BY order_id),
j AS (SELECT o.order_id, coalesce(v.items_value, 0.0) AS items_value, coalesce(p.paid, 0.0) AS paid
      FROM shop_orders o LEFT JOIN v ON o.order_id = v.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, items_value, paid, paid - items_value AS difference FROM j
WHERE abs(paid - items_value) > 0.01 + 0.001 * items_value"""
DUPLICATE_ITEM_LINES_SQL = """
SELECT order_id, order_item_qty, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(count(*) AS BIGINT) AS copies
FROM order_items GROUP BY ALL HAVING count(*) > 1"""
PRODUCTS_ENGLISH_NAMES_SQL = """
SELECT p.product_id, lower(p.product_category_name) AS product_category_name, t.product_category_name_english
FROM products p LEFT JOIN category_translation t ON lower(p.product_category_name) = lower(t.product_category_name)"""
ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat BETWEEN -34 AND 5.5
  AND geolocation_lng BETWEEN -74 AND -34
GROUP BY 1"""
SELLER_CUSTOMER_DISTANCE_SQL = """
WITH z AS (""" + ZIP_CENTROIDS_SQL + """),
pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL),
j AS (SELECT pairs.seller_id, cz.lat AS clat, cz.lng AS clng, sz.lat AS slat, sz.lng AS slng
      FROM pairs JOIN shop_orders o ON pairs.order_id = o.order_id
      JOIN customers c ON o.customer_id = c.customer_id
      JOIN z cz ON c.customer_zip_code_prefix = cz.geolocation_zip_code_prefix
      JOIN sellers s ON pairs.seller_id = s.seller_id
      JOIN z sz ON s.seller_zip_code_prefix = sz.geolocation_zip_code_prefix)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders,
       avg(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(clat - slat) / 2), 2)
           + cos(radians(slat)) * cos(radians(clat)) * pow(sin(radians(clng - slng) / 2), 2))))) AS avg_km
FROM j GROUP BY seller_id"""
REPEAT_BUYER_SHARE_SQL = PERSONS_CTE + """
, pp AS (SELECT person, CAST(date_trunc('month', min(purchase)) AS DATE) AS cohort_month, count(*) AS n
         FROM po WHERE purchase IS NOT NULL GROUP BY person)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS persons, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_persons,
       count(*) FILTER (WHERE n > 1) / count(*) AS repeat_share
FROM pp GROUP BY cohort_month"""


SELLER_DELIVERY_SLA_SQL = """
WITH o AS (
  SELECT * FROM shop_orders
  WHERE lower(trim(order_status)) = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
p AS (
  SELECT i.order_id, i.seller_id, o.order_purchase_timestamp AS purchase, o.order_delivered_carrier_date AS carrier,
         o.order_delivered_customer_date AS delivered, o.order_estimated_delivery_date AS estimate,
         min(i.shipping_limit_date) AS lim
  FROM order_items i JOIN o ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL GROUP BY ALL),
f AS (
  SELECT *, CASE WHEN delivered > estimate THEN 1 ELSE 0 END AS late,
         CASE WHEN carrier > lim THEN 1 ELSE 0 END AS late_handoff FROM p)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(late) AS BIGINT) AS late_orders,
       sum(late) / count(*) AS late_share, CAST(sum(late_handoff) AS BIGINT) AS late_handoff_orders,
       CAST(sum(late * late_handoff) AS BIGINT) AS late_with_late_handoff,
       CAST(sum(late) - sum(late * late_handoff) AS BIGINT) AS late_with_timely_handoff,
       avg(date_diff('day', purchase, carrier)) AS avg_handoff_days,
       avg(date_diff('day', carrier, delivered)) AS avg_transit_days
FROM f GROUP BY seller_id"""
REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH c AS (SELECT row_number() OVER () AS id, review_score <= 2 AS low, coalesce(review_comment_title, '') AS title,
                  coalesce(review_comment_message, '') AS message
           FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
w AS (SELECT DISTINCT id, low, lower(unnest(regexp_extract_all(title, '(?:\p{L}\p{M}*)+') || regexp_extract_all(message, '(?:\p{L}\p{M}*)+'))) AS word
      FROM c)
SELECT word, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (WHERE low) AS BIGINT) AS low_reviews,
       count(*) FILTER (WHERE low) / count(*) / nullif((SELECT count(*) FILTER (WHERE low) / count(*) FROM c), 0) AS lift
FROM w GROUP BY word"""


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per customer state: mean delivery days and late share."""
    return a.delivery_performance_by_state(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"))


def seller_late_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: share of lines handed to the carrier after the shipping limit."""
    return a.seller_late_shipping(read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"))


def review_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and low-score share by delivery delay against the estimate."""
    return a.review_vs_delay(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_reviews"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention: persons by month of first purchase and months since."""
    return a.customer_cohorts(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and money paid per person."""
    return a.customer_rfm(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"),
                          read_table(spark, root, "order_payments"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders per normalised status and their share."""
    return a.order_status_funnel(read_table(spark, root, "shop_orders"))


def installments_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payments and their value by payment type and instalment count."""
    return a.installments_profile(read_table(spark, root, "order_payments"))


def review_answer_time(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean days to answer per month of creation."""
    return a.review_answer_time(read_table(spark, root, "order_reviews"))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of line value that is freight, per product category."""
    return a.freight_share_by_category(staging.stg_order_items(silver_items_standin(spark, root)),
                                       staging.stg_products(read_table(spark, root, "products")))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from the value of their item lines."""
    return a.payment_reconciliation(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"),
                                    read_table(spark, root, "order_payments"))


def duplicate_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Item lines that occur more than once as exact copies, with their copies."""
    return a.duplicate_item_lines(read_table(spark, root, "order_items"))


def products_english_names(spark: SparkSession, root: str) -> DataFrame:
    """Products with their category's English name."""
    return a.products_english_names(read_table(spark, root, "products"), read_table(spark, root, "category_translation"))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean location of each zip prefix over valid points."""
    return a.zip_centroids(read_table(spark, root, "geolocation"))


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean great-circle distance between each seller and its customers."""
    return a.seller_customer_distance(
        read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"),
        read_table(spark, root, "customers"), read_table(spark, root, "sellers"),
        a.zip_centroids(read_table(spark, root, "geolocation")))


def repeat_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons with more than one order, per month of first purchase."""
    return a.repeat_buyer_share(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"))


def seller_delivery_sla(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: late deliveries against the estimate, split by whether the hand-off was late."""
    return a.seller_delivery_sla(read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"))


def delivery_estimate_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state and purchase month: how far ahead of the estimate orders arrive."""
    return a.delivery_estimate_accuracy(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"))


def review_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of review texts that mark unhappy customers."""
    return a.complaint_words(read_table(spark, root, "order_reviews"))
