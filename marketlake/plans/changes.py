"""Jobs over the orders change feed: current rows, audit, lifecycle and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import cdc
from marketlake.operators.pipeline import SILVER_PARTITIONS
from marketlake.operators.silver import partition_date, purchase_month
from marketlake.session import lake_root
from marketlake.sources.lake import external_scan, materialize_table
from marketlake.tables import read_table

# Reference SQL (DuckDB): latest version per order, snapshot first, then drop deletes.
CDC_CURRENT_SQL = """
WITH v AS (
  SELECT 0 AS src, NULL::TIMESTAMP AS extracted_at, NULL::BIGINT AS change_seq, 'I' AS op, * FROM shop_orders
  UNION ALL
  SELECT 1, extracted_at, change_seq, op, order_id, customer_id, order_status, order_purchase_timestamp,
         order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM order_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src DESC, extracted_at DESC NULLS LAST,
                                   change_seq DESC NULLS LAST) AS rn FROM v)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM r WHERE rn = 1 AND op <> 'D'"""
SILVER_ORDERS_SQL = ("SELECT *, CAST(order_purchase_timestamp AS DATE) AS order_purchase_date FROM ("
                     + CDC_CURRENT_SQL + ")")
CHANGE_LOG_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (change_seq) * FROM order_changes)
SELECT order_id, CAST(count(*) AS BIGINT) AS changes,
       CAST((SELECT count(*) FROM order_changes c WHERE c.order_id = d.order_id) - count(*) AS BIGINT) AS replayed_rows,
       CAST(count(*) FILTER (WHERE op = 'D') AS BIGINT) AS deletes,
       arg_max(op, (extracted_at, change_seq)) AS final_op,
       min(extracted_at) AS first_at, max(extracted_at) AS last_at
FROM d GROUP BY order_id"""
ORDER_LIFECYCLE_DURATIONS_SQL = """
WITH a AS (
  SELECT order_id, min(extracted_at) AS first_at,
         min(extracted_at) FILTER (WHERE lower(trim(order_status)) = 'delivered' AND op <> 'D') AS delivered_at
  FROM order_changes GROUP BY order_id)
SELECT order_id, first_at, delivered_at, epoch_us(delivered_at - first_at) / 3600000000.0 AS hours
FROM a WHERE delivered_at IS NOT NULL"""
ORDER_CHANGE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (change_seq) order_id, extracted_at, change_seq FROM order_changes),
g AS (SELECT *, CASE WHEN lag(extracted_at) OVER w IS NULL
                       OR extracted_at - lag(extracted_at) OVER w > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at, change_seq)),
s AS (SELECT *, sum(new) OVER (PARTITION BY order_id ORDER BY extracted_at, change_seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT order_id, min(extracted_at) AS session_start, max(extracted_at) AS session_end, CAST(count(*) AS BIGINT) AS changes
FROM s GROUP BY order_id, session"""

ORDER_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT 0 AS src, NULL::TIMESTAMP AS extracted_at, NULL::BIGINT AS change_seq, 'I' AS op, * FROM shop_orders
  UNION ALL
  SELECT DISTINCT 1, extracted_at, change_seq, op, order_id, customer_id, order_status, order_purchase_timestamp,
         order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM order_changes),
n AS (SELECT *, CAST(row_number() OVER w AS INT) AS version, lead(extracted_at) OVER w AS valid_to
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY src, extracted_at, change_seq))
SELECT order_id, version, extracted_at AS valid_from, valid_to, customer_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM n WHERE op <> 'D'"""


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order with the time span in which it held."""
    return cdc.order_history(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_changes"))


def cdc_current(spark: SparkSession, root: str) -> DataFrame:
    """Current orders: the snapshot with every change applied, deletes removed."""
    return cdc.cdc_current(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_changes"))


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store current orders after the change feed in silver, by purchase month, and read them."""
    orders = partition_date(cdc_current(spark, root))
    materialize_table(spark, purchase_month(orders), f"{lake_root(spark, 'silver_orders')}/silver", "silver", "shop_orders",
                      SILVER_PARTITIONS["shop_orders"])
    return external_scan(spark, "silver", "shop_orders").select(*orders.columns)


def change_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per order in the change feed: changes, replays, deletes, final operation, first and last capture."""
    return cdc.change_log_audit(read_table(spark, root, "order_changes"))


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Hours from an order's first captured change to its first delivered change."""
    return cdc.order_lifecycle_durations(read_table(spark, root, "order_changes"))


def order_change_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of changes per order, split by more than six idle hours."""
    return cdc.order_change_sessions(read_table(spark, root, "order_changes"))
