"""The seven staging models: one row in, one row out, every output column cast.

Each model is a list of SQL expressions over one source table. The same list drives
the DataFrame function (``selectExpr``) and the published view (``CREATE VIEW``), so the
two can never drift apart. Catalyst compiles both to the same projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.functions.scalar import as_int_sql

STAGING_MODELS: dict[str, tuple[str, list[str]]] = {
    "stg_customers": ("customers", [
        "CAST(customer_id AS STRING) AS customer_id",
        "CAST(customer_unique_id AS STRING) AS customer_unique_id",
        "CAST(customer_zip_code_prefix AS STRING) AS customer_zip_code_prefix",
        "CAST(customer_city AS STRING) AS customer_city",
        "CAST(customer_state AS STRING) AS customer_state",
    ]),
    "stg_sellers": ("sellers", [
        "CAST(seller_id AS STRING) AS seller_id",
        "CAST(seller_zip_code_prefix AS STRING) AS seller_zip_code_prefix",
        "CAST(seller_city AS STRING) AS seller_city",
        "CAST(seller_state AS STRING) AS seller_state",
    ]),
    "stg_products": ("products", [
        "CAST(product_id AS STRING) AS product_id",
        "CAST(lower(product_category_name) AS STRING) AS product_category_name",
        f"{as_int_sql('product_name_length')} AS product_name_length",
        f"{as_int_sql('product_description_length')} AS product_description_length",
        f"{as_int_sql('product_photos_qty')} AS product_photos_qty",
        "CAST(product_weight_g AS DOUBLE) AS product_weight_g",
        "CAST(product_length_cm AS DOUBLE) AS product_length_cm",
        "CAST(product_height_cm AS DOUBLE) AS product_height_cm",
        "CAST(product_width_cm AS DOUBLE) AS product_width_cm",
    ]),
    "stg_orders": ("shop_orders", [
        "CAST(order_id AS STRING) AS order_id",
        "CAST(customer_id AS STRING) AS customer_id",
        "CAST(lower(order_status) AS STRING) AS order_status",
        "CAST(order_purchase_timestamp AS TIMESTAMP_NTZ) AS order_purchase_timestamp",
        "CAST(order_approved_at AS DATE) AS order_approved_date",
        "CAST(order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date",
        "CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date",
        "CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date",
        "CAST(order_purchase_date AS DATE) AS order_purchase_date",
        "CAST(year(order_purchase_date) AS INT) AS order_purchase_year",
        "CAST(month(order_purchase_date) AS INT) AS order_purchase_month",
        "CAST(quarter(order_purchase_date) AS INT) AS order_purchase_quarter",
    ]),
    "stg_order_items": ("order_items", [
        "CAST(order_id AS STRING) AS order_id",
        "CAST(order_item_qty AS INT) AS item_quantity",
        "CAST(product_id AS STRING) AS product_id",
        "CAST(seller_id AS STRING) AS seller_id",
        "CAST(shipping_limit_date AS DATE) AS shipping_limit_date",
        "CAST(price AS DOUBLE) AS unit_price",
        "CAST(freight_value AS DOUBLE) AS freight_value",
        "CAST(order_item_id AS STRING) AS order_item_id",
        # Quantity times unit price plus freight once per line; NULL operands give NULL.
        "CAST(CAST(order_item_qty AS INT) AS DOUBLE) * CAST(price AS DOUBLE) "
        "+ CAST(freight_value AS DOUBLE) AS gmv",
    ]),
    "stg_order_payments": ("order_payments", [
        "CAST(order_id AS STRING) AS order_id",
        "CAST(lower(payment_type) AS STRING) AS payment_type",
        "CAST(payment_installments AS INT) AS payment_installments",
    ]),
    "stg_order_reviews": ("order_reviews", [
        "CAST(review_id AS STRING) AS review_id",
        "CAST(order_id AS STRING) AS order_id",
        "CAST(review_score AS INT) AS review_score",
        "CAST(review_comment_title AS STRING) AS review_comment_title",
        "CAST(review_comment_message AS STRING) AS review_comment_message",
        "CAST(review_creation_date AS DATE) AS review_creation_date",
        "CAST(review_answer_timestamp AS TIMESTAMP_NTZ) AS review_answer_timestamp",
    ]),
}


def staging_sql(model: str, source: str) -> str:
    """The model as a SELECT over ``source`` (a table or view name)."""
    _, exprs = STAGING_MODELS[model]
    return "SELECT " + ",\n       ".join(exprs) + f"\nFROM {source}"


def _stage(model: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(*STAGING_MODELS[model][1])


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers: five text columns, no trimming or case change."""
    return _stage("stg_customers", customers)


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers: four text columns."""
    return _stage("stg_sellers", sellers)


def stg_products(products: DataFrame) -> DataFrame:
    """Products: lower-cased category, counts rounded to int, measures as double."""
    return _stage("stg_products", products)


def stg_orders(orders: DataFrame) -> DataFrame:
    """Silver orders: lower-cased status, approval renamed, purchase date and its parts.

    Expects the silver ``order_purchase_date`` column (see ``operators.silver.partition_date``).
    """
    return _stage("stg_orders", orders)


def stg_order_items(items: DataFrame) -> DataFrame:
    """Silver items: quantity and unit price renamed, row id kept, and the line value ``gmv``.

    ``order_item_qty`` is used as a quantity, as the line value needs.
    """
    return _stage("stg_order_items", items)


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payments: order, lower-cased type, instalments; sequence and amount are dropped."""
    return _stage("stg_order_payments", payments)


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews: score as int, creation as date, answer as zone-less timestamp."""
    return _stage("stg_order_reviews", reviews)
