"""Jobs for single silver tables and their cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import silver
from marketlake.tables import read_table

SILVER_GEOLOCATION_SQL = """
SELECT *, substring(geolocation_zip_code_prefix, 1, 1) AS geolocation_zip_code_prefix_1,
       substring(geolocation_zip_code_prefix, 1, 2) AS geolocation_zip_code_prefix_2,
       substring(geolocation_zip_code_prefix, 1, 3) AS geolocation_zip_code_prefix_3,
       substring(geolocation_zip_code_prefix, 1, 4) AS geolocation_zip_code_prefix_4
FROM geolocation"""
CONFORM_TYPES_SQL = """
SELECT product_id, product_category_name,
       CAST(round_even(CAST(product_name_length AS DOUBLE), 0) AS INTEGER) AS product_name_length,
       CAST(round_even(CAST(product_description_length AS DOUBLE), 0) AS INTEGER) AS product_description_length,
       CAST(round_even(CAST(product_photos_qty AS DOUBLE), 0) AS INTEGER) AS product_photos_qty,
       CAST(product_weight_g AS DOUBLE) AS product_weight_g, CAST(product_length_cm AS DOUBLE) AS product_length_cm,
       CAST(product_height_cm AS DOUBLE) AS product_height_cm, CAST(product_width_cm AS DOUBLE) AS product_width_cm
FROM products"""
FOLD_CITY_NAMES_SQL = """
SELECT customer_id, customer_city,
       translate(customer_city, 'ãáâàéêíóôõúüçñÃÁÂÀÉÊÍÓÔÕÚÜÇÑ', 'aaaaeeiooouucnAAAAEEIOOOUUCN') AS customer_city_folded
FROM customers"""


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation points with the first one to four characters of their zip prefix."""
    return silver.zip_levels(read_table(spark, root, "geolocation"))


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item lines with a unique, repeatable row id."""
    return silver.row_key(read_table(spark, root, "order_items"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Products with counts as int (rounded half to even) and measures as double."""
    return silver.conform_product_types(read_table(spark, root, "products"))


def fold_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Customer city names with accented Latin letters folded to plain ones."""
    c = read_table(spark, root, "customers").select("customer_id", "customer_city")
    return silver.fold_city(c, "customer_city", "customer_city_folded")
