"""Shared loading for jobs: raw tables to the staged frames the models read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import mart, staging
from marketlake.operators.silver import partition_date, row_key
from marketlake.tables import read_table


def silver_orders_standin(spark: SparkSession, root: str) -> DataFrame:
    """The exported orders with the silver purchase-date column added."""
    return partition_date(read_table(spark, root, "shop_orders"))


def silver_items_standin(spark: SparkSession, root: str, with_row_key: bool = False) -> DataFrame:
    """The exported items; the silver row id is computed only when asked for."""
    items = read_table(spark, root, "order_items")
    if with_row_key:
        return row_key(items)
    return items.withColumn("order_item_id", F.lit(None).cast("string"))


class Staged:
    """Lazily built staged frames over one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @property
    def orders(self) -> DataFrame:
        return staging.stg_orders(silver_orders_standin(self.spark, self.root))

    @property
    def items(self) -> DataFrame:
        return staging.stg_order_items(silver_items_standin(self.spark, self.root))

    @property
    def products(self) -> DataFrame:
        return staging.stg_products(read_table(self.spark, self.root, "products"))

    @property
    def reviews(self) -> DataFrame:
        return staging.stg_order_reviews(read_table(self.spark, self.root, "order_reviews"))

    @property
    def payments(self) -> DataFrame:
        return staging.stg_order_payments(read_table(self.spark, self.root, "order_payments"))

    def obt(self) -> DataFrame:
        return mart.obt_from_grain(self.grain(), self.reviews, self.payments)

    def grain(self) -> DataFrame:
        return mart.item_grain(self.orders, self.items, self.products)

    def scores(self) -> DataFrame:
        return mart.order_scores(self.grain(), self.reviews)

    def review_means(self) -> DataFrame:
        return mart.review_means(self.reviews)
