"""Learning jobs: customer segments, low-review risk and delivery-time prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analytics, models
from marketlake.tables import read_table


def customer_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """K-means segments of persons by recency, frequency and money paid."""
    rfm = analytics.customer_rfm(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"),
                                 read_table(spark, root, "order_payments"))
    return models.customer_segments(rfm, k)


def low_review_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression for low review scores; returns probabilities with a stable split."""
    return models.low_review_model(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"),
                                   read_table(spark, root, "order_payments"), read_table(spark, root, "order_reviews"))


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees predicting days to delivery; returns predictions with a stable split."""
    feats = models.delivery_features(
        read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"),
        read_table(spark, root, "customers"), read_table(spark, root, "sellers"),
        analytics.zip_centroids(read_table(spark, root, "geolocation")))
    return models.delivery_days_model(feats)
