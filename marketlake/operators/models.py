"""Learning jobs on the marketplace data, with Spark MLlib (distributed training).

Rows are split into training and held-out sets by a hash of their key, so a split is
the same on every run and independent of partitioning. Each job returns one row per
entity with its split, label and prediction; quality is judged on the held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.scalar import haversine_km, line_gmv, normalized_label

SEED = 42


def hash_split(key: str, test_share: float = 0.2):
    """'test' for a stable ``test_share`` of keys, else 'train'."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(10_000)) / F.lit(10_000.0)
    return F.when(u < test_share, F.lit("test")).otherwise(F.lit("train"))


def customer_segments(rfm: DataFrame, k: int = 4, max_iter: int = 40) -> DataFrame:
    """Cluster persons by recency, frequency and money paid (log-scaled, standardised) with k-means."""
    feats = rfm.select("customer_unique_id", "recency_days", "orders", "monetary",
                       F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_r"),
                       F.log1p(F.col("orders").cast("double")).alias("_f"),
                       F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m")).na.fill(0.0, ["_r", "_f", "_m"])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=SEED, maxIter=max_iter),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("customer_unique_id", "recency_days", "orders", "monetary",
                                         F.col("segment").cast("int").alias("segment"))


def order_features(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: delivery timing, item, freight and payment features."""
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.countDistinct("seller_id").cast("double").alias("sellers"),
        F.coalesce(F.sum(line_gmv("order_item_qty", "price", "freight_value")), F.lit(0.0)).alias("value"),
        F.coalesce(F.sum(F.col("freight_value").cast("double")), F.lit(0.0)).alias("freight"))
    pay = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.coalesce(F.max("payment_installments"), F.lit(0)).cast("double").alias("installments"))
    o = orders.select(
        "order_id",
        F.coalesce(F.datediff("order_delivered_customer_date", "order_purchase_timestamp"), F.lit(0)).cast("double")
        .alias("delivery_days"),
        F.coalesce(F.datediff("order_delivered_customer_date", "order_estimated_delivery_date"), F.lit(0)).cast("double")
        .alias("delay_days"),
        F.when(F.col("order_delivered_customer_date").isNull(), 1.0).otherwise(0.0).alias("undelivered"),
        F.when(normalized_label("order_status") == "canceled", 1.0).otherwise(0.0).alias("canceled"))
    return (o.join(it, "order_id", "left").join(pay, "order_id", "left")
            .na.fill(0.0, ["lines", "sellers", "value", "freight", "payments", "installments"]))


LOW_REVIEW_FEATURES = ["delivery_days", "delay_days", "undelivered", "canceled", "lines", "sellers", "value",
                       "freight", "payments", "installments"]


def low_review_model(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Logistic regression predicting a low review score (1 or 2) from an order's facts.

    One row per review with a score from 1 to 5: split, label, predicted probability of a
    low score and the predicted class.
    """
    r = reviews.where(F.col("review_score").between(1, 5)).select(
        "review_id", "order_id", F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0).alias("label"))
    data = r.join(order_features(orders, items, payments), "order_id", "inner").withColumn("split", hash_split("order_id"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=LOW_REVIEW_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "review_id", "order_id", "split", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_low"), F.col("prediction").cast("int").alias("predicted"))


def delivery_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                      centroids: DataFrame) -> DataFrame:
    """Per delivered order: days to deliver, distance, freight, items and the two states."""
    o = orders.where(F.col("order_delivered_customer_date").isNotNull()
                     & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id",
        F.datediff("order_delivered_customer_date", "order_purchase_timestamp").cast("double").alias("days"),
        F.month("order_purchase_timestamp").cast("double").alias("month"))
    lead_seller = items.groupBy("order_id").agg(
        F.min("seller_id").alias("seller_id"), F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.sum(F.col("freight_value").cast("double")), F.lit(0.0)).alias("freight"),
        F.coalesce(F.sum(F.col("price").cast("double") * F.col("order_item_qty")), F.lit(0.0)).alias("value"))
    c = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("czip"),
                         F.coalesce("customer_state", F.lit("?")).alias("customer_state"))
    s = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("szip"),
                       F.coalesce("seller_state", F.lit("?")).alias("seller_state"))
    cc = centroids.select(F.col("geolocation_zip_code_prefix").alias("czip"), F.col("lat").alias("clat"),
                          F.col("lng").alias("clng"))
    sc = centroids.select(F.col("geolocation_zip_code_prefix").alias("szip"), F.col("lat").alias("slat"),
                          F.col("lng").alias("slng"))
    j = (o.join(lead_seller, "order_id", "inner").join(c, "customer_id", "left").join(s, "seller_id", "left")
         .join(cc, "czip", "left").join(sc, "szip", "left"))
    dist = haversine_km("slat", "slng", "clat", "clng")
    return j.select("order_id", "days", "month", "lines", "freight", "value",
                    F.coalesce(dist, F.lit(-1.0)).alias("distance_km"),
                    F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
                    F.coalesce("seller_state", F.lit("?")).alias("seller_state"))


def delivery_days_model(features: DataFrame, max_iter: int = 20) -> DataFrame:
    """Gradient-boosted trees predicting days from purchase to delivery.

    One row per delivered order: split, actual days and predicted days.
    """
    data = features.withColumn("split", hash_split("order_id"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["_cs", "_ss"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cs", "_ss"], outputCols=["_csv", "_ssv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["month", "lines", "freight", "value", "distance_km", "_csv", "_ssv"],
                        outputCol="_x"),
        # Shallow, shrunk trees with large leaves: where the features say little, the
        # prediction stays near the mean instead of fitting noise.
        GBTRegressor(featuresCol="_x", labelCol="days", maxIter=max_iter, maxDepth=3, stepSize=0.05,
                     minInstancesPerNode=50, seed=SEED),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select("order_id", "split", "days", F.col("prediction").alias("predicted_days"))
