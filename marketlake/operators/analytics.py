"""Operational analytics straight from the source tables: delivery, shipping, reviews,
customers, payments, freight and geography.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.scalar import haversine_km, line_gmv, month_start, normalized_label


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose normalised status is 'delivered', with purchase and delivery dates."""
    return orders.where((normalized_label("order_status") == "delivered")
                        & F.col("order_purchase_timestamp").isNotNull()
                        & F.col("order_delivered_customer_date").isNotNull())


def _with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state: count, mean delivery days and late share.

    An order is late when delivered after a known estimate; a missing customer or state
    falls into the NULL state.
    """
    d = _with_state(delivered_orders(orders), customers)
    days = F.datediff("order_delivered_customer_date", "order_purchase_timestamp")
    late = F.when(F.col("order_estimated_delivery_date").isNotNull()
                  & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")), 1).otherwise(0)
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(days).alias("avg_delivery_days"), F.avg(late).alias("late_share"))


def delivery_estimate_accuracy(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How well delivery estimates hold, per customer state and purchase month.

    Over delivered orders with a known estimate: days early (estimate minus delivery
    date, negative when late), its mean and sample standard deviation (NULL for a single
    order), and the share delivered on or before the estimate. A consistently large mean
    shows padded estimates; a large spread shows estimates that cannot be relied on. A
    missing customer or state falls into the NULL state.
    """
    d = _with_state(delivered_orders(orders).where(F.col("order_estimated_delivery_date").isNotNull()), customers)
    early = F.datediff("order_estimated_delivery_date", "order_delivered_customer_date")
    return (d.select("customer_state", month_start("order_purchase_timestamp").alias("purchase_month"),
                     early.alias("_early"))
            .groupBy("customer_state", "purchase_month").agg(
                F.count(F.lit(1)).alias("orders"), F.avg("_early").alias("avg_days_early"),
                F.stddev_samp("_early").alias("stddev_days_early"),
                F.avg(F.when(F.col("_early") >= 0, 1).otherwise(0)).alias("on_time_share")))


def delivery_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_state, delivery days) of every delivered order."""
    d = _with_state(delivered_orders(orders), customers)
    return d.select("customer_state",
                    F.datediff("order_delivered_customer_date", "order_purchase_timestamp").alias("days"))


def seller_late_shipping(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: distinct item lines and the share handed to the carrier after the limit."""
    lines = items.dropDuplicates().select("order_id", "seller_id", "shipping_limit_date")
    o = orders.select("order_id", "order_delivered_carrier_date")
    j = (lines.join(o, "order_id", "inner")
         .where(F.col("order_delivered_carrier_date").isNotNull() & F.col("shipping_limit_date").isNotNull()))
    late = F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), 1).otherwise(0)
    return (j.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(late).cast("long").alias("late_lines"))
            .select("seller_id", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share")))


def seller_delivery_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders late against their estimate, with the hand-off split out.

    A seller's order is an (order, seller) pair of item lines in a delivered order whose
    delivery date and estimate are known. It is late when delivered after the estimate;
    its hand-off is late when the carrier received it after the earliest shipping limit
    of that seller's lines in the order. Late orders are split into those whose hand-off
    was late (the seller's delay) and those handed off in time (the carrier's delay).
    Mean hand-off days run from purchase to carrier, mean transit days from carrier to
    customer, each over the orders where both dates are known.

    Lines are joined to orders on the order id first, so the per-(order, seller) limit is
    taken on the join's partitioning without another shuffle; the per-seller totals are
    a partial aggregation, so a seller holding a third of all lines is summed in every
    task before its single final row is formed.
    """
    o = (delivered_orders(orders).where(F.col("order_estimated_delivery_date").isNotNull())
         .select("order_id", "order_purchase_timestamp", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"))
    lines = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "shipping_limit_date")
    dates = ["order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date",
             "order_estimated_delivery_date"]
    # Grouping by the order's dates too keeps the result exact (and repeated order rows
    # counted once) without picking an arbitrary row; the join's partitioning on the
    # order id already satisfies this grouping.
    per_order = lines.join(o, "order_id", "inner").groupBy("order_id", "seller_id", *dates).agg(
        F.min("shipping_limit_date").alias("limit"))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    late_handoff = F.coalesce(F.col("order_delivered_carrier_date") > F.col("limit"), F.lit(False))

    def flag(c):
        return F.when(c, 1).otherwise(0)

    g = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(flag(late)).cast("long").alias("late_orders"),
        F.sum(flag(late_handoff)).cast("long").alias("late_handoff_orders"),
        F.sum(flag(late & late_handoff)).cast("long").alias("late_with_late_handoff"),
        F.avg(F.datediff("order_delivered_carrier_date", "order_purchase_timestamp")).alias("avg_handoff_days"),
        F.avg(F.datediff("order_delivered_customer_date", "order_delivered_carrier_date")).alias("avg_transit_days"))
    return g.select("seller_id", "orders", "late_orders", (F.col("late_orders") / F.col("orders")).alias("late_share"),
                    "late_handoff_orders", "late_with_late_handoff",
                    (F.col("late_orders") - F.col("late_with_late_handoff")).alias("late_with_timely_handoff"),
                    "avg_handoff_days", "avg_transit_days")


DELAY_BUCKETS = "CASE WHEN d <= 0 THEN 'on_time' WHEN d <= 7 THEN '1-7' WHEN d <= 14 THEN '8-14' ELSE '15+' END"


def review_vs_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score and low-score share by how late delivery was against its estimate."""
    r = reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_score")
    o = (orders.where(F.col("order_delivered_customer_date").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull())
         .select("order_id", F.datediff("order_delivered_customer_date", "order_estimated_delivery_date").alias("d")))
    j = r.join(o, "order_id", "inner").withColumn("delay_bucket", F.expr(DELAY_BUCKETS))
    return j.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1).otherwise(0)).alias("low_share"))


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the person who placed them (``customer_unique_id``); unknown persons drop out."""
    c = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    return orders.join(c, "customer_id", "inner")


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly retention: persons by month of first purchase and whole months since then.

    Person-months are made distinct first (partial aggregation collapses a frequent
    buyer's orders), so the per-person window holds at most one row per month.
    """
    pm = (person_orders(orders, customers)
          .where(F.col("order_purchase_timestamp").isNotNull())
          .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month")).distinct())
    pm = pm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    agg = pm.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("persons"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return agg.select("cohort_month", "months_since", "persons", size.alias("cohort_size"),
                      (F.col("persons") / size).alias("retention"))


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and money paid per person.

    Recency is measured from the latest purchase date of all orders (a scalar
    subquery); money sums distinct payment rows of the person's orders.
    """
    po = person_orders(orders, customers).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    paid = (payments.dropDuplicates().groupBy("order_id")
            .agg(F.sum(F.col("payment_value").cast("double")).alias("paid")))
    per_person = po.join(paid, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("paid"), F.lit(0.0))).alias("monetary"))
    latest = orders.agg(F.max("order_purchase_timestamp")).scalar()
    return per_person.select("customer_unique_id", F.col("last_purchase").cast("date").alias("last_purchase"),
                             F.datediff(latest, F.col("last_purchase")).cast("int").alias("recency_days"),
                             "orders", "monetary")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per normalised status (NULL one group) and their share of all orders.

    Every order falls in exactly one status group, so the total is the sum of the group
    counts: the scalar subquery reads the few grouped rows (its aggregation exchange is
    reused), not the orders table a second time.
    """
    by_status = (orders.groupBy(normalized_label("order_status").alias("order_status"))
                 .agg(F.count(F.lit(1)).alias("orders")))
    total = by_status.agg(F.sum("orders")).scalar()
    return by_status.select("order_status", "orders", (F.col("orders") / total).alias("share"))


def installments_profile(payments: DataFrame) -> DataFrame:
    """Distinct payments and their value by normalised type and instalment count."""
    p = payments.dropDuplicates()
    return p.groupBy(normalized_label("payment_type").alias("payment_type"),
                     F.col("payment_installments").cast("int").alias("payment_installments")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("payment_value").cast("double")).alias("total_value"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"))


def review_answer_time(reviews: DataFrame) -> DataFrame:
    """Reviews and mean days to answer per month of review creation."""
    r = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    return r.groupBy(month_start("review_creation_date").alias("creation_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.datediff(F.col("review_answer_timestamp").cast("date"), "review_creation_date")).alias("avg_answer_days"))


def freight_share_by_category(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Share of line value that is freight, per lower-cased category (NULL one group)."""
    lines = (stg_items.where(F.col("item_quantity").isNotNull() & F.col("unit_price").isNotNull()
                             & F.col("freight_value").isNotNull())
             .join(stg_products.select("product_id", F.col("product_category_name").alias("product_category")),
                   "product_id", "inner"))
    agg = lines.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"), F.sum("gmv").alias("value"))
    share = F.when(F.col("value") == 0, F.lit(None).cast("double")).otherwise(F.col("freight") / F.col("value"))
    return agg.select("product_category", "lines", "freight", "value", share.alias("freight_share"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame,
                           abs_tol: float = 0.01, rel_tol: float = 0.001) -> DataFrame:
    """Orders whose payments differ from the value of their item lines beyond a tolerance."""
    value = (items.groupBy("order_id")
             .agg(F.sum(line_gmv("order_item_qty", "price", "freight_value")).alias("items_value")))
    paid = payments.groupBy("order_id").agg(F.sum(F.col("payment_value").cast("double")).alias("paid"))
    j = (orders.select("order_id").join(value, "order_id", "left").join(paid, "order_id", "left")
         .select("order_id", F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
                 F.coalesce("paid", F.lit(0.0)).alias("paid")))
    diff = F.col("paid") - F.col("items_value")
    return (j.where(F.abs(diff) > F.lit(abs_tol) + F.lit(rel_tol) * F.col("items_value"))
            .select("order_id", "items_value", "paid", diff.alias("difference")))


def duplicate_item_lines(items: DataFrame) -> DataFrame:
    """Distinct item rows (NULLs equal to NULLs) occurring more than once, with copies."""
    return (items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def products_english_names(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their (lower-cased) category and its English name, NULL when unknown."""
    t = translation.select(F.lower("product_category_name").alias("product_category_name"),
                           "product_category_name_english")
    p = products.select("product_id", F.lower("product_category_name").alias("product_category_name"))
    return p.join(t, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english")


VALID_LAT = (-34.0, 5.5)
VALID_LNG = (-74.0, -34.0)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean location per zip prefix over points inside the country's bounding box."""
    valid = (geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull()
                               & F.col("geolocation_lat").between(*VALID_LAT)
                               & F.col("geolocation_lng").between(*VALID_LNG)))
    return valid.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"), F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def seller_customer_distance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Mean great-circle distance between each seller and the customers of its orders.

    Pairs are distinct (order, seller). Zip prefixes are skewed towards busy areas and
    one seller holds a large share of lines; both lookups are equi-joins that adaptive
    execution broadcasts when the centroid and seller sides are small and splits when
    a key is skewed.
    """
    pairs = items.select("order_id", "seller_id").where(F.col("seller_id").isNotNull()).distinct()
    cust = (orders.select("order_id", "customer_id")
            .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("czip")), "customer_id"))
    sell = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("szip"))
    cc = centroids.select(F.col("geolocation_zip_code_prefix").alias("czip"), F.col("lat").alias("clat"),
                          F.col("lng").alias("clng"))
    sc = centroids.select(F.col("geolocation_zip_code_prefix").alias("szip"), F.col("lat").alias("slat"),
                          F.col("lng").alias("slng"))
    j = (pairs.join(cust, "order_id").join(cc, "czip").join(sell, "seller_id").join(sc, "szip"))
    return j.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"),
                                      F.avg(haversine_km("slat", "slng", "clat", "clng")).alias("avg_km"))


def repeat_buyer_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase: persons, persons with more than one order, and their share."""
    po = person_orders(orders, customers).where(F.col("order_purchase_timestamp").isNotNull())
    per_person = po.groupBy("customer_unique_id").agg(
        month_start(F.min("order_purchase_timestamp")).alias("cohort_month"),
        F.count(F.lit(1)).alias("_orders"))
    return per_person.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("_orders") > 1, 1)).alias("repeat_persons")).select(
        "cohort_month", "persons", "repeat_persons", (F.col("repeat_persons") / F.col("persons")).alias("repeat_share"))


#: A word of any alphabet: letters, each with the combining marks that follow it.
WORD = r"(?:\p{L}\p{M}*+)++"


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word of review titles and messages: reviews with it, low ones among them, and lift.

    Only scores from 1 to 5 count, 1 and 2 as low. Lift compares the share of low reviews among
    those with the word with their share among all, and is NULL if none is low.
    """
    counted = reviews.where(F.col("review_score").between(1, 5)).withColumn("_low", F.col("review_score") <= 2)
    share = counted.agg(F.try_divide(F.count_if("_low"), F.count(F.lit(1)))).scalar()
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0)) for c in ("review_comment_title", "review_comment_message")]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    per_word = counted.select(F.explode(words).alias("word"), "_low").groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("_low").alias("low_reviews"))
    return per_word.withColumn("lift", F.try_divide(F.col("low_reviews") / F.col("reviews"), share))
