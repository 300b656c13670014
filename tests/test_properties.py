"""Laws the models must obey on the full tables."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

import duckcheck
from marketlake.operators import cdc, mart, reports, staging
from marketlake.plans.base import Staged, silver_items_standin, silver_orders_standin
from marketlake.sources import bronze
from marketlake.streaming import upsert
from marketlake.tables import read_table


def test_staging_keeps_row_counts(spark, sf01):
    sources = {"stg_customers": "customers", "stg_sellers": "sellers", "stg_products": "products",
               "stg_order_payments": "order_payments", "stg_order_reviews": "order_reviews"}
    for model, table in sources.items():
        df = read_table(spark, sf01, table)
        assert getattr(staging, model)(df).count() == df.count()
    assert staging.stg_orders(silver_orders_standin(spark, sf01)).count() == read_table(spark, sf01, "shop_orders").count()
    assert staging.stg_order_items(silver_items_standin(spark, sf01, True)).count() == \
        read_table(spark, sf01, "order_items").count()


def test_mart_rows_per_order_follow_the_fan_out_formula(spark, sf01):
    con = duckcheck.duck(sf01)
    expected = dict(con.execute("""
        WITH g AS (SELECT i.order_id, count(DISTINCT (i.seller_id, i.product_id)) AS groups
                   FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY i.order_id),
             r AS (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY order_id),
             p AS (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id)
        SELECT o.order_id, g.groups * greatest(1, coalesce(r.n, 0)) * greatest(1, coalesce(p.n, 0))
        FROM shop_orders o JOIN g ON o.order_id = g.order_id
        LEFT JOIN r ON o.order_id = r.order_id LEFT JOIN p ON o.order_id = p.order_id""").fetchall())
    got = {r.order_id: r["count"] for r in Staged(spark, sf01).obt().groupBy("order_id").count().collect()}
    assert got == expected


def test_total_gmv_is_the_sum_of_line_values_when_keys_hold(spark, sf01):
    s = Staged(spark, sf01)
    items = (s.items.join(s.products.select("product_id"), "product_id", "left_semi")
             .join(s.orders.select("order_id"), "order_id", "left_semi"))
    total = reports.gmv_total(mart.item_grain(s.orders, items, s.products)).first()
    lines = items.agg(F.sum("gmv"), F.sum("item_quantity")).first()
    assert abs(total.gmv - lines[0]) < 1e-6 and total.item_quantity == lines[1]
    # Extra reviews or payments multiply the wide table's rows but never the totals.
    obt = mart.orders_obt(s.orders, items, s.products, s.reviews.unionByName(s.reviews),
                          s.payments.unionByName(s.payments))
    from_obt = reports.gmv_total(mart.item_grain_from_obt(obt)).first()
    assert abs(from_obt.gmv - total.gmv) < 1e-6 and from_obt[1:] == total[1:]


def test_upserts_equal_the_batch_reduction_however_the_feed_arrives(spark, sf001):
    snapshot = read_table(spark, sf001, "shop_orders")
    changes = read_table(spark, sf001, "order_changes")
    expected = sorted(tuple(r) for r in cdc.cdc_current(snapshot, changes).collect())
    rows = changes.collect()
    schema = changes.schema
    for seed in (1, 2):
        rnd = random.Random(seed)
        feed = rows + rnd.sample(rows, len(rows) // 10)  # replays
        rnd.shuffle(feed)                                 # any arrival order
        cuts = sorted(rnd.sample(range(1, len(feed)), 4))
        root = tempfile.mkdtemp(prefix="laws-")
        gen = upsert.open_feed(snapshot, f"{root}/state")
        for batch_id, (lo, hi) in enumerate(zip([0] + cuts, cuts + [len(feed)])):
            bronze.bronze_append_batch(spark, spark.createDataFrame(feed[lo:hi], schema), gen, batch_id)
        got = sorted(tuple(r) for r in upsert.latest_orders(spark, f"{root}/state").collect())
        assert got == expected


def test_checks_pass_on_clean_columns(spark, sf01):
    from marketlake.operators import quality
    products = read_table(spark, sf01, "products")
    assert quality.check_unique(products, ["product_id"]).isEmpty()
    assert quality.check_primary_key(products, ["product_id"]).isEmpty()
    assert quality.check_not_null(products, "product_id").isEmpty()
    items = read_table(spark, sf01, "order_items")
    assert quality.check_foreign_key(items.where("product_id IS NULL"), products, "product_id").isEmpty()


def test_category_months_add_up_to_the_month_totals(spark, sf01):
    grain = Staged(spark, sf01).grain()
    by_month = {(r.order_purchase_year, r.order_purchase_month): r
                for r in reports.gmv_by_period(grain, "month").collect()}
    cat = (reports.category_month_growth(grain).groupBy("order_purchase_year", "order_purchase_month")
           .agg(F.sum("gmv").alias("gmv"), F.sum("item_quantity").alias("qty"), F.sum("orders").alias("orders"))
           .collect())
    assert {(r.order_purchase_year, r.order_purchase_month) for r in cat} == set(by_month)
    for r in cat:
        m = by_month[(r.order_purchase_year, r.order_purchase_month)]
        assert abs((r.gmv or 0.0) - (m.gmv or 0.0)) <= 1e-6 * max(1.0, abs(m.gmv or 0.0))
        assert r.qty == m.item_quantity
        # An order spanning several categories counts once per category.
        assert r.orders >= m.orders
