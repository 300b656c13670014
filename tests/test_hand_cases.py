"""Small hand-computed cases: fan-out, NULLs, orphans, row ids, folding and checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import mart, quality, reports, silver, staging
from marketlake.functions.scalar import fold_accents

D = dt.date(2022, 3, 15)


@pytest.fixture(scope="module")
def tiny(spark):
    """Four orders, two products (p9 unknown); only o1 has reviews and payments."""
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i}", "Delivered", D, D, D, D, D) for i in (1, 2, 3, 4)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp date, "
        "order_approved_at date, order_delivered_carrier_date date, order_delivered_customer_date date, "
        "order_estimated_delivery_date date")
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", D, 10.0, 2.5), ("o1", 2, "p1", "s1", D, 10.0, 2.5),
         ("o2", 1, "p2", "s2", D, 40.0, 5.0), ("o2", 1, "p1", "s2", D, 8.0, None),
         ("o4", 1, "p9", "s1", D, 7.0, 1.0)],
        "order_id string, order_item_qty int, product_id string, seller_id string, shipping_limit_date date, "
        "price float, freight_value float")
    products = spark.createDataFrame(
        [("p1", "Beleza", 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("p2", None, 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "product_id string, product_category_name string, product_name_length float, "
        "product_description_length float, product_photos_qty float, product_weight_g float, "
        "product_length_cm float, product_height_cm float, product_width_cm float")
    reviews = spark.createDataFrame(
        [("r1", "o1", 5, None, None, D, D), ("r2", "o1", 3, None, None, D, D)],
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date date, review_answer_timestamp date")
    payments = spark.createDataFrame(
        [("o1", 1, "CREDIT_CARD", 3, 20.0), ("o1", 2, "voucher", 1, 10.0), ("o1", 3, "voucher", 1, 5.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value float")
    so = staging.stg_orders(silver.partition_date(orders))
    si = staging.stg_order_items(silver.row_key(items))
    return so, si, staging.stg_products(products), staging.stg_order_reviews(reviews), \
        staging.stg_order_payments(payments)


def test_mart_fans_out_as_the_row_formula_says(tiny):
    obt = mart.orders_obt(*tiny)
    rows = obt.select("order_id", "review_score", "payment_type", "product_id", "product_category",
                      "item_quantity", "gmv").collect()
    assert len(rows) == 8
    counts = {}
    for r in rows:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    assert counts[("o1", 5, "voucher", "p1", "beleza", 3, 35.0)] == 2
    assert counts[("o1", 3, "credit_card", "p1", "beleza", 3, 35.0)] == 1
    assert counts[("o2", None, None, "p2", None, 1, 45.0)] == 1
    assert counts[("o2", None, None, "p1", "beleza", 1, None)] == 1
    assert {r.order_id for r in rows} == {"o1", "o2"}
    assert obt.agg(F.sum("gmv")).first()[0] == 255.0


def test_reports_undo_the_fan_out(tiny):
    so, si, sp, sr, spay = tiny
    grain = mart.item_grain(so, si, sp)
    assert tuple(reports.gmv_total(grain).first()) == (80.0, 5, 2)
    scores = mart.order_review_score(so, si, sp, sr)
    assert {r.order_id: r.order_score for r in scores.collect()} == {"o1": 4.0, "o2": None}
    avg = reports.average_reviews(grain, mart.review_means(sr), ["product_category"]).collect()
    assert {r.product_category: (r.avg_score, r.orders_scored) for r in avg} == {"beleza": (4.0, 1), None: (None, 0)}
    obt = mart.orders_obt(*tiny)
    assert sorted(tuple(r) for r in mart.item_grain_from_obt(obt).collect()) == sorted(tuple(r) for r in grain.collect())
    pm = {r.payment_type: (r.orders, r.share) for r in reports.payment_methods(grain, spay).collect()}
    assert pm == {"credit_card": (1, 0.5), "voucher": (1, 0.5), None: (1, 0.5)}


def test_every_period_grain_adds_up_to_the_total(spark, sf001):
    from marketlake.plans.base import Staged
    grain = Staged(spark, sf001).grain()
    total = reports.gmv_total(grain).first()
    for g in ("day", "month", "quarter", "year"):
        agg = reports.gmv_by_period(grain, g).agg(F.sum("gmv"), F.sum("item_quantity"), F.sum("orders")).first()
        assert (round(agg[0], 2), agg[1], agg[2]) == (round(total.gmv, 2), total.item_quantity, total.orders)


def test_row_ids_are_unique_and_repeatable(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), ("b", None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    first = sorted(r.order_item_id for r in silver.row_key(df).collect())
    second = sorted(r.order_item_id for r in silver.row_key(df.repartition(3)).collect())
    assert len(set(first)) == 5 and first == second


def test_row_ids_of_a_huge_group_are_spread_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(silver, "ROW_KEY_CHUNK", 3)
    df = spark.createDataFrame([("x", 1)] * 10 + [("y", 2)], "k string, v int")
    ids = [r.order_item_id for r in silver.row_key(df).collect()]
    assert len(ids) == 11 and len(set(ids)) == 11


def test_zip_levels_keep_leading_zeros(spark):
    df = spark.createDataFrame([("01037",), ("12",), (None,)], "geolocation_zip_code_prefix string")
    out = silver.zip_levels(df).collect()
    assert tuple(out[0])[1:] == ("0", "01", "010", "0103")
    assert tuple(out[1])[1:] == ("1", "12", "12", "12")
    assert tuple(out[2])[1:] == (None, None, None, None)


def test_fold_accents_is_idempotent_and_keeps_case(spark):
    df = spark.createDataFrame([("são paulo",), ("BRASÍLIA ",), ("Açaí-Ñandú",), (None,)], "c string")
    once = df.select(fold_accents("c").alias("c"))
    twice = once.select(fold_accents("c").alias("c"))
    assert [r.c for r in once.collect()] == ["sao paulo", "BRASILIA ", "Acai-Nandu", None]
    assert once.collect() == twice.collect()


def test_counts_round_half_to_even_and_fail_out_of_range(spark):
    df = spark.createDataFrame([(2.5, "p"), (3.5, "q"), (None, "r")], "product_name_length double, product_id string")
    out = silver.conform_types(df, silver.PRODUCT_TYPES.__class__(
        [f for f in silver.PRODUCT_TYPES.fields if f.name in ("product_id", "product_name_length")]))
    assert [r.product_name_length for r in out.orderBy("product_id").collect()] == [2, 4, None]
    bad = spark.createDataFrame([(3e10, "p")], "product_name_length double, product_id string")
    with pytest.raises(Exception):
        silver.conform_types(bad, out.schema).collect()


def test_checks_find_planted_faults(spark):
    u = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.check_unique(u, ["k"]).collect()] == [("a", 2)]
    assert quality.check_not_null(spark.createDataFrame([("a",), (None,)], "k string"), "k").count() == 1
    s = spark.createDataFrame([(0,), (3,), (6,), (None,)], "s int")
    assert sorted(r.s for r in quality.check_accepted_values(s, "s", [1, 2, 3, 4, 5]).collect()) == [0, 6]
    pk = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert sorted((r.k or "") for r in quality.check_primary_key(pk, ["k"]).collect()) == ["", "a"]
    child = spark.createDataFrame([("p1",), ("p9",), (None,)], "product_id string")
    parent = spark.createDataFrame([("p1",)], "product_id string")
    assert [r.product_id for r in quality.check_foreign_key(child, parent, "product_id").collect()] == ["p9"]


def test_type_check_flags_bad_text_only(spark):
    from pyspark.sql import types as T
    raw = spark.createDataFrame([("x", "12", "2017-10-02"), (None, "zz", "2017-10-02"), ("", "7", "not a date")],
                                "d string, n string, e string")
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("n", T.IntegerType()),
                           T.StructField("e", T.DateType())])
    bad = {(r.column_name, r.value) for r in quality.check_types(raw, schema).collect()}
    assert bad == {("d", "x"), ("n", "zz"), ("e", "not a date")}


def test_quality_report_reports_and_never_raises(spark):
    t = spark.createDataFrame([("a", None, 7), ("a", "x", 3)], "review_id string, order_id string, review_score int")
    rules = [quality.Rule("order_reviews", "review_id", "unique"), quality.Rule("order_reviews", "order_id", "not_null"),
             quality.Rule("order_reviews", "review_score", "accepted_values", (1, 2, 3, 4, 5))]
    got = {(r.column_name, r.check_name): r.failures for r in quality.quality_report({"order_reviews": t}, rules).collect()}
    assert got == {("review_id", "unique"): 1, ("order_id", "not_null"): 1, ("review_score", "accepted_values"): 1}


def test_seller_delivery_sla_splits_late_orders_by_hand_off(spark):
    from marketlake.operators.analytics import seller_delivery_sla

    def day(n):
        return D + dt.timedelta(days=n)

    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", D, D, day(3), day(10), day(8)),     # late, handed off late
         ("o2", "c2", "DELIVERED ", D, D, day(1), day(10), day(8)),    # late, handed off in time
         ("o3", "c3", "delivered", D, D, day(1), day(5), day(8)),      # on time
         ("o4", "c4", "delivered", D, D, None, day(9), day(8)),        # late, no carrier date
         ("o5", "c5", "shipped", D, D, day(1), None, day(8)),          # not delivered: left out
         ("o6", "c6", "delivered", D, D, day(1), day(5), None)],       # no estimate: left out
        "order_id string, customer_id string, order_status string, order_purchase_timestamp date, "
        "order_approved_at date, order_delivered_carrier_date date, order_delivered_customer_date date, "
        "order_estimated_delivery_date date")
    items = spark.createDataFrame(
        [("o1", "s1", day(2)), ("o1", "s1", day(4)), ("o1", "s2", day(4)), ("o2", "s1", day(2)),
         ("o2", "s1", day(2)), ("o3", "s1", None), ("o4", "s2", day(2)), ("o5", "s1", day(2)),
         ("o6", "s1", day(2)), ("o3", None, day(2))],
        "order_id string, seller_id string, shipping_limit_date date")
    got = {r.seller_id: r.asDict() for r in seller_delivery_sla(items, orders).collect()}
    assert set(got) == {"s1", "s2"}
    # s1: o1 (limit = earliest, day 2: hand-off late), o2 (in time), o3 (on time, no limit).
    assert (got["s1"]["orders"], got["s1"]["late_orders"], got["s1"]["late_handoff_orders"],
            got["s1"]["late_with_late_handoff"], got["s1"]["late_with_timely_handoff"]) == (3, 2, 1, 1, 1)
    assert got["s1"]["avg_handoff_days"] == pytest.approx(5 / 3)
    assert got["s1"]["avg_transit_days"] == pytest.approx((7 + 9 + 4) / 3)
    # s2: o1 (limit day 4, carrier day 3: in time but late) and o4 (no carrier date).
    assert (got["s2"]["orders"], got["s2"]["late_orders"], got["s2"]["late_handoff_orders"],
            got["s2"]["late_with_timely_handoff"]) == (2, 2, 0, 2)
    assert got["s2"]["late_share"] == 1.0 and got["s2"]["avg_transit_days"] == pytest.approx(7.0)


def test_category_growth_chains_months_per_category_including_null(spark):
    grain = spark.createDataFrame(
        [("o1", "toys", 2022, 12, 10.0, 1), ("o2", "toys", 2023, 1, 15.0, 2), ("o3", None, 2022, 12, 4.0, 1),
         ("o4", None, 2023, 1, 2.0, 1), ("o5", "books", 2023, 1, 8.0, 1), ("o6", "books", 2023, 3, 9.0, 1),
         ("o6", "books", 2023, 3, 1.0, 3)],
        "order_id string, product_category string, order_purchase_year int, order_purchase_month int, "
        "gmv double, item_quantity int")
    got = {(r.product_category, r.order_purchase_year, r.order_purchase_month): r
           for r in reports.category_month_growth(grain).collect()}
    assert got[("toys", 2023, 1)].prev_gmv == 10.0 and got[("toys", 2023, 1)].growth == pytest.approx(0.5)
    assert got[(None, 2023, 1)].prev_gmv == 4.0 and got[(None, 2023, 1)].growth == pytest.approx(-0.5)
    # February is absent for books, so March has no previous month; o6 counts once.
    assert got[("books", 2023, 3)].prev_gmv is None and got[("books", 2023, 3)].growth is None
    assert (got[("books", 2023, 3)].orders, got[("books", 2023, 3)].item_quantity) == (1, 4)
    assert got[("toys", 2022, 12)].prev_gmv is None and len(got) == 6


def test_estimate_accuracy_per_state_and_month(spark):
    from marketlake.operators.analytics import delivery_estimate_accuracy

    def day(n):
        return D + dt.timedelta(days=n)

    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", D, D, D, day(5), day(9)),       # 4 days early
         ("o2", "c2", "Delivered", D, D, D, day(9), day(7)),       # 2 days late
         ("o3", "c3", "delivered", D, D, D, day(7), day(7)),       # on the day
         ("o4", "c9", "delivered", D, D, D, day(3), day(4)),       # unknown customer: NULL state
         ("o5", "c1", "shipped", D, D, D, None, day(9)),           # not delivered: left out
         ("o6", "c1", "delivered", D, D, D, day(5), None)],        # no estimate: left out
        "order_id string, customer_id string, order_status string, order_purchase_timestamp date, "
        "order_approved_at date, order_delivered_carrier_date date, order_delivered_customer_date date, "
        "order_estimated_delivery_date date")
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "SP"), ("c3", "RJ")],
                                      "customer_id string, customer_state string")
    got = {r.customer_state: r for r in delivery_estimate_accuracy(orders, customers).collect()}
    assert set(got) == {"SP", "RJ", None} and all(r.purchase_month == dt.date(2022, 3, 1) for r in got.values())
    sp = got["SP"]
    assert (sp.orders, sp.avg_days_early, sp.on_time_share) == (2, 1.0, 0.5)
    assert sp.stddev_days_early == pytest.approx(18 ** 0.5)
    assert (got["RJ"].orders, got["RJ"].avg_days_early, got["RJ"].on_time_share) == (1, 0.0, 1.0)
    assert got["RJ"].stddev_days_early is None and got[None].avg_days_early == 1.0
