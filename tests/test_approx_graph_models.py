"""Approximate aggregates within their error bounds, PageRank against a brute-force power
iteration, and learning jobs judged on held-out rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import duckcheck
from marketlake.operators.graph import copurchase_pagerank
from marketlake.plans import graph, models


@pytest.fixture(scope="module")
def duck(sf01):
    return duckcheck.duck(sf01)


def test_distinct_buyers_within_five_percent(spark, sf01, duck):
    exact = dict(duck.execute("""
        SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), count(DISTINCT c.customer_unique_id)
        FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.purchase_month: r.buyers for r in graph.approx_distinct_buyers_by_month(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return v in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_delivery_day_quantiles_have_ranks_within_one_percent(spark, sf01, duck):
    rows = duck.execute("""
        SELECT c.customer_state, date_diff('day', o.order_purchase_timestamp, o.order_delivered_customer_date)
        FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
        WHERE lower(trim(o.order_status)) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
          AND o.order_delivered_customer_date IS NOT NULL""").fetchall()
    by_state = defaultdict(list)
    for s, d in rows:
        by_state[s].append(d)
    got = graph.approx_delivery_days_quantiles(spark, sf01).collect()
    assert len(got) == len(by_state)
    for r in got:
        vals = by_state[r.customer_state]
        assert r.orders == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5) and _rank_ok(vals, r.p90_days, 0.9)


def test_price_quartiles_have_ranks_within_one_percent(spark, sf01, duck):
    rows = duck.execute("""
        SELECT lower(p.product_category_name), CAST(i.price AS DOUBLE) FROM order_items i
        JOIN products p ON i.product_id = p.product_id WHERE i.price IS NOT NULL""").fetchall()
    by_cat = defaultdict(list)
    for c, v in rows:
        by_cat[c].append(v)
    for r in graph.approx_price_quantiles_by_category(spark, sf01).collect():
        vals = by_cat[r.product_category]
        assert r.lines == len(vals)
        assert all(_rank_ok(vals, v, q) for v, q in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)))


def test_top_products_meet_the_count_bounds(spark, sf01, duck):
    exact = dict(duck.execute("SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    total = duck.execute("SELECT count(*) FROM order_items").fetchone()[0]
    got = {r.product_id: r.lines for r in graph.approx_top_products(spark, sf01).collect()}
    assert len(got) == min(20, len(exact))
    assert all(exact[p] <= n <= exact[p] + 0.001 * total for p, n in got.items())
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(p in got for p, n in exact.items() if n > twentieth + 0.001 * total)


def test_pagerank_matches_brute_force(spark, sf001, duck):
    con = duckcheck.duck(sf001)
    b = con.execute("SELECT DISTINCT order_id, product_id FROM order_items "
                    "WHERE product_id IS NOT NULL AND order_id IS NOT NULL").fetchall()
    nodes = sorted(p for p, in con.execute("SELECT DISTINCT product_id FROM order_items WHERE product_id IS NOT NULL").fetchall())
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    baskets = defaultdict(list)
    for o, p in b:
        baskets[o].append(idx[p])
    w = np.zeros((n, n))
    for ps in baskets.values():
        for a in ps:
            for c in ps:
                if a != c:
                    w[a, c] += 1
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0] + r[out == 0].sum() / n
        nxt = 0.15 / n + 0.85 * flow
        done = np.abs(nxt - r).sum() < 1e-15
        r = nxt
        if done:
            break
    r /= r.sum()
    got = {x.product_id: x.rank for x in graph.product_copurchase_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[p] - r[idx[p]]) / r[idx[p]] for p in nodes) < 1e-6


def test_basket_pairs_brute_force_on_small_baskets(spark):
    from marketlake.operators.graph import basket_pairs
    rows = [("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o2", "c"), ("o3", "c"), ("o3", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r.orders for r in basket_pairs(items, 1).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def _brute_pairs(rows, min_orders):
    baskets = defaultdict(set)
    for o, p in rows:
        if o is not None and p is not None:
            baskets[o].add(p)
    counts = defaultdict(int)
    for prods in baskets.values():
        for a in prods:
            for b in prods:
                if a < b:
                    counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("block,big_orders,min_orders", [
    (100, 3, 3),   # every basket is one block
    (6, 2, 3),     # all big baskets are set aside
    (6, 5, 3),     # some big baskets are paired block by block
    (2, 4, 2),     # many small blocks per big basket
    (6, 2, 1),     # no basket is set aside
])
def test_basket_pairs_with_heavy_baskets_match_brute_force(spark, block, big_orders, min_orders):
    from marketlake.operators.graph import basket_pairs
    rng = np.random.default_rng(7 + block + big_orders)
    products = [f"p{i:02d}" for i in range(20)]
    rows = []
    for o in range(60):
        for p in rng.choice(products, size=int(rng.integers(1, 5)), replace=False):
            rows.append((f"o{o}", str(p)))
    for o in range(big_orders):
        for p in rng.choice(products, size=int(rng.integers(12, 20)), replace=False):
            rows.append((f"big{o}", str(p)))
    rows += [("o1", None), (None, "p01"), ("o2", rows[5][1]), rows[0], rows[0]]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r.orders for r in basket_pairs(items, min_orders, block).collect()}
    assert got == _brute_pairs(rows, min_orders)


def test_few_heavy_baskets_are_never_paired(spark, monkeypatch):
    from marketlake.operators import graph as g
    xs = [f"x{i:02d}" for i in range(30)]
    rows = [(f"o{o}", p) for o in range(6) for p in ("a", "b")]
    # Two heavy baskets (32 and 30 frequent products) and two light baskets per group of
    # five x products, so pairs inside a group reach four orders only with heavy support.
    rows += [("giant", p) for p in xs + ["a", "b"]] + [("wide", p) for p in xs]
    rows += [(f"{tag}{j}", xs[i]) for tag in ("s", "t") for j in range(6) for i in range(5 * j, 5 * j + 5)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    paired_sizes = []
    real_pairs = g._block_pair_counts

    def observed(kept, block):
        paired_sizes.extend(r.n for r in kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).collect())
        return real_pairs(kept, block)

    monkeypatch.setattr(g, "_block_pair_counts", observed)
    got = {(r.product_a, r.product_b): r.orders for r in g.basket_pairs(items, 4, block=10).collect()}
    expected = _brute_pairs(rows, 4)
    assert got == expected and expected[("a", "b")] == 7 and expected[("x00", "x01")] == 4
    assert len(expected) == 1 + 6 * 10
    assert paired_sizes and max(paired_sizes) <= 10


def test_low_review_model_beats_chance_on_held_out_orders(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    out = models.low_review_model(spark, f"{data_dir}/sf0.1")
    test = out.where("split = 'test'").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(test)
    assert test.count() > 1000 and auc > 0.58


def test_delivery_model_is_no_worse_than_the_mean_on_held_out_orders(spark, data_dir):
    out = models.delivery_days_model(spark, f"{data_dir}/sf0.1")
    mean = out.where("split = 'train'").agg(F.avg("days")).first()[0]
    m = out.where("split = 'test'").agg(
        F.sqrt(F.avg((F.col("days") - F.col("predicted_days")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("days") - F.lit(mean)) ** 2)).alias("base")).first()
    assert m.rmse <= 1.02 * m.base


def test_segments_separate_recent_from_lapsed_buyers(spark, sf01):
    seg = models.customer_segments(spark, sf01)
    prof = seg.groupBy("segment").agg(F.avg("recency_days").alias("r"), F.count(F.lit(1)).alias("n")).collect()
    assert len(prof) == 4 and sum(p.n for p in prof) == seg.select("customer_unique_id").distinct().count()
    assert max(p.r for p in prof) > 2 * min(p.r for p in prof)


def test_every_person_is_nearest_its_own_segment_centre(spark, sf01):
    seg = models.customer_segments(spark, sf01).toPandas()
    x = np.log1p(seg[["recency_days", "orders", "monetary"]].clip(lower=0).astype(float).to_numpy())
    x = (x - x.mean(0)) / x.std(0, ddof=1)
    labels = seg["segment"].to_numpy()
    centres = {k: x[labels == k].mean(0) for k in set(labels)}
    keys = sorted(centres)
    dist = np.stack([((x - centres[k]) ** 2).sum(1) for k in keys], 1)
    nearest = np.array(keys)[dist.argmin(1)]
    assert (nearest == labels).mean() > 0.99


def test_pagerank_keeps_products_without_an_order(spark):
    rows = [("o1", "a"), ("o1", "b"), (None, "c"), ("o2", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    ranks = {r.product_id: r.rank for r in copurchase_pagerank(items).collect()}
    assert set(ranks) == {"a", "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-9
    assert ranks["c"] < ranks["a"]


def test_pagerank_steps_do_not_move_long_ids(spark, monkeypatch):
    from marketlake.operators import graph as g
    sizes, remove = [], g.fs.remove_own

    def observed(spark, path):
        sizes.append(sum(size for _, size in g.fs.file_sizes(spark, path)))
        remove(spark, path)

    monkeypatch.setattr(g.fs, "remove_own", observed)
    draw = np.random.default_rng(4)
    names = ["".join(draw.choice(list("0123456789abcdef"), 2000)) for _ in range(200)]
    rows = [(f"o{i}", names[j % 200]) for i in range(200) for j in (i, i + 1, i + 7)]
    with pytest.raises(RuntimeError):
        copurchase_pagerank(spark.createDataFrame(rows, "order_id string, product_id string"), max_iter=3)
    assert sizes and max(sizes) < 200 * 500


def test_pagerank_reports_ranks_that_have_not_settled(spark):
    items = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "c")], "order_id string, product_id string")
    with pytest.raises(RuntimeError):
        copurchase_pagerank(items, max_iter=2)
