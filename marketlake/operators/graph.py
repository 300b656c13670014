"""Co-purchase analysis: frequent product pairs and PageRank over the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_run_dir
from marketlake.sources import fs

STEP_SCHEMA = "product long, W double, c double, q double, q_prev double"


def baskets(items: DataFrame) -> DataFrame:
    """Each order's set of distinct, non-NULL products: one (order_id, product_id) row each."""
    return items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()) \
        .select("order_id", "product_id").distinct()


def basket_pairs(items: DataFrame, min_orders: int = 5, block: int = 1000) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair can only be frequent if both products are, so baskets are first cut to products
    in at least ``min_orders`` baskets. The ``min_orders - 1`` largest baskets are set
    aside: they alone cannot make a pair frequent, so every frequent pair also occurs in
    another basket. The pairs of all other baskets are counted in blocks of about ``block``
    products, and those pairs are then looked up in the baskets set aside. A few giant
    orders are thus never paired within, and the result is exact.
    """
    b = baskets(items)
    frequent = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = b.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_m"))
    # Written once: both the largest baskets and the others are read from here.
    path = new_run_dir(items.sparkSession, "basket-pairs")
    kept.join(sizes, "order_id").write.mode("errorifexists").parquet(path)
    kept = items.sparkSession.read.schema("order_id string, product_id string, _m bigint").parquet(path)
    largest = (kept.groupBy("order_id").agg(F.max("_m").alias("_m")).orderBy(F.desc("_m"), "order_id")
               .limit(min_orders - 1).select("order_id"))
    counts = _block_pair_counts(kept.join(largest, "order_id", "left_anti"), block)
    inside = kept.join(largest, "order_id", "left_semi").groupBy("product_id").agg(F.collect_set("order_id").alias("_in"))
    total = (counts.join(inside.toDF("product_a", "_in_a"), "product_a", "left")
             .join(inside.toDF("product_b", "_in_b"), "product_b", "left"))
    shared = F.coalesce(F.array_size(F.array_intersect("_in_a", "_in_b")), F.lit(0))
    return (total.select("product_a", "product_b", (F.col("orders") + shared).alias("orders"))
            .where(F.col("orders") >= min_orders))


def _block_pair_counts(kept: DataFrame, block: int) -> DataFrame:
    """Baskets holding each unordered pair, with one join key per (basket, block pair).

    A basket of ``m`` products gets ``ceil(m / block)`` hash blocks; each row is copied
    once per block, keyed by the (lower, higher) block pair it belongs to. Under a key of
    two different blocks only pairs across them are kept, under a key of one block only
    pairs within it, so each pair of a basket is counted exactly once.
    """
    nb = F.ceil(F.col("_m") / F.lit(block)).cast("int")
    rows = kept.select("order_id", "product_id", F.pmod(F.xxhash64("product_id"), nb).cast("int").alias("_blk"),
                        F.explode(F.sequence(F.lit(0), nb - 1)).alias("_other"))
    keyed = rows.select("order_id", "product_id", "_blk", F.least("_blk", "_other").alias("_k1"),
                        F.greatest("_blk", "_other").alias("_k2"))
    left = keyed.select("order_id", "_k1", "_k2", F.col("product_id").alias("product_a"), F.col("_blk").alias("_ba"))
    right = keyed.select("order_id", "_k1", "_k2", F.col("product_id").alias("product_b"), F.col("_blk").alias("_bb"))
    same_block = F.col("_k1") == F.col("_k2")
    pairs = left.join(right, ["order_id", "_k1", "_k2"]).where(
        (F.col("product_a") < F.col("product_b"))
        & ((same_block & (F.col("_ba") == F.col("_bb"))) | (~same_block & (F.col("_ba") != F.col("_bb")))))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def copurchase_pagerank(items: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                        max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """PageRank of products over the weighted co-purchase graph, without building its edges.

    The edge weight of two products is the number of baskets holding both, so the graph
    is the one-mode projection of the order-product incidence. With
    ``x(a) = q(a) / W(a)``, where ``W(a)`` (the sum over a's baskets of basket size - 1)
    is a's total edge weight, the weight-proportional flow into ``b`` is

        sum over baskets B holding b of S(B)  -  c(b) x(b),   S(B) = sum of x over B,

    with ``c(b)`` the number of b's baskets. One step is thus a join and a sum per
    basket, then a join and a sum per product, over the incidence rows: no product pair
    is ever materialised, so the cost stays linear in item lines even for a basket
    holding a third of them, and every sum has a partial, map-side phase (a hot product
    or basket is never gathered into one task). Baskets of one product are left out: they
    only give ``x(a)`` to ``S`` and take it off again. Steps move numbers instead of the
    long ids of orders and products.

    Teleport and the rank of edge-less products are both spread uniformly, so the
    PageRank vector is proportional to the solution of ``q = d M q + 1/n``. ``M`` is the
    random-walk matrix of an undirected graph, whose eigenvalues are real, so the
    Chebyshev semi-iterative method applies: with the spectral bound ``d`` it contracts
    the error by about 0.56 per step instead of 0.85, i.e. a few dozen steps instead of
    well over a hundred. ``q`` is scaled to sum 1 at the end. Each step is written to a
    run folder under the session's checkpoint folder and read back, which cuts the
    lineage with one job per step; every ``check_every`` steps, iteration stops once the
    L1 change of the last step, relative to the total, is below ``tol``; it raises an error
    if ``max_iter`` steps are not enough. Every non-NULL product has a rank, also one that
    only appears without an order.
    """
    spark = items.sparkSession
    inc = baskets(items)
    size = inc.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    orders = size.withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    names = (items.where("product_id is not null").select("product_id").distinct()
             .withColumn("product", F.monotonically_increasing_id()).checkpoint())
    inc = inc.join(orders, "order_id").join(names, "product_id").select("basket", "product", "_size").checkpoint()
    weights = inc.groupBy("product").agg(F.sum(F.col("_size") - 1).cast("double").alias("W"),
                                            F.count(F.lit(1)).cast("double").alias("c"))
    nodes = names.select("product").join(weights, "product", "left").na.fill(0.0, ["W", "c"]).checkpoint()
    links = inc.select("basket", "product")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_id string, rank double")
    v = nodes.select("product", "W", "c", F.lit(1.0 / n).alias("q"), F.lit(1.0 / n).alias("q_prev")).checkpoint()
    scratch = new_run_dir(spark, "pagerank")
    rho2 = damping * damping
    omega = 1.0
    for k in range(1, max_iter + 1):
        omega = 1.0 if k == 1 else (1.0 / (1.0 - rho2 / 2.0) if k == 2 else 1.0 / (1.0 - rho2 * omega / 4.0))
        own = F.when(F.col("W") > 0, F.col("q") / F.col("W")).otherwise(0.0)
        per_basket = links.join(v, "product").groupBy("basket").agg(F.sum(own).alias("S"))
        inflow = links.join(per_basket, "basket").groupBy("product").agg(F.sum("S").alias("_s"))
        step = F.lit(1.0 / n) + F.lit(damping) * (F.coalesce("_s", F.lit(0.0)) - F.col("c") * own)
        q_new = F.lit(omega) * (step - F.col("q_prev")) + F.col("q_prev")
        stepped = v.join(inflow, "product", "left").select("product", "W", "c", q_new.alias("q"),
                                                         F.col("q").alias("q_prev"))
        # Each step is written to the run's scratch folder and read back: one job per
        # step, and the next step's plan starts from those files (lineage cut).
        path = f"{scratch}/step-{k:05d}"
        stepped.write.mode("errorifexists").parquet(path)
        v = spark.read.schema(STEP_SCHEMA).parquet(path)
        if k > 2:
            fs.remove_own(spark, f"{scratch}/step-{k - 2:05d}")
        if k % check_every == 0 or k == max_iter:
            change, total = v.agg(F.sum(F.abs(F.col("q") - F.col("q_prev"))), F.sum("q")).first()
            if change <= tol * abs(total):
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps")
    total = v.agg(F.sum("q")).scalar()
    return v.join(names, "product").select("product_id", (F.col("q") / total).alias("rank"))
