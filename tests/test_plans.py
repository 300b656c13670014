"""Physical plan checks: pruning, pushdown, distributed top-k, no Python and no cross joins."""

from __future__ import annotations

import importlib
import re

import pytest

from marketlake.operators import mart
from marketlake.plans.base import Staged

PLAIN_MODULES = ["mart", "analytics", "checks", "changes", "silver"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _jobs():
    out = []
    for name in PLAIN_MODULES:
        mod = importlib.import_module(f"marketlake.plans.{name}")
        src = open(mod.__file__).read()
        for fn in re.findall(r"^def ([a-z][a-z_]*)\(spark: SparkSession, root: str", src, re.M):
            out.append((name, fn))
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", _jobs(), ids=[j[1] for j in _jobs()])
def test_no_python_or_cross_join_in_plan(spark, sf001, module, job):
    df = getattr(importlib.import_module(f"marketlake.plans.{module}"), job)(spark, sf001)
    text = plan_text(df)
    assert not [f for f in FORBIDDEN if f in text], text


def test_mart_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(Staged(spark, sf001).obt())
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and not any("review_comment_message" in s for s in schemas)
    assert not any("payment_value" in s for s in schemas)


def test_seller_filter_reaches_the_scan(spark, sf001):
    s = Staged(spark, sf001)
    df = mart.seller_drilldown(s.obt(), "abc")
    assert "EqualTo(seller_id,abc)" in plan_text(df)


def test_top_k_is_distributed(spark, sf001):
    from marketlake.plans import mart as jobs
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.top_categories(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in text


def test_distinct_counts_avoid_expand(spark, sf001):
    from marketlake.plans import mart as jobs
    for job in (jobs.gmv_total, jobs.gmv_by_period, jobs.top_sellers, jobs.seller_performance):
        assert "Expand" not in plan_text(job(spark, sf001))


def test_change_reduction_uses_aggregation_not_a_window(spark, sf001):
    from marketlake.plans import changes
    text = plan_text(changes.cdc_current(spark, sf001))
    assert "Window" not in text and "Aggregate" in text


def test_per_seller_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    from marketlake.plans import mart as jobs
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (jobs.seller_top_categories, jobs.seller_rated_products):
            assert "WindowGroupLimit" in plan_text(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_delivery_sla_groups_per_order_on_the_join_partitioning(spark, sf001):
    from marketlake.plans import analytics as jobs
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(jobs.seller_delivery_sla(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # Lines and orders are each shuffled once on order_id, then one partially aggregated
    # shuffle per seller: the per-(order, seller) aggregation adds none.
    assert text.count("Exchange hashpartitioning") == 3, text
    assert "IsNotNull(order_estimated_delivery_date)" in text


def test_busiest_seller_is_filtered_below_the_joins(spark, sf001):
    from marketlake.plans import mart as jobs
    plan = jobs.seller_drilldown(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    depth = {name: min(len(line) - len(line.lstrip(" :+-")) for line in plan.splitlines() if name in line)
             for name in ("scalar-subquery", "Join")}
    assert depth["scalar-subquery"] > depth["Join"]
