"""Partners' item files, the star schema, order history and dashboards."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import cdc, star
from marketlake.operators.item_files import read_item_lines, refused_values
from marketlake.plans import sales
from marketlake.tables import ORDER_ITEMS, read_table

A, B, C = "0a8a7b0c-1111-2222-3333-44445555666a", "0A8A7B0C-1111-2222-3333-44445555666B", "0a8a7b0c-1111-2222-3333-44445555666c"


def plain_line(line: str) -> tuple[str | None, list]:
    """Fault and typed values of one line, character by character."""
    fields, quoted, now = [], False, ""
    for c in line:
        quoted ^= c == '"'
        if c == "," and not quoted:
            fields.append(now)
            now = ""
        else:
            now += c
    fields.append(now)
    if quoted or len(fields) != 7:
        return "field_count", [None] * 7
    values = []
    for name, kind, raw in zip(ORDER_ITEMS.columns, "uiuudff", fields):
        if raw == "":
            values.append(None)
            continue
        if re.fullmatch('"([^"]|"")*"', raw):
            raw = raw[1:-1].replace('""', '"')
        try:
            if kind == "u" and re.fullmatch("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", raw):
                values.append(raw.lower())
            elif kind == "i" and re.fullmatch("[+-]?[0-9]+", raw) and -2 ** 31 <= int(raw) < 2 ** 31:
                values.append(int(raw))
            elif kind == "d" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                values.append(dt.date.fromisoformat(raw))
            elif kind == "f" and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", raw):
                values.append(float(np.float32(raw)))
            else:
                return name, [None] * 7
        except ValueError:
            return name, [None] * 7
    return None, values


# Made-up lines, most of them corrupted on purpose.
LINES = ["order_id,order_item_qty,product_id,seller_id,shipping_limit_date,price,freight_value",
         f"{A},1,{B},{C},2023-02-28,10.25,1", f'"{A}","2","{B}",{C},"2023-02-28","1","-.5"', f"{A},,,,,,", ",,,,,,", "",
         f'{A},"",{B},{C},2023-02-28,1,1', f"{A},1,{B},{C},2023-02-30,1,1", f"{A},1,{B},{C},2023-2-3,1,1", f"{A},1.5,{B},{C},2023-02-28,1,1",
         f"{A},2147483648,{B},{C},2023-02-28,1,1", f"{A},+7,{B},{C},2023-02-28,+1.,1", f"{A},1,{B},{C},2023-02-28,1.2.3,1",
         f"{A}, 1,{B},{C},2023-02-28,1,1", f"{A},1,{B},{C},2023-02-28,1", f"{A},1,{B},{C},2023-02-28,1,1,1", f'{A},1,{B},{C},2023-02-28,1,"1',
         f'{A},1,{B},{C},2023-02-28,"1,5",1', f'{A},1,"a ""b"", c",{C},2023-02-28,1,1', "order_id,x,,,,,", f"{A},1,{B},{C},2023-02-28,1e5,1",
         f"{A},1,{B},{C},2023-02-28,.,1", f"{A}\n,1,{B},{C},2023-02-28,1,1", f"{A},1,{B},{C},2023-02-28,1,1\r", f"{A[:-1]}g,1,{B},{C},2023-02-28,1,1"]


def test_item_lines_of_made_up_files(spark):
    rows = [(i, name, line) for k, name in enumerate(("a.csv", "b.csv")) for i, line in enumerate(LINES, 100 * k + 5)] + [(999, "only header", "x")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string").repartition(4)
    found = {r.line_id: (r.fault, list(r)[4:]) for r in read_item_lines(lines).collect()}
    assert found == {i: plain_line(line) for i, _, line in rows if i not in (5, 105, 999)}
    assert len({fault for fault, _ in found.values()}) == 8
    refused = {r.column_name: r.failures for r in refused_values(lines).collect()}
    assert refused["order_item_qty"] == 10 and refused["shipping_limit_date"] == 4


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_item_file_intake(spark, data, request):
    root = request.getfixturevalue(data)
    lines = read_table(spark, root, "item_file_lines").collect()
    first = {}
    for r in lines:
        first[r.file_name] = min(r.line_id, first.get(r.file_name, r.line_id))
    expected = {r.line_id: (r.file_name, *plain_line(r.line)) for r in lines if first[r.file_name] != r.line_id}
    found = sales.item_file_intake(spark, root).collect()
    assert {r.line_id: (r.file_name, r.fault, list(r)[3:]) for r in found} == expected
    # Every line is stored once, faulty ones as delivered.
    faulty = {r.line_id: r.line for r in spark.table("silver.partner_items_faulty").collect()}
    assert faulty == {r.line_id: r.line for r in lines if r.line_id in expected and expected[r.line_id][1]}


def test_each_item_line_is_parsed_once(spark, tmp_path, monkeypatch):
    # Made-up lines: missing texts and names, a header and a line that come twice, and a file of one line.
    good, bad = f"{A},1,{B},{C},2023-02-28,10.5,1", f"{A},x,{B},{C},2023-02-28,1,1"
    rows = [(1, "a.csv", "header"), (1, "a.csv", "header"), (2, "a.csv", good), (2, "a.csv", good), (3, "a.csv", None), (4, "a.csv", bad),
            (5, None, good), (6, None, None), (7, "b.csv", good)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    lines.write.parquet(f"{tmp_path}/item_file_lines.parquet")
    assert read_item_lines(lines)._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    plans, store = [], sales.materialize_table
    monkeypatch.setattr(sales, "materialize_table", lambda spark, df, *to: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(spark, df, *to))
    found = sales.item_file_intake(spark, str(tmp_path)).collect()
    assert len(plans) == 2 and not any("regexp" in p for p in plans)
    assert sorted((r.line_id, r.fault or "", r.price) for r in found) == [
        (2, "", 10.5), (2, "", 10.5), (3, "field_count", None), (4, "order_item_qty", None), (5, "", 10.5), (6, "field_count", None)]
    faulty = spark.table("silver.partner_items_faulty").collect()
    assert {(r.line_id, r.file_name, r.line) for r in faulty} == {(3, "a.csv", None), (4, "a.csv", bad), (6, None, None)}


def test_dimension_keys_have_no_gaps(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 7 != 0, F.concat(F.lit("p"), F.col("id") % 1000)).alias("code"))
    members = star.dimension(rows, "code", "key").collect()
    assert sorted(r.key for r in members) == list(range(len(members))) and len(members) == 1001
    assert [r.code for r in members if r.key == star.UNKNOWN] == [None] and len({r.code for r in members}) == 1001


def test_facts_point_to_stored_members(spark, sf001):
    assert sales.star_schema_build(spark, sf001).count() == read_table(spark, sf001, "order_items").count()
    facts = spark.table("gold.fact_sales")
    for table, key in (("dim_products", "product_key"), ("dim_sellers", "seller_key"), ("dim_persons", "person_key"), ("dim_days", "day_key")):
        assert facts.join(spark.table(f"gold.{table}"), key, "left_anti").isEmpty()
        assert facts.where(F.col(key).isNull()).isEmpty()


def test_history_of_an_order_with_most_changes(spark, sf001):
    snapshot, changes = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_changes")
    hot = snapshot.limit(1).collect()[0]
    # Made-up changes: one order has most of them and spreads over several tasks.
    many = spark.range(20_000).select(F.lit("U").alias("op"), F.timestamp_seconds(F.col("id") + 10 ** 9).alias("extracted_at"), (F.col("id") + 10 ** 9).alias("change_seq"),
                                      *[F.lit(hot[c]).cast(snapshot.schema[c].dataType).alias(c) for c in cdc.ORDER_VALUE_COLUMNS])
    log = changes.where(F.col("order_id") != hot.order_id).unionByName(many)
    history = cdc.order_history(snapshot, log).checkpoint()
    open_now = history.where("valid_to is null").select(*cdc.ORDER_VALUE_COLUMNS)
    current = cdc.cdc_current(snapshot, log)
    assert open_now.exceptAll(current).isEmpty() and current.exceptAll(open_now).isEmpty()
    spans = history.where(F.col("order_id") == hot.order_id).orderBy("version").collect()
    assert [r.version for r in spans] == list(range(1, 20_002))
    assert all(a.valid_to == b.valid_from for a, b in zip(spans, spans[1:]))


def test_a_second_refresh_replaces_the_panels(spark, sf001):
    first, second = (sorted(map(tuple, sales.dashboard_refresh(spark, sf001).collect())) for _ in range(2))
    assert first == second and len(first) == 9
    gmv = {r[1]: r[3] for r in first}
    assert gmv["gmv_total"] == pytest.approx(gmv["gmv_by_period"]) == pytest.approx(gmv["seller_over_time"])
