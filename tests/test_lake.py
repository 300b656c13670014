"""Sources and sinks: CSV round trips, bronze files, reloads, drift, silver, catalog, loading."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import pipeline
from marketlake.sources import bronze as bz
from marketlake.sources import files, lake, loader
from marketlake.tables import ORDER_CHANGES, SILVER_TABLES, SOURCE_TABLES, read_table


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_csv_keeps_quotes_commas_newlines_and_null_versus_empty(spark):
    d = _tmp("csv-")
    with open(f"{d}/in.csv", "w", encoding="utf-8") as f:
        f.write('id,txt\n1,\n2,""\n3,"ótimo, ""top""\nchegou"\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("txt", T.StringType())])
    rows = {r.id: r.txt for r in files.csv_load(spark, f"{d}/in.csv", schema).collect()}
    assert rows == {1: None, 2: "", 3: 'ótimo, "top"\nchegou'}
    files.csv_write(files.csv_load(spark, f"{d}/in.csv", schema), f"{d}/out")
    back = {r.id: r.txt for r in files.csv_load(spark, f"{d}/out", schema).collect()}
    assert back == rows


def test_bad_number_fails_the_load(spark):
    d = _tmp("csvbad-")
    with open(f"{d}/in.csv", "w") as f:
        f.write("id,n\n1,zz\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("n", T.IntegerType())])
    with pytest.raises(Exception):
        files.csv_load(spark, f"{d}/in.csv", schema).collect()


def test_bronze_snapshot_is_gzip_parquet_under_the_size_limit(spark, sf001):
    root = _tmp("bronze-")
    items = read_table(spark, sf001, "order_items")
    gens = bz.bronze_snapshot(spark, {"order_items": items}, root, dt.datetime(2024, 1, 1), max_rows=100)
    parts = glob.glob(f"{gens['order_items']}/snapshot/*.parquet")
    assert parts and all(p.endswith(".gz.parquet") for p in parts)
    assert len(parts) >= items.count() // 100
    back = bz.read_bronze(spark, root, "order_items")
    assert back.columns[:3] == ["op", "extracted_at", "change_seq"]
    assert back.count() == items.count()
    assert back.select("op", "change_seq").distinct().collect() == [("I", -1)]
    # Three 36-character ids alone make a row over 100 bytes.
    assert 0 < bz.rows_per_file(items) * 108 <= bz.MAX_FILE_BYTES


def test_snapshot_files_respect_a_small_size_limit(spark, sf01):
    items = read_table(spark, sf01, "order_items")
    limit = 64 * 1024
    rows = bz.rows_per_file(items, limit)
    assert rows < items.count()
    root = _tmp("sized-")
    gen = bz.bronze_snapshot(spark, {"order_items": items}, root, dt.datetime(2024, 1, 1), max_rows=rows)["order_items"]
    sizes = [os.path.getsize(p) for p in glob.glob(f"{gen}/snapshot/*.parquet")]
    assert len(sizes) > 1 and max(sizes) <= limit
    computed = items.select("order_id", F.upper("seller_id").alias("s"))
    assert bz.rows_per_file(computed, limit) > 0


def test_long_rows_in_one_place_stay_under_the_size_limit(spark):
    # Made-up rows: the last tenth is a hundred times as long as the others, and hard to compress.
    text = F.when(F.col("id") < 9_000, F.sha2(F.col("id").cast("string"), 256)).otherwise(
        F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.sha2(F.concat("id", F.lit("-"), i), 256))))
    rows = spark.range(0, 10_000, numPartitions=1).withColumn("text", text)
    source = _tmp("long-rows-") + "/t"
    rows.write.parquet(source)
    gen = bz.bronze_snapshot(spark, {"t": spark.read.parquet(source)}, _tmp("long-"), dt.datetime(2024, 1, 1), max_bytes=1 << 20)["t"]
    sizes = [os.path.getsize(p) for p in glob.glob(f"{gen}/snapshot/*.parquet")]
    assert max(sizes) <= 1 << 20 < sum(sizes)
    assert spark.read.parquet(f"{gen}/snapshot").count() == 10_000


def test_merged_changes_are_read_once_at_any_moment(spark, sf001):
    root, orders = _tmp("merge-"), read_table(spark, sf001, "shop_orders")
    changes = read_table(spark, sf001, "order_changes").select("op", "extracted_at", "change_seq", *orders.columns)
    gen = bz.bronze_snapshot(spark, {"t": orders}, root, dt.datetime(2024, 1, 1))["t"]

    def seen(until=None):
        return sorted(r[0] for r in bz.read_bronze(spark, root, "t", until=until).where("change_seq <> -1").select("change_seq").collect())

    def batch(i):
        return changes.where(F.col("change_seq") % 4 == i)

    for i in range(3):
        assert bz.bronze_append_batch(spark, batch(i).repartition(3), gen, i)
    before, first = seen(), seen(until=0)
    merged = bz.bronze_compact(spark, gen)
    assert len(glob.glob(f"{merged}/*.parquet")) == 1
    assert seen() == before and seen(until=0) == first
    assert bz.bronze_compact(spark, gen) is None
    assert not bz.bronze_append_batch(spark, batch(1), gen, 1)
    assert len(bz.retire_merged(spark, gen)) == 3 and seen() == before
    assert not bz.bronze_append_batch(spark, batch(1), gen, 1)
    with pytest.raises(FileNotFoundError):
        seen(until=0)
    assert bz.bronze_append_batch(spark, batch(3), gen, 3)
    everything = sorted(r[0] for r in changes.select("change_seq").collect())
    assert seen() == everything
    assert bz.bronze_compact(spark, gen) and seen() == everything
    bz.retire_merged(spark, gen)
    assert spark.read.option("recursiveFileLookup", True).parquet(gen).where("change_seq <> -1").count() == len(everything)


def test_reload_replaces_what_readers_see(spark, sf001):
    root = _tmp("reload-")
    orders = {"shop_orders": read_table(spark, sf001, "shop_orders")}
    pipeline.land_sources(spark, orders, read_table(spark, sf001, "order_changes"), root, dt.datetime(2024, 1, 1))
    before = bz.read_bronze(spark, root, "shop_orders").count()
    bz.bronze_reload(spark, orders, root, dt.datetime(2024, 2, 1))
    after = bz.read_bronze(spark, root, "shop_orders")
    assert before > after.count() == orders["shop_orders"].count()
    assert after.select("extracted_at").distinct().count() == 1
    assert len(bz.generations(spark, f"{root}/shop_orders")) == 2


def test_drift_scan_widens_and_fills_missing_columns(spark):
    d = _tmp("drift-")
    spark.createDataFrame([(1, 2)], "a int, b int").write.parquet(f"{d}/old")
    spark.createDataFrame([(3, 4, 5.5)], "a long, b int, c double").write.parquet(f"{d}/new")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.DoubleType())])
    assert sorted(tuple(r) for r in bz.drift_scan(spark, [f"{d}/old", f"{d}/new"], schema).collect()) == \
        [(1, 2, None), (3, 4, 5.5)]


def test_silver_orders_partition_by_month_text_and_crawl_sees_every_row(spark, sf001):
    root = _tmp("silver-")
    pipeline.land_sources(spark, {s.name: read_table(spark, sf001, s.name) for s in SOURCE_TABLES},
                          read_table(spark, sf001, "order_changes"), f"{root}/bronze", dt.datetime(2024, 1, 1))
    paths = pipeline.bronze_to_silver(spark, f"{root}/bronze", f"{root}/silver")
    assert any(d.startswith("purchase_month=20") for d in os.listdir(paths["shop_orders"]))
    report = lake.lake_crawl(spark, f"{root}/silver", "silver_test")
    orders = spark.table("silver_test.shop_orders")
    assert dict(orders.dtypes)["purchase_month"] == "string"
    per_part = {r.partition: r.rows for r in report.where("table_name = 'shop_orders'").collect()}
    assert sum(per_part.values()) == orders.count() == spark.read.parquet(paths["shop_orders"]).count()
    assert all(p.startswith("purchase_month=") for p in per_part)
    # Partition pruning reaches the scan.
    plan = orders.where(F.col("purchase_month") == "2022-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    # A rerun writes a new version and the catalog follows it.
    again = pipeline.bronze_to_silver(spark, f"{root}/bronze", f"{root}/silver")
    lake.lake_crawl(spark, f"{root}/silver", "silver_test")
    assert again["shop_orders"] != paths["shop_orders"]
    assert spark.table("silver_test.shop_orders").inputFiles()[0].find(again["shop_orders"].split("/")[-1]) >= 0


def test_crawl_sizes_each_partition_from_its_files(spark, tmp_path):
    # Made-up rows: a partition without a value, one in several files, and a table without rows.
    rows = spark.range(9_000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("m"), F.col("id") % 3)).alias("month"))
    lake.silver_write(rows.repartition(3), str(tmp_path), "sales", ["month"], rows_per_file=400)
    lake.silver_write(rows.repartition(2), str(tmp_path), "flat")
    lake.silver_write(rows.limit(0), str(tmp_path), "none")
    report = lake.lake_crawl(spark, str(tmp_path), "crawled")
    assert "file_path" not in report._jdf.queryExecution().optimizedPlan().toString()
    expected = {}
    for table, folder, pattern in (("sales", "month=m1", "*/month=m1"), ("sales", "month=m2", "*/month=m2"),
                                   ("sales", "month=__HIVE_DEFAULT_PARTITION__", "*/month=__*"), ("flat", "", "*")):
        sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_path}/{table}/{pattern}/*.parquet")]
        expected[table, folder] = (9_000 if table == "flat" else 3_000, len(sizes), sum(sizes))
    assert {(r.table_name, r.partition): (r.rows, r.files, r.bytes) for r in report.collect()} == expected


def test_views_follow_rows_added_later(spark, sf001):
    root = _tmp("views-")
    path = lake.silver_write(read_table(spark, sf001, "sellers"), root, "sellers")
    lake.register_table(spark, "silver_views", "sellers", path)
    for t in ("customers", "products", "order_items", "order_payments", "order_reviews"):
        lake.register_table(spark, "silver_views", t, lake.silver_write(
            read_table(spark, sf001, t).withColumn("order_item_id", F.lit("x")) if t == "order_items"
            else read_table(spark, sf001, t), root, t))
    orders = read_table(spark, sf001, "shop_orders").withColumn("order_purchase_date", F.col("order_purchase_timestamp"))
    lake.register_table(spark, "silver_views", "shop_orders", lake.silver_write(orders, root, "shop_orders"))
    pipeline.publish_staging_views(spark, "silver_views", "staging_views")
    n = spark.table("staging_views.stg_sellers").count()
    extra = read_table(spark, sf001, "sellers").limit(3)
    extra.write.mode("append").parquet(path)
    spark.sql("REFRESH TABLE silver_views.sellers")
    assert spark.table("staging_views.stg_sellers").count() == n + 3


def test_loader_stops_at_the_first_broken_key(spark, sf001):
    run = _tmp("load-")
    sources = {}
    for spec in SOURCE_TABLES:
        df = read_table(spark, sf001, spec.name).select(*spec.columns)
        if spec.name == "products":
            # Categories cleared for the test, so products pass their foreign key.
            df = df.withColumn("product_category_name", F.lit(None).cast("string"))
        if spec.name == "customers":
            # Made-up fault for the test: one customer id repeated.
            df = df.unionByName(df.limit(1))
        files.csv_write(df, f"{run}/csv/{spec.name}")
        sources[spec.name] = f"{run}/csv/{spec.name}"
    report = {r.table_name: r for r in loader.dataset_load(spark, sources, f"{run}/lake", "raw_test").collect()}
    assert [report[s.name].loaded for s in SOURCE_TABLES] == [True, True, True, True, False, False, False, False, False]
    assert report["customers"].violation == "primary_key"
    assert report["shop_orders"].violation is None
    assert spark.table("raw_test.sellers").count() == read_table(spark, sf001, "sellers").count()


def test_results_export_round_trips_in_both_formats(spark):
    d = _tmp("export-")
    df = spark.createDataFrame([(1, "ã, \"q\"\nz", 1.1), (2, "", None), (3, None, 2.5)], "rank int, t string, v double")
    for fmt in ("csv", "parquet"):
        files.result_export(df, f"{d}/{fmt}", fmt)
        assert sorted(files.result_read(spark, f"{d}/{fmt}", df.schema, fmt).collect()) == sorted(df.collect())


def test_a_managed_table_is_never_replaced(spark):
    root = _tmp("managed-")
    lake.ensure_database(spark, "guard_test", f"{root}/_catalog")
    spark.sql("CREATE TABLE guard_test.kept (a INT) USING parquet")
    path = lake.silver_write(spark.createDataFrame([(1,)], "a int"), root, "kept")
    with pytest.raises(ValueError):
        lake.register_table(spark, "guard_test", "kept", path)
    assert spark.catalog.getTable("guard_test.kept").tableType == "MANAGED"


def test_jdbc_slices_cover_every_key_once(spark):
    from marketlake.sources.jdbc import slice_predicates
    keys = ["", None, "0", "a", "zz", "ação", "'q'", "日本", "\U0001F600x", "9f1c-uuid"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    hits = [df.where(p).count() for p in slice_predicates("k", 5)]
    assert sum(hits) == len(keys)
    ids = spark.range(2000).selectExpr("md5(cast(id as string)) AS k")
    assert min(ids.where(p).count() for p in slice_predicates("k", 5)[1:]) > 300


def test_added_columns_merge_without_a_schema(spark):
    d = _tmp("merge-")
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{d}/old")
    spark.createDataFrame([(2, "x")], "a int, b string").write.parquet(f"{d}/new")
    assert sorted(tuple(r) for r in bz.drift_scan(spark, [f"{d}/old", f"{d}/new"]).select("a", "b").collect()) == \
        [(1, None), (2, "x")]


def test_end_to_end_refresh_reports_each_stage(spark, sf001):
    from marketlake.plans import lake as jobs
    stages = {r.stage: r.rows for r in jobs.lake_refresh(spark, sf001).collect()}
    assert list(stages) == ["silver", "catalog", "quality", "staging", "mart"]
    silver = {r.table_name: r.rows for r in jobs.bronze_to_silver(spark, sf001).collect()}
    assert stages["silver"] == sum(silver.values()) and stages["catalog"] == 8 and stages["staging"] == 7
    report = spark.table("gold.quality_report")
    assert report.count() == 20 and stages["quality"] == report.where("failures > 0").count()
    assert stages["mart"] == spark.table("gold.orders_obt").count() > 0
    # The mart was built over silver orders (the change feed applied).
    assert spark.table("gold.orders_obt").join(spark.table("silver.shop_orders"), "order_id", "left_anti").isEmpty()


def test_refresh_counts_silver_rows_once(spark, sf001, tmp_path, monkeypatch):
    from marketlake.plans import lake as jobs
    for t in (*SOURCE_TABLES, ORDER_CHANGES):
        rows = read_table(spark, sf001, t.name).limit(30)
        rows.unionByName(rows).write.parquet(f"{tmp_path}/{t.name}.parquet")  # every row comes twice
    # Another job's table in the same lasting lake is found by the crawl, but not written by the refresh.
    spark.range(5).write.parquet(f"{tmp_path}/lake/silver/other/version-1")
    monkeypatch.setattr(jobs, "union_all", lambda frames: pytest.fail("stored tables are counted again"))
    spark.conf.set("spark.marketlake.lake.root", f"{tmp_path}/lake")
    try:
        stages = {r.stage: r.rows for r in jobs.lake_refresh(spark, str(tmp_path)).collect()}
        assert stages["silver"] == sum(spark.table(f"silver.{t}").count() for t in SILVER_TABLES)
        assert stages["catalog"] == len(SILVER_TABLES) + 1
    finally:
        spark.conf.unset("spark.marketlake.lake.root")
        spark.sql("DROP TABLE IF EXISTS silver.other")


def test_adhoc_sql_reaches_bronze_and_silver(spark, sf001):
    from marketlake.plans import lake as jobs
    out = jobs.adhoc_sql(spark, sf001)
    assert out.agg(F.sum("current_orders")).first()[0] == spark.table("silver.shop_orders").count()
    assert out.agg(F.sum("bronze_rows")).first()[0] >= spark.table("silver.shop_orders").count()


def test_stored_results_are_tables_of_a_lasting_lake(spark, sf001, tmp_path):
    from marketlake.plans import changes, checks, mart
    from marketlake.plans.lake import lake_refresh
    spark.conf.set("spark.marketlake.lake.root", str(tmp_path))
    try:
        for job, layer, table in ((mart.orders_obt, "gold", "orders_obt"), (checks.quality_report, "gold", "quality_report"),
                                  (changes.silver_orders, "silver", "shop_orders")):
            first = job(spark, sf001).count()
            assert job(spark, sf001).count() == spark.table(f"{layer}.{table}").count() == first > 0
            assert len(list((tmp_path / layer / table).glob("version-*"))) == 2
        assert list((tmp_path / "silver" / "shop_orders").glob("version-*/purchase_month=*"))
        first = {r.stage: r.rows for r in lake_refresh(spark, sf001).collect()}
        assert {r.stage: r.rows for r in lake_refresh(spark, sf001).collect()} == first
        assert str(tmp_path) in spark.table("gold.orders_obt").inputFiles()[0]
    finally:
        spark.conf.unset("spark.marketlake.lake.root")


def test_upkeep_lands_only_what_is_new(spark, sf001):
    root = _tmp("upkeep-")
    sources = {t.name: read_table(spark, sf001, t.name) for t in SOURCE_TABLES}
    changes = read_table(spark, sf001, "order_changes")
    late = F.col("change_seq") % 3 == 0

    def rows(table):
        return sorted(map(str, spark.table(table).collect()))

    changes.where(~late).write.parquet(f"{root}/changes")
    first = pipeline.lake_upkeep(spark, sources, f"{root}/changes", f"{root}/lake")
    changes.where(late).write.mode("append").parquet(f"{root}/changes")
    second = pipeline.lake_upkeep(spark, sources, f"{root}/changes", f"{root}/lake")
    assert second["bronze", "shop_orders"] - first["bronze", "shop_orders"] == changes.where(late).count() > 0
    stepwise = {t: rows(t) for t in ("silver.shop_orders", "gold.orders_obt")}
    assert pipeline.lake_upkeep(spark, sources, f"{root}/changes", f"{root}/lake") == second
    assert {t: rows(t) for t in stepwise} == stepwise
    comments = {c.name: c.description for c in spark.catalog.listColumns("silver.customers")}
    assert comments["customer_city"] == "Customer city name." and all(comments.values())
    assert pipeline.lake_upkeep(spark, sources, f"{root}/changes", f"{root}/at-once") == second
    assert {t: rows(t) for t in stepwise} == stepwise


def test_upkeep_counts_silver_rows_once(spark, tmp_path, monkeypatch):
    # Made-up tables: missing texts, a line that comes twice, and no translations at all.
    made = {t.name: [tuple(f"{t.name} {i}" if i != 1 and isinstance(f.dataType, T.StringType) else None for f in t.schema.fields) for i in (0, 1, 2, 2)]
            for t in SOURCE_TABLES if t.name != "category_translation"}
    sources = {t.name: spark.createDataFrame(made.get(t.name, []), t.schema) for t in SOURCE_TABLES}
    change = ("U", dt.datetime(2023, 7, 1), 7, "shop_orders 0", *[None] * 7)
    spark.createDataFrame([change, change], ORDER_CHANGES.schema).write.parquet(f"{tmp_path}/changes")
    counted, stack = [], pipeline.union_all
    monkeypatch.setattr(pipeline, "union_all", lambda frames: counted.extend(f for x in frames for f in x.inputFiles()) or stack(frames))
    found = pipeline.lake_upkeep(spark, sources, f"{tmp_path}/changes", f"{tmp_path}/lake")
    assert counted and not any("/silver/" in f for f in counted)
    assert {t: n for (layer, t), n in found.items() if layer == "silver"} == {t: 3 if t == "shop_orders" else 4 for t in SILVER_TABLES}
    assert found["bronze", "shop_orders"] == 6 and found["bronze", "category_translation"] == 0
    assert all(spark.table(f"{layer}.{t}").count() == n for (layer, t), n in found.items())
