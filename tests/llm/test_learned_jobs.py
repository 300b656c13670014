"""Operators that learn or sample: held-out accuracy, margins, odd tables and the pipeline."""

from __future__ import annotations
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs, language, mixing, url_filter
from marketlake.llm.stored import stored

JOBS = [jobs.section_token_counts, jobs.document_languages, jobs.page_url_verdicts, jobs.similar_embeddings,
        jobs.documents_without_repeats, jobs.packed_sequences, jobs.similar_document_groups, jobs.mixed_documents,
        jobs.document_personal_data, jobs.top_embeddings, jobs.documents_without_shared_substrings, jobs.benchmark_like_documents]


def test_languages_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf01).join(truth, "doc_id").where("held_out").toPandas()
    assert len(found) > 100
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, "12 !", "en"), (4, None, None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs)
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.predicted(model, F.col("text"), spark).alias("p")).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "fr", "und", "und"]
    assert language.train(docs.limit(0)).languages == ()


def test_url_rules_and_model(spark):
    urls = ["HTTP://A.Example.NET/en/x?y", "http://b.example.net/de/", "https://x.org/fr/1#t", "http://net", "nothing", None, "http://example.com/de/1"]
    good = [f"http://site{i}.org/fr/story-{i}" for i in range(60)]
    bad = [f"http://win{i}.net/casino-{i}" for i in range(60)]
    new = ["http://free.com/casino-77", "http://paper.com/story-77"]
    pages = spark.createDataFrame(list(enumerate([*urls, *good, *bad, *new])), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge(pages, jobs.URL_RULES).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["example.net/en/", "net/", "org/fr/", None, None, None, "example.com/de/"]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.net", "/en/x") and found[5]["host"] == ""
    assert [found[i]["verdict"] for i in (127, 128)] == ["block", "allow"]


def test_url_contexts_keep_apart():
    draw = np.random.default_rng(1)
    urls = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 40)) for _ in range(2_000)]
    cells, starts, sizes = url_filter._cells(urls)
    found = {int(c) // url_filter.SYMBOLS for start in starts for c in cells[4, start + 4:start + 41]}
    assert len(found) == len({url[i:i + 4] for url in urls for i in range(37)}) > 50_000


def test_raking_meets_all_margins():
    cells = pd.DataFrame({"a": ["x", "x", "y", "y"], "b": ["p", "q", "p", None], "tokens": [70.0, 10.0, 15.0, 5.0]})
    factor = mixing.rake(cells, {"a": {"x": 0.5, "y": 0.5}, "b": {"p": 0.6, "q": 0.2, None: 0.2}})
    weight = cells["tokens"] * factor / (cells["tokens"] * factor).sum()
    assert weight[cells["a"] == "x"].sum() == pytest.approx(0.5, abs=1e-6)
    assert weight[cells["b"] == "p"].sum() == pytest.approx(0.6, abs=1e-6)


def test_sample_has_the_target_shares(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    sample = mixing.mix(docs, {"source": F.col("source")}, F.lit(1), targets={"source": {"small": 0.5, "large": 0.5}})
    counts = {r["source"]: r["count"] for r in sample.groupBy("source").count().collect()}
    assert counts["small"] == 2000 and abs(counts["large"] - 2000) < 200


def test_mixing_leaves_documents_in_place(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("only").alias("source"))
        sample = mixing.mix(docs, {"source": F.col("source")}, F.lit(1))
        assert sample.count() == 100
        assert "hashpartitioning" not in sample._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_a_stray_document_does_not_thin_the_others(spark, tmp_path):
    docs = spark.range(5_001).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"), F.lit("en").alias("lang"),
                                     F.when(F.col("id") == 5_000, "stray").otherwise("usual").alias("source"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r["source"]: (r["rows"], r["ids"]) for r in jobs.mixed_documents(spark, str(tmp_path)).groupBy("source")
              .agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert counts["usual"][0] == counts["usual"][1] > 4_900
    assert counts["stray"][0] in (2, 3) and counts["stray"][1] == 1


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_and_empty_tables(spark, odd, tmp_path, job):
    job(spark, odd).write.format("noop").mode("overwrite").save()
    for name in ("documents", "pages", "embeddings", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
