"""Runnable training-data jobs: each reads its table under ``root`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (exact_search, importance, language, mixing, near_vectors, packing, personal_data, periodic_runs, repeated_passages,
                            section_tokens, shared_substrings, similar_texts, url_filter)
from marketlake.llm.tokens import tokenizer_file

#: Which domains are refused or welcome whatever their pages look like.
URL_RULES = (url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, each document being encoded once."""
    return section_tokens.section_tokens(_table(spark, root, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~language.held_out()))
    found = language.predicted(model, F.col("text"), spark)
    return (docs.select("doc_id", F.coalesce(language.held_out(), F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every page by its URL: domain rules first, then the character models."""
    return url_filter.judge(_table(spark, root, "pages"), URL_RULES)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for each of the query rows, one row in twenty."""
    return near_vectors.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def top_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The exact five best matches, by integer inner product, of one embedding in fifty."""
    return exact_search.exact_top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_file(), capacity=1024, end_id=2)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """As many tokens as there are, with less of large sources, languages and topics and more of small ones."""
    docs = _table(spark, root, "documents")
    topic = mixing.topic(F.col("text"))
    sample = mixing.mix(docs.withColumn("topic", topic), {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("topic")},
                        mixing.words(F.col("text")), budget=1.0)
    return sample.select("doc_id", "source", "lang", "topic", "probability")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of each known form, and all spans."""
    found = personal_data.find(_table(spark, root, "documents"), forms=True)
    known = F.concat(*map(personal_data.with_kind, personal_data.FORMS))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.FORMS],
                        F.sha2(personal_data.listed(known), 256).alias("base_sha256"),
                        personal_data.listed(F.col("found")).alias("spans"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links of at least 90 % common three-word shingles."""
    return similar_texts.similar_documents(_table(spark, root, "documents"), percent=90, size=3)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 words that earlier ones have."""
    return repeated_passages.remove_repeated(_table(spark, root, "documents"), size=13).drop("kept")


def documents_without_shared_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    return (shared_substrings.remove_shared(_table(spark, root, "documents"), size=400)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts, with every document's score."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=25)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs, least=12)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("lag"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.lag")).alias("period"), F.expr("1000 * longest.length div -longest.lag").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
