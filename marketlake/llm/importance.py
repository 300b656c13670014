"""A sample of documents that resembles a target collection.

A text becomes its runs of one to ``size`` words. One overlapped scan of the separated text
finds them: a match starts at every word and reaches as far as the longest run, and the CRC
of a run continues that of the run before it. Runs share a fixed number of buckets. What a
bucket gains is the logarithm of its share in the target over its share in the corpus, and a
document's weight is the mean gain of its runs. Adding noise of the right form to the weights
and taking the highest sums draws without replacement in proportion to the weights.

Texts are scanned once. Their buckets are stored, counted in Spark, and looked up in the
gains, a vector of one number for each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.portions import portions
from marketlake.llm.stored import stored

#: Lower-cases A-Z and turns all that is neither an ASCII letter or digit nor beyond ASCII into a blank.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@lru_cache
def run_pattern(size: int) -> regex.Pattern:
    """Matches up to ``size`` words from the start of a word, each in a group of its own."""
    more = ""
    for _ in range(size - 1):
        more = rf"(?:(\x20[^\x20]++){more})?+"
    return regex.compile(rf"(?<![^\x20])([^\x20]++){more}".encode())


def run_hashes(text: str | None, size: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of one to ``size`` of them."""
    words = (text or "").encode().translate(_LETTERS).split()
    matches = run_pattern(size).finditer(b" ".join(words), overlapped=True)
    hashes, values = [], repeat(0)
    for missing, parts in enumerate(zip(*[match.groups(b"") for match in matches])):
        values = list(map(crc32, parts, values))
        hashes += values[:len(words) - missing]
    return len(words), hashes


def scanned(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """For each ``id`` and ``text``: ``n_words``, ``n_features`` and the buckets of all runs, packed as whole numbers."""
    packed = np.min_scalar_type(buckets - 1)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches):
            found = []
            for text in rows["text"]:
                n_words, hashes = run_hashes(text, size)
                found.append((n_words, len(hashes), (np.array(hashes, dtype=np.int64) % buckets).astype(packed).tobytes()))
            out = pd.DataFrame(found, columns=["n_words", "n_features", "buckets"])
            out.insert(0, "id", rows["id"].array)
            yield out

    return texts.mapInPandas(scan, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_features long, buckets binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """Runs in each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch["buckets"]:
                total += np.bincount(np.frombuffer(row, dtype=np.min_scalar_type(buckets - 1)), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "runs": total})

    counts = runs.select("buckets").mapInPandas(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    total = np.zeros(buckets, dtype=np.int64)
    total[counts["bucket"]] = counts["runs"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm, in thousandths, of how much likelier each bucket is in the target."""
    more, fewer = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * more / ((s + 1) * fewer)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def mean_gain(runs: Column, gain: np.ndarray) -> Column:
    """Mean gain of packed buckets, rounded down; 0 without any."""
    @F.pandas_udf("long")
    def mean(rows: pd.Series) -> pd.Series:
        found = (np.frombuffer(row, dtype=np.min_scalar_type(len(gain) - 1)) for row in rows)
        return pd.Series([int(gain[row].sum()) // len(row) if len(row) else 0 for row in found], dtype="int64")

    return mean(runs)


def noise(key: Column, seed: int) -> Column:
    """Extreme-value noise in thousandths, always the same for a key and a seed."""
    @F.pandas_udf("long")
    def drawn(values: pd.Series) -> pd.Series:
        return pd.Series([math.floor(-1000 * math.log(-math.log((v + 0.5) / 2 ** 32))) for v in values.tolist()], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return drawn(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))


def ranked(rows: DataFrame, chosen: Column, percent: int) -> DataFrame:
    """Adds ``rank`` of the best ``percent`` of the ``chosen`` rows by ``score``, ties to the smaller ``id``.

    Scores are whole numbers in a range of some ten thousand, whatever the number of rows, so
    rows per score fit the driver. They tell where each score's ranks begin.
    """
    counts = rows.where(chosen).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    before = counts["count"].cumsum() - counts["count"]
    quota = int(counts["count"].sum()) * percent // 100
    reached = before < quota
    if not reached.any():
        return rows.withColumn("rank", F.lit(None).cast("long"))
    starts = rows.sparkSession.createDataFrame(
        pd.DataFrame({"score": counts["score"][reached], "before": before[reached]}), "score long, before long")
    lowest = int(counts["score"][reached].min())
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last())) + F.col("before")
    drawn = chosen & (F.col("score") >= lowest)
    best = rows.where(drawn).join(F.broadcast(starts), "score").withColumn("rank", F.when(place <= quota, place))
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return others.unionByName(best.select(*others.columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, size: int = 2,
             buckets: int = 10_000, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts from 1 over the ``percent`` of the documents with ``least_words`` words that
    are drawn, and is null for all others. A text that is null or has no word has no features,
    weight 0 and no rank. Repeated rows count as often as they occur. Without any document the
    result is empty; without any target text, common runs weigh less than rare ones.
    """
    runs = stored(scanned(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), size, buckets), "importance-runs")
    wanted = scanned(target.select(F.lit(None).cast("string").alias("id"), F.col(text).alias("text")), size, buckets)
    gain = gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    scored = stored(runs.select("id", "n_words", "n_features", mean_gain(F.col("buckets"), gain).alias("weight"), noise(F.col("id"), seed).alias("noise"))
                    .withColumn("score", F.col("weight") + F.col("noise")), "importance-scores")
    return (ranked(scored, F.col("n_words") >= least_words, percent)
            .select(F.col("id").alias(key), "n_features", "weight", "score", "rank"))
