"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded, hash-chosen sample of labelled documents inside
Spark tasks. The model is one matrix of log-probabilities, n-gram buckets by languages, so
its size does not depend on the data; it is broadcast, and whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 16
LONGEST_NGRAM = 3
#: Characters scored at once; longer texts are summed over slices.
SLICE_CHARS = 1 << 18
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-priors, and log-probabilities of n-gram buckets with one column for each language."""
    languages: tuple[str, ...]
    prior: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of the n-grams of lower-cased words, a run of other characters being one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, np.uint32(32))[keep]
    grams, out = np.zeros(len(codes), dtype=np.uint32), []
    for n in range(1, LONGEST_NGRAM + 1):
        grams = grams[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        out.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out)


def _slices(text: str) -> Iterator[np.ndarray]:
    for at in range(0, len(text), SLICE_CHARS):
        buckets = ngram_buckets(text[at:at + SLICE_CHARS])
        if len(buckets):
            yield buckets


def train(labelled: DataFrame, sample_per_language: int = 5_000, max_languages: int = 1_000,
          text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit the model on about ``sample_per_language`` texts of every language.

    Texts are chosen by a hash of ``key``, so the sample does not depend on how the table is
    split. Rows with a null text or language are left out; without any, the model knows no
    language. More than ``max_languages`` labels raise an error, for the matrix would not fit.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n"))
             .limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    languages, spark = tuple(sorted(sizes)), labelled.sparkSession
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((1 << BUCKET_BITS, 0), dtype=np.float32))
    shares = spark.createDataFrame([(k, sample_per_language / n) for k, n in sizes.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / (1 << 30)
    sample = (known.select(F.col(text).alias("text"), F.col(lang).alias("lang"), draw.alias("draw"))
              .join(F.broadcast(shares), "lang").where("coalesce(draw, 0) < share").select("lang", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, words in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(label, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for buckets in _slices(words):
                    total += np.bincount(buckets, minlength=len(total))
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": label, "bucket": used, "n": total[used]})

    counted = (sample.mapInPandas(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    counts[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    counts += 0.5
    rows = np.array([min(sizes[k], sample_per_language) for k in languages], dtype=float)
    return LanguageModel(languages, np.log(rows / rows.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predicted(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """Struct of ``lang_pred`` and ``score``, the posterior of that language, for a text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for words in texts:
            total, grams = known.prior.astype(float), 0
            for buckets in _slices(words) if words and known.languages else ():
                total = total + known.weights[buckets].sum(axis=0, dtype=float)
                grams += len(buckets)
            if grams:
                best = int(total.argmax())
                out.append((known.languages[best], 1 / np.exp(total - total[best]).sum()))
            else:
                out.append((UNKNOWN, 0.0))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    # Spark repeats a deterministic function for every filter and column that uses its result.
    return classify.asNondeterministic()(text)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0
