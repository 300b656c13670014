"""Removal of passages that an earlier document already has.

A passage repeats if a window of words of one document also starts in a document with a
smaller id. Every document is a reference for all later ones, so the search runs over the
windows' hashes, in two steps that shuffle a small part of them:

1. Each window names one of the shorter word runs in it, its anchor, by the smallest hash.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs. Only
   windows whose anchor occurs in several documents can repeat.
2. Those windows are compared by hash, and all but the first document's lose their words.

Of documents with the same words only the first is compared; the others repeat it whole.
Hot passages are counted by sorting, never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.id_filter import may_be_in
from marketlake.llm.stored import stored
from marketlake.llm.words import mixed, windows, word_hashes

#: Words of the runs that serve as anchors.
ANCHOR_WORDS = 5


def window_anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """Anchor of every window of ``size`` words."""
    runs = windows(hashes, min(ANCHOR_WORDS, size))
    width = size - min(ANCHOR_WORDS, size) + 1
    if len(runs) < width:
        return np.empty(0, dtype=np.int64)
    return np.lib.stride_tricks.sliding_window_view(runs, width).min(axis=1).view(np.int64)


def kept_words(text: str | None, starts: np.ndarray, size: int) -> list[bytes]:
    """Words that no window beginning at ``starts`` covers."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    change = np.zeros(len(words) + size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    covered = np.cumsum(change) > 0
    return [w for w, gone in zip(words, covered.tolist()) if not gone] if len(starts) else words


def repeated_windows(texts: DataFrame, profiles: DataFrame, size: int) -> DataFrame:
    """Starts of the windows of each text that an earlier document has: id, mark, starts."""
    same = Window.partitionBy("anchor").orderBy("id")
    firsts = profiles.where("id is not null").groupBy("n_words", "total", "order").agg(F.min(F.struct("id", "mark")).alias("first"))
    shared = (profiles.select("id", "mark", F.explode("anchors").alias("anchor"))
              .select("id", "mark", "anchor", F.first("id").over(same).alias("before"), F.lead("id").over(same).alias("after"))
              .where("before <> id or after <> id").groupBy("id", "mark").agg(F.collect_list("anchor").alias("anchors"))
              .join(firsts.select("first.*"), ["id", "mark"], "left_semi"))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, found = [], []
            for text, anchors in zip(batch["text"], batch["anchors"]):
                hashes = word_hashes(text)
                at = np.flatnonzero(np.isin(window_anchors(hashes, size), anchors))
                starts.append(at)
                found.append(windows(hashes, size)[at].view(np.int64))
            rows = np.repeat(np.arange(len(batch)), [len(s) for s in starts])
            yield pd.DataFrame({"id": batch["id"].to_numpy()[rows], "mark": batch["mark"].to_numpy()[rows],
                                "start": np.concatenate([*starts, np.empty(0, int)]), "window": np.concatenate([*found, np.empty(0, np.int64)])})

    shared = stored(shared, "repeated-passages-anchors")
    found = texts.where(may_be_in(shared)).join(shared, ["id", "mark"]).select("id", "mark", "text", "anchors").mapInPandas(
        candidates, "id long, mark long, start int, window long")
    first = F.first("id").over(Window.partitionBy("window").orderBy("id"))
    return (found.withColumn("first", first).where("first < id").groupBy("id", "mark")
            .agg(F.collect_list("start").alias("starts")))


def remove_repeated(docs: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` text of every document.

    Words are runs without ASCII white space, taken as they are. A word goes if a window of
    ``size`` words that covers it also starts in a document with a smaller id; windows are
    judged on the input. Kept words are joined by one blank. A null text has no words. Ids
    are whole numbers; rows that repeat an id don't remove words of each other, and a row
    without an id is left alone and removes nothing.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("mark"), F.col(text).alias("text"))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [word_hashes(t) for t in batch["text"]]
            order = [int(mixed(h + np.arange(len(h), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).sum().view(np.int64)) for h in hashes]
            yield pd.DataFrame({"id": batch["id"].array, "mark": batch["mark"], "n_words": [len(h) for h in hashes],
                                "total": [int(h.sum().view(np.int64)) for h in hashes], "order": order,
                                "anchors": [np.unique(window_anchors(h, size)) for h in hashes]})

    profiles = stored(texts.mapInPandas(
        profile, "id long, mark long, n_words long, total long, order long, anchors array<long>"), "repeated-passages")
    whole = (profiles.where(F.col("n_words") >= size).groupBy("n_words", "total", "order").agg(F.min("id").alias("first"))
             .join(profiles.select("id", "mark", "n_words", "total", "order"), ["n_words", "total", "order"])
             .where("id > first").select("id", "mark", F.lit(True).alias("whole")).distinct())
    repeats = whole.select("id", "mark", "whole", F.lit(None).cast("array<int>").alias("starts")).union(
        repeated_windows(texts, profiles, size).select("id", "mark", F.lit(False), "starts"))
    repeats = stored(repeats, "repeated-passages-windows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words, whole_text, starts in zip(batch["text"], batch["whole"], batch["starts"]):
                before = kept_words(words, np.empty(0, int), size)
                kept = [] if whole_text is True else before if starts is None else kept_words(words, np.asarray(starts), size)
                joined = b" ".join(kept)
                rows.append((len(before), len(before) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])
            out.insert(0, "id", batch["id"].array)
            yield out

    affected = may_be_in(repeats)
    others = texts.where(~affected).select("id", "text", F.lit(None).cast("boolean").alias("whole"), F.lit(None).cast("array<int>").alias("starts"))
    return (texts.where(affected).join(repeats, ["id", "mark"], "left").select("id", "text", "whole", "starts").union(others)
            .mapInPandas(cut, "id long, n_words long, n_removed long, kept_sha256 string, kept string")
            .withColumnRenamed("id", key))
