"""Shared substrings, periodic runs and importance samples, against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import importance, jobs, periodic_runs, prefix_intervals, shared_substrings
from marketlake.llm.words import word_hashes

WORDS = "[^\\x20\\x09-\\x0D]+"


def odd_texts(draw: np.random.Generator) -> list[tuple[int | None, str | None]]:
    """Made-up texts: shared passages, copies, periodic, long, blank, null and repeated rows."""
    def some(n):
        return " ".join(map(str, draw.integers(0, 500, n)))

    passage, line = some(20), "the same line again é "
    texts = [some(30), f"{some(9)} {passage} {some(9)}", f"{some(3)} {passage} {some(30)}", line * 6, f"x {line * 3} y", some(400),
             "a" * 3000, "b " * 2000, "", None, " \t\n", "short", "漢字 😀 " * 30, f"{passage} {passage}"]
    texts += [texts[0], texts[5][:900], texts[5][7:]]
    return [*enumerate(texts), (1, texts[1]), (2, "another text with an id that is there already"), (None, texts[0]), (None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("clash").alias("id"), F.lit(1).alias("row")).repartition(3)


def without_shared(texts: list[bytes], size: int) -> list[tuple[int, int, int, bytes]]:
    starts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - size + 1):
            if starts[t[i:i + size]] > 1:
                gone[i:i + size] = True
        spans = sum(a and not b for a, b in zip(gone, [False, *gone]))
        out.append((len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("size, group", [(40, 1 << 20), (40, 300), (9, 200)])
def test_shared_substrings(spark, monkeypatch, size, group):
    monkeypatch.setattr(shared_substrings, "GROUP_BYTES", group)
    monkeypatch.setattr(shared_substrings, "BLOCK", 1000)
    rows = odd_texts(np.random.default_rng(5))
    expected = Counter(zip([i for i, _ in rows], without_shared([(t or "").encode() for _, t in rows], size)))
    found = shared_substrings.remove_shared(frame(spark, rows), size).collect()
    assert Counter((r[0], (*r[1:4], bytes(r.kept))) for r in found) == expected


def test_prefix_intervals():
    draw = np.random.default_rng(2)
    for letters in (1, 2, 4):
        for size in (1, 3, 8, 21):
            text = draw.integers(0, letters, 90).astype(np.uint8)
            text = np.concatenate([text, text[10:60], [255]]).astype(np.uint8)
            ring = bytes(text) * 2
            times = Counter(ring[i:i + size] for i in range(len(text)))
            assert prefix_intervals.occurs_again(text, size).tolist() == [times[ring[i:i + size]] > 1 for i in range(len(text))]


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words)):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs():
    draw = np.random.default_rng(4)
    seen = 0
    for _ in range(400):
        words = draw.integers(0, draw.integers(1, 5), draw.integers(0, 60)).tolist()
        words = [str(w) for w in words + words[-draw.integers(1, 30):] * int(draw.integers(0, 5))]
        for least in (2, 5, 12):
            found = periodic_runs.periodic_runs(word_hashes(" ".join(words)), least)
            assert found == plain_runs(words, least)
            seen += len(found)
    assert seen > 1000


def test_collapsed_runs(spark):
    rows = odd_texts(np.random.default_rng(6))
    expected = Counter()
    for i, text in rows:
        words = re.findall(WORDS, text or "")
        runs = plain_runs(words, 12)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected[i, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = periodic_runs.collapse_runs(frame(spark, rows)).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == expected
    assert {r.collapsed for r in found if r.doc_id == 7} == {"b"}


def features(text: str | None, size: int) -> tuple[int, list[str]]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, size + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("size, buckets", [(2, 10_000), (3, 50)])
def test_importance_sample(spark, size, buckets):
    rows = odd_texts(np.random.default_rng(7)) + [(100 + i, f"Déjà-vu {i} " + "common words " * i) for i in range(40)]
    target = [(0, "common words, COMMON words"), (1, None), (2, "1 2 3")]

    def counted(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, size)[1])

    corpus, wanted = counted(t for _, t in rows), counted(t for _, t in target)
    more, fewer = corpus.total() + buckets, wanted.total() + buckets
    scored = []
    for i, text in rows:
        n_words, runs = features(text, size)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * more / ((corpus[b] + 1) * fewer)))
                 for b in (zlib.crc32(f.encode()) % buckets for f in runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((s for s in scored if s[1] >= 20), key=lambda s: (-s[4], s[0] is None, s[0]))
    ranks = {}
    for place, s in enumerate(order[:len(order) // 4], 1):
        ranks.setdefault(s, []).append(place)
    expected = Counter()
    for s in scored:
        expected[s[0], *s[2:], ranks[s].pop() if ranks.get(s) else None] += 1
    assert expected.total() == len(rows) and len(order) > 40
    found = importance.resample(frame(spark, rows), frame(spark, target), size=size, buckets=buckets)
    assert Counter(map(tuple, found.collect())) == expected


def test_empty_tables(spark):
    none = frame(spark, [(1, "x")]).where("false")
    assert importance.resample(none, none).count() == 0
    assert shared_substrings.remove_shared(none).count() == 0
    assert periodic_runs.collapse_runs(none).count() == 0


def test_digests_of_the_jobs(spark, odd):
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    expected = Counter((i, n, gone, spans, hashlib.sha256(kept).hexdigest())
                       for (i, _), (n, gone, spans, kept) in zip(rows, without_shared([t for _, t in rows], 400)))
    assert Counter(map(tuple, jobs.documents_without_shared_substrings(spark, odd).collect())) == expected
