"""Operators with one right answer, against plain Python on small made-up rows and odd data."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import exact_search, near_vectors, packing, personal_data, repeated_passages, section_tokens, similar_texts, stored
from marketlake.llm.tokens import load_tokenizer, tokenizer_file
from marketlake.sources import fs

SPACE = "[^\\x20\\x09-\\x0D]+"
WORDS = [f"w{i}" for i in range(400)]


def some_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, short, empty, null and long ones."""
    draw = np.random.default_rng(3)
    base = [" ".join(draw.choice(WORDS, n)) for n in (60, 80, 200, 13, 12, 2, 1)]
    edited = base[2].split()
    edited[100] = "changed"
    passage = " ".join(draw.choice(WORDS, 30))
    texts = [*base, base[0], base[0].upper(), " ".join(edited), f"start {passage} end", f"other {passage} words here",
             "", None, " \t\n", base[0].replace(" ", "\n"), "x " * 5000, "x " * 5000, "é ü 漢字 😀 " * 20]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(some_texts(), "doc_id long, text string").withColumn("id", F.lit("clash")).repartition(3)


def test_similar_documents(docs):
    def shingled(text):
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}

    sets = {i: shingled(t) for i, t in some_texts()}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_documents(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 3


def test_groups_of_similar_documents_take_turns(spark, monkeypatch):
    """The disk never holds the texts of all groups, nor what a turn before left."""
    draw = np.random.default_rng(8)
    texts = [t for _ in range(40) for t in [" ".join(draw.choice(WORDS, 60))] for t in (t, f"{t} end")]
    turns, keep = [], similar_texts.stored

    def observed(frame, purpose):
        out = keep(frame, purpose)
        if purpose == "similar-texts-blocks":
            turns.append(out.selectExpr("sum(size(members))").first()[0] or 0)
        return out

    monkeypatch.setattr(similar_texts, "stored", observed)
    found = similar_texts.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(80)}
    assert sum(turns) >= 80 and max(turns) < 60


def test_texts_that_share_only_a_passage_are_not_moved(spark, monkeypatch):
    draw = np.random.default_rng(9)
    passage = " ".join(draw.choice(WORDS, 40))
    texts = [f"{passage} {' '.join(map(str, draw.integers(0, 1 << 40, 40)))}" for _ in range(60)]
    texts += [f"{texts[0]} end", f"{texts[7]} end"]
    moved, keep = [], similar_texts.stored

    def observed(frame, purpose):
        out = keep(frame, purpose)
        if purpose == "similar-texts-blocks":
            moved.extend(m["id"] for r in out.collect() for m in r["members"])
        return out

    monkeypatch.setattr(similar_texts, "stored", observed)
    monkeypatch.setattr(similar_texts, "BLOCK_SKETCHES", 16)
    found = similar_texts.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: {60: 0, 61: 7}.get(i, i) for i in range(62)}
    assert set(moved) == {0, 7, 60, 61}


def test_sketches_rule_out_no_linked_sets():
    draw = np.random.default_rng(6)
    for size in (1, 9, 40, 333, 5_000):
        whole = np.unique(draw.integers(1, 1 << 63, size + size // 9, dtype=np.uint64))
        sets = [np.sort(draw.permutation(whole)[drop:]) for drop in range(0, size // 9 + 1, size // 90 + 1)]
        members = [{"id": i, "n_shingles": len(s), "sketch": similar_texts.sketch(s)} for i, s in enumerate(sets)]
        for one in members[1:]:
            linked = 100 * one["n_shingles"] >= 90 * len(whole)
            assert not linked or similar_texts.possible_links(members[:1], [one], 90).all()
    assert not similar_texts.possible_links(members[:1], members[:1], 90).any()


def test_parts_agree_for_linked_sets():
    draw = np.random.default_rng(5)
    for size in (1, 5, 9, 10, 19, 40, 333):
        whole = np.unique(draw.integers(1, 1 << 63, size + size // 9, dtype=np.uint64))
        for drop in range(size // 9 + 1):
            less = np.sort(draw.permutation(whole)[drop:])
            if 100 * len(less) >= 90 * len(whole):
                assert set(similar_texts.parts(whole, 90)) & set(similar_texts.parts(less, 90))


def test_linked_sets_agree_when_every_filled_part_differs():
    # Made-up hashes that all lie in a few parts, so that a single change in each leaves only empty ones alike.
    crowded = np.sort(np.concatenate([np.arange(1, 41, dtype=np.uint64) + np.uint64(at << 59) for at in (1, 9, 20, 30)]))
    less = np.delete(crowded, [0, 40, 80, 120])
    found = set(similar_texts.parts(crowded, 80)) & set(similar_texts.parts(less, 80))
    assert found
    ordinary = np.unique(np.random.default_rng(3).integers(1, (1 << 64) - 1, 160, dtype=np.uint64))
    assert not found & set(similar_texts.parts(ordinary, 80))


def test_repeated_passages(docs):
    expected, seen = {}, {}
    for i, text in some_texts():
        words = re.findall(SPACE, text or "")
        gone, own = set(), [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        for k, window in enumerate(own):
            if seen.setdefault(window, i) < i:
                gone |= set(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeated(docs).collect()}
    assert found == expected
    assert sum(e[1] for e in expected.values()) > 100


def test_packing_keeps_every_token(docs):
    rows = packing.pack(docs, tokenizer_file(), capacity=64).collect()
    reference = Tokenizer.from_file(tokenizer_file())
    for i, text in some_texts():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 64 for r in pieces[1:])
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in pieces]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound of the sequences: long pieces need their own, others fill what room is left."""
    bounds = []
    for small in range(capacity // 2 + 1):
        alone, half = lengths > capacity - small, (lengths > capacity // 2) & (lengths <= capacity - small)
        rest = lengths[(lengths >= small) & (lengths <= capacity // 2)].sum() - (capacity - lengths[half]).sum()
        bounds.append(alone.sum() + half.sum() + max(0, -(-rest // capacity)))
    return max(bounds)


def test_plans_hold_all_pieces_and_waste_little():
    draw = np.random.default_rng(11)
    for _ in range(20):
        lengths = draw.integers(1, 101, 3000)
        counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
        patterns = packing.plan(counts, 100)
        used: dict[int, int] = {}
        for pattern, times in patterns:
            assert sum(length * n for length, n in pattern) <= 100
            for length, n in pattern:
                used[length] = used.get(length, 0) + n * times
        assert used == counts
        assert sum(times for _, times in patterns) <= 1.005 * fewest(lengths, 100)


def test_token_spans_and_sections(spark):
    rows = [(1, "First line\nsecond — line\n", "t"), (2, "", None), (3, None, None), (4, "a\n\n\n\nb", "né"), (4, "a\n\n\n\nb", "né")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, title string")
    found = section_tokens.section_tokens(frame, tokenizer_file(), ["title", "text"]).collect()
    whole = load_tokenizer(tokenizer_file())
    for i, text, title in rows[:4]:
        mine = [r for r in found if r["doc_id"] == i]
        joined = "\n".join(t for t in (title, text) if t is not None)
        repeats = 2 if i == 4 else 1
        assert sum(r["n_tokens"] for r in mine) == repeats * len(whole.encode(joined))
        assert sum(r["n_chars"] for r in mine) == repeats * len(joined)
    assert section_tokens.allocate(np.array([2, 6, 9]), np.array([0, 3, 5, 9])).tolist() == [1, 1, 1]


def test_personal_data(spark):
    """All identifiers here are made up for the test."""
    known = [(i, f"please call +49 30 12345{i:02d} now") for i in range(20)]
    rows = [*known, (50, "please call 0151-2345678 now"), (51, "a@b.co_c@d.org 😀 1.2.3.4 1.2.3.400"), (52, None), (53, ""),
            (54, "4111 1111 1111 1111 and 4111 1111 1111 1112"), (55, "9" * 50_000), (56, "a" * 50_000)]
    found = {r["doc_id"]: r for r in personal_data.find(spark.createDataFrame(rows, "doc_id long, text string"), keep=("doc_id", "text"))
             .withColumn("clean", personal_data.redact(F.col("text"), F.col("found")))
             .withColumn("listed", personal_data.listed(F.col("found"))).collect()}
    assert found[3]["listed"] == "phone:12:26" and found[3]["clean"] == "please call [phone] now"
    assert found[50]["listed"] == "phone:12:24"
    assert found[51]["listed"] == "email:0:6,email:6:14,ip:17:24"
    assert found[54]["listed"] == "card:0:19" or found[54]["listed"] == ""
    assert found[52]["listed"] == found[53]["listed"] == found[55]["listed"] == found[56]["listed"] == ""
    assert found[52]["clean"] is None


def test_personal_data_of_any_form(spark):
    """All identifiers here are made up for the test."""
    texts = [*(f"Write to user{i}@mail.example.com for details" for i in range(20)), "Write to jane at host dot com for details",
             *(f"ring +44 20 7946 09{i} today" for i in range(10, 40)), "ring 020 7946 0958 today", "words for details and a ring today"]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep=("doc_id", "text"))
    clean = {r["doc_id"]: r["clean"] for r in found.select("doc_id", personal_data.redact(F.col("text"), F.col("found")).alias("clean")).collect()}
    assert clean[20] == "Write to [email] for details"
    assert clean[51] == "ring [phone] today"
    assert clean[52] == texts[52]


def test_personal_data_keeps_no_words_of_texts(spark, monkeypatch):
    """The words of all texts take as much disk as the texts and go before the texts are joined. Addresses are made up for the test."""
    folders, keep = [], personal_data.stored

    def observed(frame, purpose):
        out = keep(frame, purpose)
        if purpose == "personal-data-words":
            folders.append(stored._folders[out])
        return out

    monkeypatch.setattr(personal_data, "stored", observed)
    texts = [f"Write to user{i}@mail.example.com for details" for i in range(3)]
    assert personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 3
    assert len(folders) == 1 and not fs.exists(spark, folders[0])


def test_personal_data_stores_each_text_once(spark, monkeypatch):
    """Addresses are made up for the test."""
    rows, keep = [], personal_data.stored

    def observed(frame, purpose):
        out = keep(frame, purpose)
        if purpose == "personal-data":
            rows.extend(map(str, out.collect()))
        return out

    monkeypatch.setattr(personal_data, "stored", observed)
    docs = spark.createDataFrame([(1, "Write to user@mail.example.com for details")], "doc_id long, text string")
    for kept in (("doc_id", "text"), ("doc_id",)):
        assert personal_data.find(docs, keep=kept).first()["found"][0]["start"] == 9
    assert [row.count("for details") for row in rows] == [1, 1]


def test_stored_tables_leave_no_shuffled_rows(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    counts = stored.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before and counts.count() == 7


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).round(3).tolist()) for i in range(600)]
    rows += [(600 + i, rows[20][1]) for i in range(40)]
    odd = [(700, None), (720, [0.0] * 8), (740, [1.0, None] * 4), (760, [float("nan")] * 8), (780, [float("inf")] * 8), (800, [])]
    return rows, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(3)


def best(rows, step, k, change):
    ids, matrix = np.array([r[0] for r in rows]), change(np.array([r[1] for r in rows]))
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = (matrix * matrix[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def test_exact_search(vectors):
    rows, frame = vectors
    found = exact_search.exact_top_k(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    expected = best([*rows, (720, [0.0] * 8)], 50, 5, lambda m: np.floor(256 * m).astype(int))
    assert {q: [(r["vec_id"], r["score"]) for r in found if r["query_id"] == q] for q in expected} == expected
    assert {r["query_id"] for r in found} == set(expected)


def test_near_vectors_recall(vectors, monkeypatch):
    # A sample this small leaves the search to the cells.
    monkeypatch.setattr(near_vectors, "SAMPLE_ROWS", 32)
    rows, frame = vectors
    found = near_vectors.nearest(frame, F.col("vec_id") % 20 == 0).collect()
    expected = best(rows, 20, 20, lambda m: m)
    pairs = {(r["query_id"], r["vec_id"]) for r in found}
    assert {q for q, _ in pairs} == set(expected)
    assert len(pairs & {(q, v) for q, near in expected.items() for v, _ in near}) >= 0.9 * 20 * len(expected)


def test_repeated_vector_rows_fill_no_list(vectors):
    rows, frame = vectors
    # Every row twice, and one id with many vectors that are close to all others of its direction.
    many = [(5, [x * (1 + i / 100) for x in rows[100][1]]) for i in range(30)]
    twice = frame.union(frame).union(frame.sparkSession.createDataFrame(many, frame.schema))
    for search, k, step in ((exact_search.exact_top_k, 5, 50), (near_vectors.nearest, 20, 20)):
        found = search(twice, F.col("vec_id") % step == 0, k=k).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).collect()
        assert {r["n"] for r in found} == {k}
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows}
    scores = {i: v @ whole[100] for i, v in whole.items() if i not in (5, 100)}
    scores[5] = max(np.floor(256 * np.array(v)) @ whole[100] for v in [rows[5][1], *(v for _, v in many)])
    found = exact_search.exact_top_k(twice, F.col("vec_id") == 100).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == sorted(scores, key=lambda i: (-scores[i], i))[:5]


def test_one_long_vector_hides_no_neighbours(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SAMPLE_ROWS", 32)
    draw = np.random.default_rng(4)
    unit = [v / np.linalg.norm(v) for v in draw.normal(size=(2_000, 12))]
    rows = [(i, v.tolist()) for i, v in enumerate([*unit, 1_000 * unit[0]])]
    found = near_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    listed = {(r["query_id"], r["vec_id"]) for r in found}
    expected = {(q, v) for q, near in best(rows, 20, 20, lambda m: m).items() for v, _ in near}
    assert len(listed & expected) >= 0.9 * len(expected)
    assert {q for q, _ in listed} == {q for q, _ in expected} and len(listed) == len(expected)
