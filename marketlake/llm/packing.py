"""Packing documents into sequences of a fixed number of tokens, leaving as little room as it can.

Only the number of pieces of each length matters for a packing, so the plan is made from a
histogram with one entry for each length, whatever the number of documents. First comes the
dominance reduction of Martello and Toth: a set of lengths that is at least as good as every
other set with the same longest piece is fixed for good, as many times as it occurs. The
pieces that are left go, longest first, to the fullest sequence that still has room.

Pieces then find their places in Spark: each is numbered within its length, and the plan says
which sequence and offset the n-th piece of a length takes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.stored import stored
from marketlake.llm.tokens import load_tokenizer

#: Pieces of one length that one task numbers.
NUMBERED_ROWS = 100_000
#: A kind of sequence, as pairs of length and number of pieces, and how many sequences have it.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Take the sets out of ``counts`` that dominate every other set with the same piece.

    A piece alone dominates if none fits beside it. A pair dominates if it fills the sequence,
    or if no third piece fits beside the two smallest partners and the partner is the largest
    that fits: the partners of any other set could be exchanged for it.
    """
    fixed = []
    for length in sorted(counts, reverse=True):
        while counts.get(length):
            room, left = capacity - length, sorted(k for k, n in counts.items() if n > (k == length))
            fitting = left[:bisect_left(left, room + 1)]
            if not fitting:
                fixed.append((((length, 1),), counts.pop(length)))
                break
            partner, least = fitting[-1], fitting[0]
            repeats = counts[least] - (least == length) > 1
            second = least if repeats else fitting[1] if len(fitting) > 1 else capacity
            if partner != room and least + second <= room:
                break
            times = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            fixed.append((((length, 2),) if partner == length else ((length, 1), (partner, 1)), times))
            for used in (length, partner):
                counts[used] -= times
                if not counts[used]:
                    del counts[used]
    return fixed


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place all pieces, longest first, each in the sequence with the least room that fits."""
    open_by_room: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_by_room if r >= length):
            each = room // length
            kinds, open_by_room[room] = open_by_room[room], []
            for pattern, times in kinds:
                full = min(times, left // each)
                rest = left - full * each if full < times else 0
                for pieces, n in ((each, full), (rest, 1 if rest else 0), (0, times - full - (rest > 0))):
                    if n:
                        grown = (*pattern, (length, pieces)) if pieces else pattern
                        open_by_room.setdefault(room - pieces * length, []).append((grown, n))
                left -= full * each + rest
        each = capacity // length
        for pieces, n in ((each, left // each), (left % each, 1)):
            if pieces and n:
                open_by_room.setdefault(capacity - pieces * length, []).append((((length, pieces),), n))
    return [kind for kinds in open_by_room.values() for kind in kinds]


def plan(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Kinds of sequences that hold all pieces; ``counts`` has the pieces of each length."""
    left = {k: n for k, n in counts.items() if n}
    return fix_dominating(left, capacity) + best_fit(left, capacity)


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """For each length: first piece number, first sequence, pieces a sequence, first offset."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    numbered: dict[int, int] = {}
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length, pieces in pattern:
            rows.setdefault(length, []).append((numbered.get(length, 0), sequence, pieces, offset))
            numbered[length] = numbered.get(length, 0) + pieces * times
            offset += pieces * length
        sequence += times
    return {length: np.array(r, dtype=np.int64).T for length, r in rows.items()}


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text: str) -> DataFrame:
    """Pieces of every document with start, length and checksum of their ids."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for at, words in enumerate(batch["text"]):
                ids = np.append(bpe.encode(words or ""), np.uint32(end_id)).astype("<u4")
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((at, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "key", batch["key"].take(out.pop("at")).array)
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text counts as empty. Only documents
    longer than a sequence are cut, so that all pieces but the first fill one. Returns
    ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Repeated rows are packed each by itself; other columns are ignored.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text), "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))

    # A common length is numbered in several parts, each starting after the parts before it.
    parts = -(-max(counts.values(), default=1) // NUMBERED_ROWS)
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("key", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (parted.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "piece")) - 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(lengths)), dtype=np.int64)
        for length, rows in numbers.groupby(lengths.to_numpy()).indices.items():
            first, sequence, pieces_each, offset = places.value[length]
            number = numbers.to_numpy()[rows]
            kind = np.searchsorted(first, number, side="right") - 1
            copy, nth = np.divmod(number - first[kind], pieces_each[kind])
            out[:, rows] = sequence[kind] + copy, offset[kind] + nth * length
        return pd.DataFrame(out.T, columns=["sequence_id", "offset"])

    numbered = parted.withColumn("within", within).join(firsts, ["length", "part"])
    return (numbered.withColumn("place", place("length", F.col("first") + F.col("within")))
            .select(F.col("key").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*"))
