"""Removal of every byte that lies in a long string which occurs more than once.

Whole collections don't fit one sorted list of suffixes, so strings are compared in groups:

1. Every string of ``size`` bytes names one short run of bytes in it, its anchor, by the
   smallest hash. Equal strings have equal anchors, and neighbouring strings mostly share
   theirs. A piece is a stretch of neighbouring strings with one anchor.
2. Pieces with the same bytes are repeated whole. What they hold is compared once.
3. Different pieces with the same anchor, and pieces that hold theirs twice, are laid side by
   side. The intervals of their Burrows-Wheeler transform show which strings occur twice.
4. A group too large for one task is divided by where the anchor lies within the strings, and
   by the bytes that all strings of a part then have in common. Halving that range ends with
   single strings, of which equal ones are counted, so that no group stays too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.frames import union_all
from marketlake.llm.id_filter import may_be_in
from marketlake.llm.prefix_intervals import occurs_again
from marketlake.llm.portions import portions
from marketlake.llm.stored import stored
from marketlake.llm.words import mixed

#: Bytes of pieces that are compared at once.
GROUP_BYTES = 1 << 20
#: Strings looked at together in a long text.
BLOCK = 1 << 21
#: A byte that UTF-8 never uses.
END = b"\xff"
_BYTES = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64)
_PIECE = "row long, start long, starts long, anchor long, low int, high int, group long, piece binary, copies long, loops boolean, bytes binary"


def anchor_size(size: int) -> int:
    """Bytes of an anchor: the largest power of two up to an eighth of the string."""
    return 1 << max(size // 8, 1).bit_length() - 1


def run_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes, a power of two."""
    hashes, n = _BYTES[np.frombuffer(data, dtype=np.uint8)], 1
    while n < size:
        hashes, n = mixed(hashes[:-n] * np.uint64(3) + hashes[n:]), 2 * n
    return hashes


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[:len(values) - width + n], values[width - n:])


def pieces_of(text: bytes, size: int) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """First string, number of strings, anchor and digest of each piece of a text, and whether it holds its anchor twice."""
    for block in range(0, len(text) - size + 1, BLOCK):
        data = text[block:block + BLOCK + size - 1]
        run = anchor_size(size)
        hashes = run_hashes(data, run).view(np.int64)
        anchors = smallest(hashes.view(np.uint64), size - run + 1).view(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        for start, stop, anchor in zip(cuts.tolist(), [*cuts[1:].tolist(), len(anchors)], anchors[cuts].tolist()):
            loops = np.count_nonzero(hashes[start:stop + size - run] == anchor) > 1
            yield block + start, stop - start, anchor, xxhash.xxh3_128_digest(data[start:stop + size - 1]), loops


def _halves(piece: tuple, size: int) -> Iterator[dict]:
    """The parts of a piece whose anchor lies in the lower and in the upper half of its range."""
    run = anchor_size(size)
    places = np.flatnonzero(run_hashes(piece.bytes, run).view(np.int64) == piece.anchor)
    anchor_at = places[np.searchsorted(places, np.arange(piece.starts))]
    middle = (piece.low + piece.high) // 2
    upper = anchor_at - np.arange(piece.starts) > middle
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(anchor_at) != 0) | (upper[1:] != upper[:-1])]))
    seen = set()
    for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), piece.starts]):
        low, high = (middle + 1, piece.high) if upper[start] else (piece.low, middle)
        common = piece.bytes[anchor_at[start] - low:anchor_at[start] + size - high]
        data = piece.bytes[start:stop + size - 1]
        digest = xxhash.xxh3_128_digest(data)
        yield {"row": piece.row, "start": piece.start + start, "starts": stop - start, "anchor": piece.anchor, "low": low, "high": high,
               "group": xxhash.xxh3_64_intdigest(common, seed=low) - (1 << 63), "piece": digest, "copies": piece.copies, "loops": False,
               "bytes": None if digest in seen else data}
        seen.add(digest)


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by group, dealt anew into tables of whole groups with about ``GROUP_BYTES``."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        groups, filled = rest["group"].to_numpy(), np.cumsum(rest["bytes"].str.len().to_numpy())
        ends = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        begin = 0
        for end in ends.tolist():
            if filled[end - 1] - (filled[begin - 1] if begin else 0) >= GROUP_BYTES:
                yield rest.iloc[begin:end]
                begin = end
        rest = rest.iloc[begin:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def _compared(pieces: DataFrame, size: int) -> DataFrame:
    """Stretches of strings that another piece of the same group has too: row, start, starts."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches):
            text = np.frombuffer(END.join([*batch["bytes"], b""]), dtype=np.uint8)
            owned = np.zeros(len(text) + 1, dtype=np.int8)
            begin = np.cumsum(batch["bytes"].str.len().to_numpy() + 1)
            begin = np.concatenate([[0], begin[:-1]])
            inside = np.zeros(len(text) + 1, dtype=np.int64)
            inside[begin] += 1
            inside[begin + batch["starts"].to_numpy()] -= 1
            owned[:-1] = occurs_again(text, size) & (np.cumsum(inside)[:-1] > 0)
            change = np.diff(owned, prepend=0)
            first, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            of = np.searchsorted(begin, first, side="right") - 1
            yield pd.DataFrame({"row": batch["row"].to_numpy()[of], "start": batch["start"].to_numpy()[of] + first - begin[of],
                                "starts": stop - first})

    return (pieces.select("group", "row", "start", "starts", "bytes").repartition("group").sortWithinPartitions("group")
            .mapInPandas(compare, "row long, start long, starts long"))


def repeated_strings(texts: DataFrame, size: int) -> DataFrame:
    """Stretches of starts (``row``, ``start``, ``starts``) of strings that occur more than once in ``texts``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches):
            found = [(row, *piece) for row, text in zip(rows["row"].tolist(), rows["text"]) for piece in pieces_of(text.encode(), size)]
            yield pd.DataFrame(found, columns=["row", "start", "starts", "anchor", "piece", "loops"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row, start, starts, anchor, 0, size - anchor_size(size), anchor, piece, copies, loops, text[start:start + starts + size - 1])
                    for row, text, places in zip(batch["row"], map(str.encode, batch["text"]), batch["places"])
                    for start, starts, anchor, piece, copies, loops in map(dict.values, places)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECE.split(", ")])

    def halve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 100):
                yield pd.DataFrame([part for piece in batch.iloc[begin:begin + 100].itertuples() for part in _halves(piece, size)])

    long_enough = texts.where(F.octet_length("text") >= size)
    pieces = stored(long_enough.mapInPandas(cut, "row long, start long, starts long, anchor long, piece binary, loops boolean"), "substring-pieces")
    kinds = stored(pieces.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.max("loops").alias("loops"), F.min(F.struct("row", "start", "starts")).alias("first")),
                   "substring-kinds")
    copied = kinds.where("copies > 1").select("anchor", "piece")
    found = [pieces.join(copied, ["anchor", "piece"]).select("row", "start", "starts")]

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("loops").alias("loops")).where("kinds > 1 or loops").select("anchor")
    places = stored(kinds.join(several, "anchor").select("first.*", "anchor", "piece", "copies", "loops").groupBy("row")
                    .agg(F.collect_list(F.struct("start", "starts", "anchor", "piece", "copies", "loops")).alias("places")), "substring-places")
    level = stored(long_enough.where(may_be_in(places, "row")).join(places, "row").mapInPandas(read, _PIECE), "substring-bytes")
    while True:
        sizes = level.groupBy("group").agg(F.sum(F.length("bytes")).alias("size"), F.count("*").alias("kinds"), F.max("loops").alias("loops")).where("kinds > 1 or loops").drop("loops")
        found.append(_compared(level.join(sizes.where(F.col("size") <= GROUP_BYTES), "group"), size))
        large = sizes.where(F.col("size") > GROUP_BYTES)
        if large.isEmpty():
            return union_all(found)
        parts = stored(level.join(large.select("group"), "group").select(*level.columns).mapInPandas(halve, _PIECE), "substring-parts")
        totals = parts.groupBy("group", "piece").agg(
            F.sum("copies").alias("total"), F.min(F.struct(F.isnull("bytes"), "row", "start")).alias("first"))
        parts = parts.join(totals, ["group", "piece"])
        found.append(parts.where("total > 1").select("row", "start", "starts"))
        level = stored(parts.where("first.row = row and first.start = start").withColumn("copies", F.col("total")).select(*level.columns),
                       "substring-level")


def remove_shared(docs: DataFrame, size: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` bytes of every document.

    A byte goes if a string of ``size`` UTF-8 bytes that covers it also starts anywhere else,
    in the same document or another; strings are judged on the input and never cross
    documents. ``n_spans`` counts the removed stretches. Rows that repeat a document are
    documents of their own, so both lose what they share. A null text has no bytes.
    """
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    spans = stored(repeated_strings(texts, size).groupBy("row").agg(F.collect_list(F.struct("start", "starts")).alias("spans")), "substring-spans")
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one, found in zip(batch["text"], batch["spans"]):
                data = np.frombuffer(one.encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int32)
                for start, starts in map(dict.values, found):
                    change[start] += 1
                    change[start + starts + size - 1] -= 1
                gone = np.cumsum(change)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "id", batch["id"].array)
            yield out

    touched = may_be_in(spans, "row")
    cut_texts = texts.where(touched).join(spans, "row", "left")
    changed = cut_texts.where("spans is not null").select("id", "text", "spans").mapInPandas(
        cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    whole = texts.where(~touched).select("id", "text").union(cut_texts.where("spans is null").select("id", "text"))
    size_of = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return whole.select("id", size_of.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("kept")).union(changed).withColumnRenamed("id", key)
