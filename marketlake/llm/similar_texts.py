"""Similarity join of documents on word shingles, with a matrix of tokens and groups.

Documents with the same shingles count as one. The others are partitioned into groups of
similar ones: shingles are dealt into as many parts, by hash, as two linked documents of that
size can have differences, so that linked documents agree on a whole part at least. Documents
that share a part belong to the group of the smallest id among them.

Short passages that many texts have make groups of texts which are not similar. So every set has
a sketch of fixed size, which tells how many shingles two sets differ in at least. Documents
whose sketch rules out a link to all others leave a group before any text is moved.

A group is held in blocks, each with the union of its members' shingles and the members that
have each shingle. A document's overlap with the union bounds its similarity to all members;
only if the bound reaches the threshold is the block opened and every member compared, by the
exact overlap. No linked pair is missed, and no list of pairs is made: a block passes on only
as many links as its documents need to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.frames import union_all
from marketlake.llm.components import components
from marketlake.llm.id_filter import may_be_in
from marketlake.llm.portions import portions
from marketlake.llm.stored import discard, stored
from marketlake.llm.words import mixed, shingles

#: Shingles in one block of a group.
BLOCK_SHINGLES = 1 << 16
#: Bits of a sketch. Sets with up to about twice as many shingles can be told apart by it.
SKETCH_BITS = 1 << 10
#: Sketches in one block of a group.
BLOCK_SKETCHES = 1 << 10
#: Parts are dealt in so many turns, as they take twice the room of the texts.
DEALS = 2
#: Rows that may be sent to every task, some tens of MB, so that texts move only once.
SENT_ROWS = 1 << 18
#: Groups are compared in so many turns. A text is in several groups, so all at once would take
#: the disk several times the room of the texts.
TURNS = 4


def size_levels(percent: int, largest: int) -> list[tuple[int, int]]:
    """Ranges of set sizes; sets that can be linked lie in one range or in two adjacent ones."""
    levels, low = [], 1
    while low <= largest or len(levels) < 2:
        levels.append((low, low * 100 // percent))
        low = levels[-1][1] + 1
    return [*levels, (low, low * 100 // percent)]


def part_counts(levels: list[tuple[int, int]], at: int, percent: int) -> tuple[int, int]:
    """Most differences of two linked sets in a range of sizes, and the parts to deal sets into.

    Linked sets of a and b elements differ in at most (a + b) (1 - t) / (1 + t) elements. Parts
    are more than that, by enough to make up for those that stay empty by chance.
    """
    most = 2 * levels[at][1] * (100 - percent) // (100 + percent)
    least_size = levels[max(at - 1, 0)][0]
    spare = math.ceil(4 * most * math.exp(-least_size / most)) + min(most, 4) if most else 0
    return most, most + 1 + spare


def parts(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hash of each part of a set, for its own range of sizes and the next one.

    Two linked sets differ in fewer places than there are parts, so they agree on one at least.
    Unrelated sets agree on empty parts, which therefore count only for the rare sets that fill
    no more parts than there can be differences. No link is missed: if two linked sets agree
    on no filled part, every part that either fills has a difference, so both are such sets.
    """
    if not len(tokens):
        return np.empty(0, dtype=np.int64)
    levels, out = size_levels(percent, len(tokens)), []
    for at in (len(levels) - 2, len(levels) - 1):
        most, count = part_counts(levels, at, percent)
        part = ((tokens >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(count + 1))
        total = np.append(np.uint64(0), np.cumsum(tokens))
        label = np.arange(count, dtype=np.uint64) + np.uint64(at << 40)
        found = mixed((total[edges[1:]] - total[edges[:-1]]) ^ mixed(label))
        filled = edges[1:] > edges[:-1]
        out.append(found[filled] if np.count_nonzero(filled) > most else found)
    return np.concatenate(out).view(np.int64)


def sketch(tokens: np.ndarray) -> bytes:
    """Whether each of ``SKETCH_BITS`` buckets has an odd number of the set's tokens.

    A token that only one of two sets has changes one bit, so the sets differ in at least as many
    tokens as their sketches in bits.
    """
    counts = np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts % 2 == 1).tobytes()


def possible_links(left: Sequence[dict], right: Sequence[dict], percent: int) -> np.ndarray:
    """For each member of a block, which ones of the other block it can be linked to, by size and sketch."""
    (ids, sizes, bits), (others, other_sizes, other_bits) = (
        (np.array([m["id"] for m in block], dtype=np.int64), np.array([m["n_shingles"] for m in block], dtype=np.int64),
         np.frombuffer(b"".join(m["sketch"] for m in block), dtype=np.uint64).reshape(len(block), -1)) for block in (left, right))
    found = np.zeros((len(ids), len(others)), dtype=bool)
    for at in range(len(ids)):
        differences = np.maximum(np.bitwise_count(other_bits ^ bits[at]).sum(axis=1, dtype=np.int64), np.abs(other_sizes - sizes[at]))
        found[at] = (differences * (100 + percent) <= (100 - percent) * (other_sizes + sizes[at])) & (others != ids[at])
    return found


def smallest_reachable(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each id, the smallest one that links lead to."""
    least = ids
    while True:
        near = np.where(links, least, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        if (near >= least).all():
            return least
        least = np.minimum(least, near)


class Block:
    """Members of a group with their shingles in one sorted list."""

    def __init__(self, members: Iterable[dict], size: int):
        sets = [(m["id"], shingles(m["text"], size)) for m in members]
        self.ids = np.array([i for i, s in sets if len(s)], dtype=np.int64)
        self.sets = [s for _, s in sets if len(s)]
        self.sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        tokens, owner = np.concatenate([np.empty(0, dtype=np.uint64), *self.sets]), np.repeat(np.arange(len(self.sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], owner[order]

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members similar enough to the query; none without opening if the bound forbids any."""
        if not len(self.ids):
            return np.empty(0, dtype=np.int64)
        low, high = (np.searchsorted(self.tokens, query, side=s) for s in ("left", "right"))
        have = high - low
        overlap = np.count_nonzero(have)
        if 100 * overlap < percent * (len(query) + max(self.sizes.min() - overlap, 0)):
            return np.empty(0, dtype=np.int64)
        at = np.arange(have.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(have)[:-1]]), have)
        shared = np.bincount(self.owner[at], minlength=len(self.ids))
        return np.flatnonzero(100 * shared >= percent * (len(query) + self.sizes - shared))


def spanning_links(left: Block, right: Block, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of two blocks which links between the blocks connect."""
    root: dict[int, int] = {}

    def find(i: int) -> int:
        while root.setdefault(i, i) != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, query in zip(left.ids.tolist(), left.sets):
        for j in right.ids[right.linked(query, percent)].tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                links.append((i, j))
    return links


def _paired(placed: DataFrame) -> DataFrame:
    """``leader``, ``blocks``, ``members`` and ``others`` for every two blocks of a group; null ``others`` are the members themselves.

    Most groups are one block, compared with itself; only larger ones pair their blocks.
    """
    several = placed.where("blocks > 1")
    across = (several.withColumn("other", F.explode(F.sequence("block", F.col("blocks") - 1))).where("other > block")
              .join(several.select("leader", F.col("block").alias("other"), F.col("members").alias("others")), ["leader", "other"]))
    within = placed.select("leader", "blocks", "members", F.lit(None).cast(placed.schema["members"].dataType).alias("others"))
    return across.select("leader", "blocks", "members", "others").union(within)


def similar_documents(docs: DataFrame, percent: int = 90, size: int = 3, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of distinct ``size``-word shingles, regardless of
    the case of ASCII letters, share at least ``percent`` of their union. ``component_id`` is
    the smallest id that links lead to. A text with fewer words is one shingle; one without
    words, or null, has none and is linked with nothing. Ids are whole numbers; rows that
    repeat an id are one document with several texts, and a row without an id stays alone.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = [shingles(t, size) for t in batch["text"]]
            sums = [(int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64))) for s in sets]
            yield pd.DataFrame({"id": batch["id"].array, "n_shingles": [len(s) for s in sets], "sum": [a for a, _ in sums],
                                "mix": [b for _, b in sums], "sketch": [sketch(s) for s in sets]})

    def dealt_in(turn: int) -> DataFrame:
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in portions(batches):
                found = [p[p % DEALS == turn] for p in (parts(shingles(t, size), percent) for t in batch["text"])]
                yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), [len(f) for f in found]), "part": np.concatenate(found)})

        return texts.where("id is not null").mapInPandas(deal, "id long, part long")

    profiles = stored(texts.mapInPandas(profile, "id long, n_shingles long, sum long, mix long, sketch binary"), "similar-texts")
    same = ["n_shingles", "sum", "mix"]
    firsts = profiles.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    # The smallest id of a part is the first of its copies; other copies leave the groups here.
    leader = F.first("id").over(Window.partitionBy("part").orderBy("id"))
    turns = [stored(dealt_in(turn).withColumn("leader", leader).where("id <> leader").select("leader", "id").distinct()
                    .join(firsts.select(F.col("first").alias("id")), "id", "left_semi"), "similar-texts-dealt") for turn in range(DEALS)]
    followers = stored(union_all(turns).distinct(), "similar-texts-groups")
    discard(*turns)
    dealt = followers.select("leader", "id").union(followers.select("leader", F.col("leader").alias("id")).distinct())

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaders, ids = [], []
            for leader, blocks, left, others in zip(batch["leader"], batch["blocks"], batch["members"], batch["others"]):
                right = left if others is None else others
                near = possible_links(left, right, percent)
                one, other = (np.array([m["id"] for m in block], dtype=np.int64) for block in (left, right))
                # Whoever can be linked stays together, under one name in all groups where they meet.
                names = smallest_reachable(one, near) if blocks == 1 else np.full(len(one), leader)
                ids += [one[near.any(axis=1)], other[near.any(axis=0)] if blocks > 1 else one[:0]]
                leaders += [names[near.any(axis=1)], np.full(len(ids[-1]), leader)]
            yield pd.DataFrame({"leader": np.concatenate([np.empty(0, dtype=np.int64), *leaders]),
                                "id": np.concatenate([np.empty(0, dtype=np.int64), *ids])})

    counts = dealt.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_SKETCHES).alias("blocks"))
    sketches = stored(dealt.join(counts, "leader").join(profiles.where("n_shingles > 0").select("id", "n_shingles", "sketch"), "id")
                      .groupBy("leader", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
                      .agg(F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("members")), "similar-texts-sketches")
    members = stored(_paired(sketches).mapInPandas(sift, "leader long, id long").distinct(), "similar-texts-possible")
    discard(followers, sketches)

    blocks = (members.join(profiles.select("id", "n_shingles"), "id").groupBy("leader")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")))
    grouped = stored(members.join(blocks, "leader"), "similar-texts-members")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for members, others in zip(batch["members"], batch["others"]):
                left = Block(members, size)
                right = left if others is None else Block(others, size)
                links += spanning_links(left, right, percent)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = []
    for turn in range(TURNS):
        some = grouped.where(F.pmod(F.xxhash64("leader"), F.lit(TURNS)) == turn)
        # Texts are moved, not their shingles, which take several times the room.
        found = texts.join(F.broadcast(some), "id") if some.count() <= SENT_ROWS else some.join(texts.where(may_be_in(some)), "id")
        placed = stored(found
                        .groupBy("leader", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
                        .agg(F.collect_list(F.struct("id", "text")).alias("members")), "similar-texts-blocks")
        links.append(stored(_paired(placed).mapInPandas(compare, "a long, b long"), "similar-texts-links"))
        discard(placed)
    found = components(union_all(links))
    discard(members, grouped, *links)
    return (profiles.join(firsts, same, "left").join(found.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id")))
