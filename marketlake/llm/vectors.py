"""Shared steps of vector searches: usable vectors, blocks of rows, and merging of top-k lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one block: with 64 components in double precision, 2 MB.
BLOCK_ROWS = 4096
#: Result rows that a task gathers before it cuts them to the best k of each query.
HELD_ROWS = 1 << 20


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) > 0) & finite)


def first_copies(vectors: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """Of identical vectors, the ``k + 1`` with the smallest ids, each id once.

    A top-k list breaks ties by id, so no other copy can be in any query's list, whatever
    the number of copies; one more than k, because a query may be among them.
    """
    order = Window.partitionBy(vector).orderBy(key)
    copies = vectors.select(key, vector).withColumn("_copy", F.dense_rank().over(order)).where(F.col("_copy") <= k + 1)
    return copies.select(key, vector).distinct()


def kth_best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row over different ids of the columns; the lowest of fewer than k.

    An id with several vectors counts once, with its best score.
    """
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
    if len(first) < len(ids):
        scores = np.maximum.reduceat(scores[:, order], first, axis=1)
    k = min(k, scores.shape[1])
    return np.partition(scores, -k, axis=1)[:, -k]


def in_blocks(rows: DataFrame, keys: Sequence[str], spread_by: str, columns: Sequence[str]) -> DataFrame:
    """``keys`` with a list ``rows`` of structs of ``columns``, about ``BLOCK_ROWS`` of them each.

    A key with more rows gets more blocks, over which its rows are spread by a hash.
    """
    blocks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks"))
    placed = rows.join(blocks, list(keys))
    block = F.pmod(F.xxhash64(spread_by), F.col("_blocks"))
    return (placed.groupBy(*keys, block.alias("_block")).agg(F.collect_list(F.struct(*columns)).alias("rows"))
            .drop("_block"))


def matrix(lists: pa.Array, dtype: str = "f8") -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(dtype, copy=False)


def best(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller id, each found id once."""
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
    query, found, score = query[new], found[new], score[new]
    first = np.searchsorted(query, query, side="left")
    keep = np.arange(len(query)) - first < k
    return query[keep], found[keep], score[keep]


def search_blocks(pairs: DataFrame, compare: Callable[[pa.Array, pa.Array], tuple[np.ndarray, ...]], k: int,
                  score_type: str, known: DataFrame | None = None) -> DataFrame:
    """Top-k list of every query over pairs of a block of ``queries`` and one of ``candidates``.

    ``compare`` returns query ids, candidate ids and scores of one pair of blocks. Each task
    keeps the best k of every query it has met, so only short lists are shuffled. ``known``
    holds matches found before, as ``query_id``, ``vec_id`` and ``score``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                held.append(compare(one.column("queries").flatten(), one.column("candidates").flatten()))
                size += len(held[-1][0])
                if size > HELD_ROWS:
                    held = [best(*map(np.concatenate, zip(*held)), k)]
                    size = len(held[0][0])
        if held:
            names = ["query_id", "vec_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(*map(np.concatenate, zip(*held)), k)], names)

    found = pairs.select("queries", "candidates").mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
    found = (found if known is None else found.union(known)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
