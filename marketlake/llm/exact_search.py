"""Exact top-k search by integer inner product with a table of pivot distances.

Every vector stores its distances to a few pivots. By the triangle inequality each pivot
bounds the distance between a query and a candidate from below, and so their inner product
from above; the tightest bound of all pivots counts. A query meets the candidates of a block
in the order of their bounds and stops at the first that cannot enter its list any more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.vectors import BLOCK_ROWS, first_copies, kth_best, matrix, search_blocks, usable

PIVOTS = 16
#: Candidates that a query evaluates before it compares bounds again.
STEP = 512


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :] - pivots) ** 2).sum(axis=2))


def _upper_bounds(left: np.ndarray, right: np.ndarray, to_left: np.ndarray, to_right: np.ndarray) -> np.ndarray:
    """No inner product of a left and a right vector exceeds its bound."""
    gap = np.zeros((len(left), len(right)))
    for a, b in zip(to_left.T, to_right.T):
        np.maximum(gap, np.abs(a[:, None] - b), out=gap)
    squares = (left.astype(float) ** 2).sum(axis=1)[:, None] + (right.astype(float) ** 2).sum(axis=1)
    return (squares * (1 + 1e-9) - gap ** 2 * (1 - 1e-9)) / 2 + 1


def search_block(ids: np.ndarray, left: np.ndarray, to_left: np.ndarray, others: np.ndarray, right: np.ndarray,
                 to_right: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Candidates of one block that belong to its best k of each query, ties at the end included."""
    bounds = _upper_bounds(left, right, to_left, to_right)
    repeated = len(np.unique(others)) < len(others)

    def least_of_best(scores: np.ndarray, found: np.ndarray) -> int:
        """Score that k different ids reach, or the lowest number if there are fewer."""
        if len(scores) < k or repeated and len(np.unique(found)) < k:
            return np.iinfo(np.int64).min
        return kth_best(scores[None, :], found, k)[0] if repeated else np.partition(scores, -k)[-k]

    out = []
    for i, query in enumerate(ids):
        order = np.argsort(-bounds[i], kind="stable")
        order = order[others[order] != query]
        scores = np.empty(0, dtype=np.int64)
        while len(scores) < len(order):
            if least_of_best(scores, others[order[:len(scores)]]) > bounds[i, order[len(scores)]]:
                break
            scores = np.concatenate([scores, right[order[len(scores):len(scores) + STEP]] @ left[i]])
        keep = np.flatnonzero(scores >= least_of_best(scores, others[order[:len(scores)]]))
        out.append((np.full(len(keep), query), others[order[keep]], scores[keep]))
    return tuple(map(np.concatenate, zip(*out)))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """The k highest integer inner products of every row that ``is_query`` selects.

    Components become ``floor(scale * x)``. All other rows are candidates. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. Rows
    without an id, and vectors that are null, empty or hold null or non-finite components,
    take no part; vectors are compared with those of the same length. Scores must fit 64 bits.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = (usable(vectors.where(F.col(key).isNotNull()), vector)
            .select(F.col(key).alias("vec_id"), whole.alias("vector"), is_query.alias("asks")))
    chosen = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vector").limit(PIVOTS).collect()
    pivots: dict[int, np.ndarray] = {}
    for size in {len(r["vector"]) for r in chosen}:
        pivots[size] = np.array([r["vector"] for r in chosen if len(r["vector"]) == size], dtype=float)

    @F.pandas_udf("array<double>")
    def distances(batch: pd.Series) -> pd.Series:
        out = pd.Series([[0.0]] * len(batch), index=batch.index, dtype=object)
        for size, group in batch.groupby(batch.map(len)):
            if size in pivots:
                found = _distances(np.array(group.tolist(), dtype=float), pivots[size])
                out[group.index] = pd.Series(list(found), index=group.index)
        return out

    def blocks(part: DataFrame, count: int, name: str) -> DataFrame:
        measured = part.withColumns({"distances": distances("vector"), "size": F.size("vector")})
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block")
        return measured.groupBy("size", block).agg(F.collect_list(F.struct("vec_id", "vector", "distances")).alias(name))

    # One count sizes the blocks; each block of queries then goes to every block of candidates.
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    many = -(-total // BLOCK_ROWS) or 1
    queries = (blocks(rows.where("asks"), -(-asking // BLOCK_ROWS) or 1, "queries")
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(many - 1).cast("long")))))
    pairs = queries.join(blocks(first_copies(rows, k, "vec_id", "vector"), many, "candidates"), ["size", "block"])

    def compare(queries: pa.Array, given: pa.Array) -> tuple[np.ndarray, ...]:
        def parts(block: pa.Array) -> tuple[np.ndarray, ...]:
            return (block.field("vec_id").to_numpy(zero_copy_only=False), matrix(block.field("vector"), "i8"),
                    matrix(block.field("distances")))
        return search_block(*parts(queries), *parts(given), k)

    return search_blocks(pairs, compare, k, "long")
