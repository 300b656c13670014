"""Approximate nearest neighbours by inner product: multiprobe hashing with p-stable projections.

Vectors of similar norm form a range, so that a few long vectors do not press all others together.
Each range is scaled into the unit ball and lifted onto the unit sphere by one more component;
there the largest inner product is the smallest distance. Queries visit every range. Each table rounds a few Gaussian
projections to a grid cell. A query visits its own cell and the cells around it in the order
of the distance between its projections and the cell, which estimates where neighbours are.
Candidates of all tables are compared exactly on the original vectors.

Every query is first compared with a small sample. The k-th best score found there is a bar that
later candidates must reach, so that cells far from a query add few rows to the merge.

Cells are cut into blocks, so a crowded cell is spread over tasks and no candidate is left out.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stored import stored
from marketlake.llm.vectors import first_copies, in_blocks, kth_best, matrix, search_blocks, usable

TABLES = 3
PROJECTIONS = 3
CELL_WIDTH = 1.0
PROBES = 42
REACH = 2
#: Largest norm of a range against its smallest.
NORM_RATIO = 1.25
#: Vectors that every query meets first; with 64 components in double precision, 2 MB.
SAMPLE_ROWS = 4096


def _projected(vectors: np.ndarray, lift: np.ndarray, table: int) -> np.ndarray:
    """Positions on the grid of one table; projections depend on table and dimension only."""
    draw = np.random.default_rng([table, vectors.shape[1]])
    directions = draw.normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    return (np.column_stack([vectors, lift]) @ directions + draw.uniform(0, CELL_WIDTH, PROJECTIONS)) / CELL_WIDTH


def _keys(vectors: pd.Series, ranges: pd.Series | None, largest: dict[tuple[int, int], float]) -> pd.Series:
    """Keys of the cells to enter (``ranges`` given) or to visit, for each vector.

    ``largest`` has the largest norm of each length of vectors and range.
    """
    sizes = vectors.map(len)
    out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
    steps = np.array(list(product(range(-REACH, REACH + 1), repeat=PROJECTIONS)))
    for size, group in vectors.groupby(sizes):
        rows = np.array(group.tolist(), dtype=float)
        norms = np.linalg.norm(rows, axis=1)
        own_ranges = [[r for n, r in largest if n == size]] * len(rows) if ranges is None else [[r] for r in ranges[group.index]]
        scale = norms if ranges is None else np.array([largest[size, r] for r, in own_ranges])
        lift = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))
        keys = [[] for _ in rows]
        for table in range(TABLES):
            at = _projected(rows / scale[:, None], lift, table)
            cells = np.floor(at).astype(int)[:, None, :]
            if ranges is None:
                inside = (at - cells[:, 0])[:, None, :]
                gap = np.where(steps > 0, steps - inside, np.where(steps < 0, inside - steps - 1, 0))
                near = np.argsort((gap ** 2).sum(axis=2), axis=1, kind="stable")[:, :PROBES]
                cells = cells + steps[near]
            for own, within, visited in zip(keys, own_ranges, cells.tolist()):
                own.extend(f"{size}:{r}:{table}:{','.join(map(str, cell))}" for cell in visited for r in within)
        out[group.index] = pd.Series(keys, index=group.index)
    return out


def _cells_to_enter(largest: dict[tuple[int, int], float]) -> Column:
    @F.pandas_udf("array<string>")
    def cells(vectors: pd.Series, ranges: pd.Series) -> pd.Series:
        return _keys(vectors, ranges, largest)
    return F.explode(cells("vector", "range"))


def _cells_to_visit(largest: dict[tuple[int, int], float]) -> Column:
    @F.pandas_udf("array<string>")
    def cells(vectors: pd.Series) -> pd.Series:
        return _keys(vectors, None, largest)
    return F.explode(cells("vector"))


def _best_of_sample(rows: DataFrame, k: int) -> Column:
    """The k best matches of ``vec_id`` and ``vector`` in a sample of ``rows``, best first."""
    sample: dict[int, dict[int, list[float]]] = {}
    for row in rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLE_ROWS).collect():
        sample.setdefault(len(row["vector"]), {}).setdefault(row["vec_id"], row["vector"])
    known = {size: (np.array(list(found)), np.array(list(found.values()), dtype=float)) for size, found in sample.items()}

    @F.pandas_udf("array<struct<vec_id: long, score: double>>")
    def matches(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        out = []
        for own, vector in zip(ids, vectors):
            others, right = known.get(len(vector), (np.empty(0, dtype=int), np.empty((0, len(vector)))))
            score = (np.asarray(vector, dtype=float) * right).sum(axis=1)
            order = np.lexsort((others, -score))
            order = order[others[order] != own][:k]
            out.append([{"vec_id": i, "score": s} for i, s in zip(others[order].tolist(), score[order].tolist())])
        return pd.Series(out, index=ids.index, dtype=object)
    return matches("vec_id", "vector")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The k nearest found of every row that ``is_query`` selects, among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id. Rows without an id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part; vectors are
    compared with those of the same length. A repeated id is one candidate for each of its
    different vectors, of which a query lists the nearest.
    """
    rows = usable(vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
                  .where("vec_id is not null"), "vector").where(F.exists("vector", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    top = rows.agg(F.max(norm)).first()[0] or 1.0
    in_range = F.floor(F.log(F.lit(top) / norm) / float(np.log(NORM_RATIO))).cast("int")
    largest = {(r["size"], r["range"]): r["norm"] for r in rows.groupBy(F.size("vector").alias("size"), in_range.alias("range"))
               .agg(F.max(norm).alias("norm")).collect()}
    candidates = (first_copies(rows.drop("asks"), k, "vec_id", "vector").withColumn("range", in_range)
                  .withColumn("cell", _cells_to_enter(largest)))
    queries = stored(rows.where("asks").drop("asks").withColumn("first", _best_of_sample(rows, k)), "vector-queries")
    bar = F.when(F.size("first") == k, F.element_at("first", -1)["score"]).otherwise(float("-inf"))
    asking = queries.select("vec_id", "vector", bar.alias("bar"), _cells_to_visit(largest).alias("cell"))
    pairs = (in_blocks(asking, ["cell"], "vec_id", ["vec_id", "vector", "bar"]).withColumnRenamed("rows", "queries")
             .join(in_blocks(candidates, ["cell"], "vec_id", ["vec_id", "vector"]).withColumnRenamed("rows", "candidates"), "cell"))

    def compare(asked: pa.Array, given: pa.Array) -> tuple[np.ndarray, ...]:
        ids, others = (a.field("vec_id").to_numpy(zero_copy_only=False) for a in (asked, given))
        left, right = matrix(asked.field("vector")), matrix(given.field("vector"))
        rough = left @ right.T
        rough[ids[:, None] == others] = -np.inf
        limit = np.maximum(kth_best(rough, others, k), asked.field("bar").to_numpy(zero_copy_only=False))
        slack = 1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
        i, j = np.nonzero((rough >= (limit - slack)[:, None]) & (rough > -np.inf))
        return ids[i], others[j], (left[i] * right[j]).sum(axis=1)

    first = queries.select(F.col("vec_id").alias("query_id"), F.inline("first"))
    return search_blocks(pairs, compare, k, "double", first)
