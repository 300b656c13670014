"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. Raking scales the cells' token
weights until the totals of each margin meet its targets; documents are then drawn in
proportion to their cell's weight, so the expected tokens of the sample have the wanted shares
of sources, languages and topics at once. With a token budget, documents of rare cells are
repeated where the others would have to be thinned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words and signs that give a text its topic; the first that fits counts.
TOPICS = (("contact", r"@[A-Za-z0-9-]+\.|\+[0-9]"), ("legal", r"(?i)licen[cs]e|copyright|rights reserved"),
          ("figures", r"[0-9]"))
MOST_CELLS = 1_000_000
#: Cells that may be sent to every task, some tens of MB, so that documents stay where they are.
SENT_CELLS = 1 << 18


def topic(text: Column) -> Column:
    """Topic of a text by its marks, ``general`` without any."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS):
        found = F.when(F.regexp_like(text, F.lit(pattern)), name).otherwise(found)
    return found


def words(text: Column) -> Column:
    """Number of words of a text, as a measure of its tokens; null and empty texts have one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def tempered(totals: Mapping[str | None, float], power: float) -> dict[str | None, float]:
    """Shares in proportion to a power of the totals: below 1, small categories gain."""
    raised = {k: float(v) ** power for k, v in totals.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str | None, float]], tolerance: float = 1e-9,
         most_steps: int = 100_000) -> np.ndarray:
    """Factor of each cell's ``tokens`` that brings every margin to its target shares.

    All margins are corrected together, by the geometric mean of their corrections. So targets
    that exclude each other still have one answer, the closest to all of them. A category
    without a target gets nothing.
    """
    share = (cells["tokens"] / cells["tokens"].sum()).to_numpy()
    margins = []
    for name, wanted in targets.items():
        codes, kinds = pd.factorize(cells[name], use_na_sentinel=False)
        goal = np.array([wanted.get(None if pd.isna(k) else k, 0.0) for k in kinds])
        margins.append((codes, goal / (goal.sum() or 1)))
    factor = np.ones(len(cells))
    for _ in range(most_steps):
        steps = [np.divide(goal, total := np.bincount(codes, share * factor, len(goal)),
                           out=np.zeros(len(goal)), where=total > 0)[codes] for codes, goal in margins]
        change = np.prod(steps, axis=0) ** (1 / len(steps))
        factor *= change
        if np.abs(change[factor > 0] - 1).max(initial=0) < tolerance:
            return factor
    raise ValueError(f"weights still move after {most_steps} steps")


def mix(docs: DataFrame, margins: Mapping[str, Column], tokens: Column, power: float = 0.9,
        targets: Mapping[str, Mapping[str | None, float]] | None = None, key: str = "doc_id",
        budget: float | None = None) -> DataFrame:
    """Sample of ``docs`` whose tokens have the target share of every category of every margin.

    ``margins`` names an expression for each margin. Its target shares are in ``targets``, or
    else its present shares raised to ``power``. Returns the sampled rows with the columns of
    ``docs`` and ``probability``. ``budget`` is the expected size of the sample, as a multiple of
    the tokens in ``docs``; ``probability`` is then the expected number of copies of a row, and
    above 1 rows are repeated. Without a budget no row is repeated: the heaviest cell is kept
    whole and sets the rate of all others. The draw depends on ``key`` only, so that repeated
    rows stay or go together. Null is a category of its own; an empty
    table stays empty. More than a million combinations of categories raise an error.
    """
    names = [f"_{name}" for name in margins]
    rows = docs.withColumns(dict(zip(names, (F.col(c) if isinstance(c, str) else c for c in margins.values()))))
    cells = (rows.groupBy(*names).agg(F.sum(tokens).cast("double").alias("tokens")).limit(MOST_CELLS + 1).toPandas())
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of {', '.join(margins)}")
    if cells.empty:
        return docs.withColumn("probability", F.lit(1.0))
    wanted = {}
    for name, column in zip(margins, names):
        cells[column] = cells[column].astype(object).where(cells[column].notna(), None)
        totals = cells.groupby(column, dropna=False)["tokens"].sum()
        wanted[column] = (targets or {}).get(name) or tempered(
            {None if pd.isna(k) else k: v for k, v in totals.items()}, power)
    factor = rake(cells, wanted)
    weight = cells["tokens"].to_numpy()
    cells["probability"] = factor / factor.max() if budget is None else budget * factor * weight.sum() / (weight * factor).sum()
    shares = docs.sparkSession.createDataFrame(
        list(cells[[*names, "probability"]].itertuples(index=False, name=None)),
        rows.select(*names).withColumn("probability", F.lit(0.0)).schema)
    draw = F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 40)) / (1 << 40)
    same = [rows[n].eqNullSafe(shares[n]) for n in names]
    sent = F.broadcast(shares) if len(cells) <= SENT_CELLS else shares
    whole = F.floor("probability")
    copies = (whole + F.when(draw < F.col("probability") - whole, 1).otherwise(0)).cast("int")
    return (rows.join(sent, same).where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .select(*(rows[c] for c in docs.columns if c != "probability"), "probability"))
