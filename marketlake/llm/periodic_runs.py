"""Stretches of a text that repeat with a period, such as a line pasted many times.

A run is a stretch of words in which words one period apart are equal, at least two periods
long. Its matches lie on one diagonal of the table that compares the text with itself, so the
search keeps only the diagonals that are matching at the current word. Every word looks up its
earlier occurrences; each of them begins or lengthens a diagonal, and a diagonal that stops
matching yields its run at once.

Two things keep the table sparse in texts of any length. A run of period p has at least p
matches in a row, so lags from p to 2p only look up occurrences of p words in a row. And a lag
that is a multiple of a run's period says nothing new inside that run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import mixed, windows, word_hashes


class _Diagonals:
    """Runs found so far, by start and length, with the smallest period of each."""

    def __init__(self, least: int):
        self.least = least
        self.periods: dict[tuple[int, int], int] = {}
        self._from: dict[int, list[tuple[int, int]]] = {}

    def end(self, lag: int, first: int, stop: int) -> None:
        """The diagonal of ``lag`` matched the words from ``first`` up to ``stop``."""
        start, length = first - lag, stop - first + lag
        if length >= max(self.least, 2 * lag):
            self.periods[start, length] = min(lag, self.periods.get((start, length), lag))
            self._from.setdefault(start, []).append((lag, stop))

    def known(self, start: int, lag: int, stop: int) -> bool:
        """Whether words from ``start`` to ``stop`` lie in a run that has ``lag`` as a multiple of its period."""
        return any(lag % period == 0 and end >= stop for period, end in self._from.get(start, ()))


def _scan(found: _Diagonals, words: list[int], grams: list[int], places: list[int], span: int, low: int) -> None:
    """Follow the diagonals with lags from ``low`` to twice ``span`` over ``places``, in order."""
    active: dict[int, int] = {}
    seen: dict[int, dict[int | None, list[int]]] = {}
    last = -1
    for i in places:
        gram = grams[i]
        for lag in [d for d in active if i > last + 1 or grams[i - d] != gram]:
            found.end(lag, active.pop(lag), last + span)
        before = words[i - 1] if i else None
        earlier = seen.setdefault(gram, {})
        for word, starts in reversed(earlier.items()):
            if i - starts[-1] >= 2 * span:
                break
            if word == before:
                continue
            for start in reversed(starts):
                lag = i - start
                if lag >= 2 * span:
                    break
                inside = any(lag % d == 0 and first - d == start for d, first in active.items())
                if lag >= low and not inside and not found.known(start, lag, i + span):
                    active[lag] = i
        same = earlier.pop(before, [])
        same.append(i)
        earlier[before] = same
        last = i
    for lag, first in active.items():
        found.end(lag, first, last + span)


def periodic_runs(words: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``least`` words, in order."""
    found = _Diagonals(least)
    span, low = max((least + 1) // 2, 1), 1
    values = words.tolist()
    grams = windows(words, span)
    while 2 * low <= len(words):
        order = np.argsort(grams, kind="stable")
        equal = grams[order[1:]] == grams[order[:-1]]
        if not equal.any():
            break
        near = equal & (np.diff(order) < 2 * span)
        places = np.union1d(order[1:][near], order[:-1][near])
        _scan(found, values, grams.tolist(), places.tolist(), span, low)
        grams = mixed(grams[:-span] * np.uint64(3) + grams[span:])
        span = low = 2 * span
    return sorted((start, length, period) for (start, length), period in found.periods.items())


def first_periods(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay if every run keeps its first period only."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change)[:n_words] == 0


def collapse_runs(docs: DataFrame, least: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` text of every document.

    Words are runs without ASCII white space, taken as they are. ``runs`` holds start, length
    and period of every maximal periodic stretch of at least ``least`` words, by start and then
    length. ``collapsed`` joins by one blank the words that are not beyond the first period of
    any run. A null or blank text has no runs and an empty ``collapsed``.
    """
    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts = [], []
            for one in batch["text"]:
                words = (one or "").encode("utf-8", "surrogatepass").split()
                runs = periodic_runs(word_hashes(one), least)
                if runs:
                    words = [w for w, stays in zip(words, first_periods(len(words), runs).tolist()) if stays]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"id": batch["id"].array, "runs": found, "collapsed": texts})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(collapse, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", key))
