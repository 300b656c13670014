"""URL filter: domain rules, and a ratio of character language models for all other URLs.

URLs that a rule accepts or rejects train two variable-order Markov models of characters.
Each predicts a character from up to ``ORDER`` characters before it; orders are blended by
Witten-Bell weights, so a context counts as much as it has been seen. A URL without a rule is
judged by the difference of its two log-likelihoods per character against a threshold that
separates the ruled URLs best.

Every context has its own counts. The models hold the contexts that occur, so they grow with the
variety of the URLs. Counting and scoring run in Spark tasks over all URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
ORDER = 4
SYMBOLS = 64
#: Cells of the histogram of scores from which the threshold is taken.
SCORE_CELLS = 2_000
SCORE_SPAN = 20.0
#: Symbol of each byte: ASCII letters regardless of case, one for digits, one for each sign.
_SYMBOLS = np.array([48 if 48 <= b <= 57 else b % 32 + 32 * (b < 64) if b < 128 else 63 for b in range(256)])


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with ASCII letters in lower case, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule's name and verdict that fits host and path, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _cells(urls: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Model cells of all characters, one row an order, with the URLs' starts and lengths.

    Letters keep their identity regardless of case, all digits are one symbol, and so are
    all characters beyond ASCII. Each URL ends with a closing symbol.
    """
    data = [u.encode("ascii", "replace") + b"\n" for u in urls]
    sizes = np.array([len(d) for d in data])
    codes = _SYMBOLS[np.frombuffer((b"\r" * ORDER).join([b"", *data]), dtype=np.uint8)].astype(np.int64)
    starts = np.cumsum(sizes + ORDER) - sizes
    context, cells = np.zeros(len(codes), dtype=np.int64), []
    for order in range(ORDER + 1):
        if order:
            context[order:] += codes[:-order] * SYMBOLS ** (order - 1)
        cells.append((order * SYMBOLS ** ORDER + context) * SYMBOLS + codes)
    return np.stack(cells), starts, sizes


class Counts:
    """How often each character followed each context."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        order = np.argsort(cells)
        self.cells, self.counts = cells[order], counts[order]
        self.contexts, first = np.unique(self.cells // SYMBOLS, return_index=True)
        self.totals, self.kinds = np.add.reduceat(self.counts, first), np.diff(first, append=len(cells))

    def log_likelihood(self, cells: np.ndarray) -> np.ndarray:
        """Log-probability of each character, lower orders filling what higher ones have not seen."""
        chance = np.full(cells.shape[1], 1 / SYMBOLS)
        for row in cells:
            wanted, back = np.unique(row, return_inverse=True)
            count = _looked_up(self.cells, self.counts, wanted)[back]
            seen, new = (_looked_up(self.contexts, values, wanted // SYMBOLS)[back] for values in (self.totals, self.kinds))
            chance = np.where(seen > 0, (count + new * chance) / np.maximum(seen + new, 1), chance)
        return np.log(chance)


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 for those that are not among the sorted ``keys``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class UrlModel:
    """Two character models and the threshold between them."""

    def __init__(self, counts: dict[str, Counts], threshold: float = 0.0):
        self.counts, self.threshold = counts, threshold

    def score(self, urls: Sequence[str]) -> np.ndarray:
        """Mean log-likelihood ratio per character; positive values favour acceptance."""
        if not len(urls):
            return np.empty(0)
        cells, starts, sizes = _cells(urls)
        ratio = self.counts[ALLOW].log_likelihood(cells) - self.counts[BLOCK].log_likelihood(cells)
        total = np.concatenate([[0], np.cumsum(ratio)])
        return (total[starts + sizes] - total[starts]) / sizes


def train(ruled: DataFrame) -> UrlModel | None:
    """Fit on rows of ``address`` and ``verdict``: four fifths train, the rest set the threshold.

    Returns None unless both verdicts occur in each part.
    """
    fold = F.pmod(F.xxhash64("address"), F.lit(5))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for verdict, urls in batch.groupby("verdict")["address"]:
                cells, starts, sizes = _cells(list(urls))
                inside = np.ones(cells.shape[1], dtype=bool)
                inside[(starts[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
                used, n = np.unique(cells[:, inside], return_counts=True)
                yield pd.DataFrame({"verdict": verdict, "cell": used, "n": n})

    counted = (ruled.where(fold != 0).select("address", "verdict").mapInPandas(count, "verdict string, cell long, n long")
               .groupBy("verdict", "cell").agg(F.sum("n").alias("n")).toPandas())
    counts = {verdict: Counts(cells["cell"].to_numpy(), cells["n"].to_numpy()) for verdict, cells in counted.groupby("verdict")}
    if len(counts) < 2:
        return None
    cell = F.floor((F.col("score") + SCORE_SPAN) * SCORE_CELLS / (2 * SCORE_SPAN))
    scores = (_scored(ruled.where(fold == 0), UrlModel(counts)).groupBy("verdict", cell.cast("int").alias("cell"))
              .agg(F.count("*").alias("n")).toPandas().pivot_table(index="cell", columns="verdict", values="n", fill_value=0))
    if len(scores.columns) < 2:
        return None
    wrong = (scores[ALLOW].cumsum() / scores[ALLOW].sum() + 1 - scores[BLOCK].cumsum() / scores[BLOCK].sum()).to_numpy()
    best = int(wrong.argmin())
    upper = scores.index[min(best + 1, len(scores) - 1)]
    return UrlModel(counts, float((scores.index[best] + 1 + upper) / 2 * 2 * SCORE_SPAN / SCORE_CELLS - SCORE_SPAN))


def _scored(urls: DataFrame, model: UrlModel) -> DataFrame:
    shared = urls.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(addresses: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(addresses)), dtype=float)

    return urls.withColumn("score", score("address"))


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Columns ``keep`` of every page with its host, path, rule, verdict and score.

    A URL that a rule fits takes the longest rule's verdict; all others are accepted if their
    score reaches the threshold. A null or unusable URL has an empty host and path and is
    judged as an empty address. Without ruled URLs of both kinds, the others are accepted and
    have no score.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("address", F.concat("host", "path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules))
    model = train(ruled.where("found is not null").select("address", "found.verdict"))
    if model is None:
        scored, verdict = ruled.withColumn("score", F.lit(None).cast("double")), F.lit(ALLOW)
    else:
        scored = _scored(ruled, model)
        verdict = F.when(F.col("score") >= model.threshold, ALLOW).otherwise(BLOCK)
    return scored.select(*keep, "host", "path", "found.rule", F.coalesce("found.verdict", verdict).alias("verdict"), "score")
