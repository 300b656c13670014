"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section by itself miscounts tokens at its edges and costs one call a section.
Here a document is encoded once; its tokens' character spans are joined with the sections'
spans, and a token that crosses a boundary goes to the section that holds most of its
characters, the earlier one on a tie. Sections tile the document, so their counts add up to
the document's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tokens import load_tokenizer


def token_ends(data: bytes, widths: np.ndarray) -> np.ndarray:
    """Character position after each token; a character belongs to the token with its first byte."""
    first = (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(first)])[np.cumsum(widths)]


def allocate(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of each section, where section i spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``ends`` are the tokens' end positions; a token starts where the one before it ends.
    """
    starts = np.append(0, ends)[:-1]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, np.maximum(ends - 1, starts), side="right") - 1
    for i in np.flatnonzero(last > owner):
        edges = np.clip(bounds[owner[i]:last[i] + 2], starts[i], ends[i])
        owner[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(np.minimum(owner, len(bounds) - 2), minlength=len(bounds) - 1)


def section_tokens(docs: DataFrame, tokenizer: str, fields: Sequence[str] = ("text",),
                   id_col: str = "doc_id") -> DataFrame:
    """Characters and tokens of every line of every field.

    The fields, in the given order and with a line feed between them, form one document; a
    section is one line of a field with the line feed that ends it. Returns ``id_col``,
    ``field``, ``section`` (from 0 within the field), ``n_chars`` and ``n_tokens``. Null
    fields have no sections, an empty one has a single section. Repeated rows are counted
    each by itself; other columns are ignored.
    """
    fields = list(fields)
    columns = [F.col(id_col).alias("key"), *(F.col(f).cast("string").alias(f"f{i}") for i, f in enumerate(fields))]
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_tokenizer(tokenizer)
        for batch in batches:
            out = []
            for row, texts in enumerate(batch.drop(columns="key").itertuples(index=False, name=None)):
                present = [(i, t) for i, t in enumerate(texts) if t is not None]
                if not present:
                    continue
                text = "\n".join(t for _, t in present)
                sizes = np.array([len(line) + 1 for line in text.split("\n")])
                sizes[-1] -= 1
                lines = [t.count("\n") + 1 for _, t in present]
                ends = token_ends(text.encode(), bpe.widths[bpe.encode(text)])
                out.append((np.full(len(sizes), row), np.repeat([i for i, _ in present], lines),
                            np.concatenate([np.arange(n) for n in lines]), sizes,
                            allocate(ends, np.concatenate([[0], np.cumsum(sizes)]))))
            if out:
                row, field, section, n_chars, n_tokens = map(np.concatenate, zip(*out))
                yield pd.DataFrame({"key": batch["key"].take(row).array, "field": np.array(fields, dtype=object)[field],
                                    "section": section, "n_chars": n_chars, "n_tokens": n_tokens})

    return docs.select(*columns).mapInPandas(
        count, f"key {id_type}, field string, section int, n_chars long, n_tokens long").withColumnRenamed("key", id_col)
