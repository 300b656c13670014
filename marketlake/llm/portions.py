"""Batches of texts in portions of bounded size, so that what is derived from them fits memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

#: Characters of a portion. One longer text is a portion of its own.
CHARACTERS = 1 << 21


def portions(batches: Iterable[pd.DataFrame], text: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of all batches in order, in tables with about ``CHARACTERS`` characters of ``text``."""
    for batch in batches:
        part = batch[text].str.len().fillna(0).cumsum() // CHARACTERS
        for _, rows in batch.groupby(part.to_numpy(), sort=False):
            yield rows.reset_index(drop=True)
