"""Words of a text as 64-bit hashes, computed for all words at once."""

from __future__ import annotations

import numpy as np

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """Hash of each word in order; ``lower`` ignores the case of ASCII letters."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])[:len(data)])
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    values = np.where(inside, _VALUES[_LOWER[data] if lower else data], np.uint64(0))[starts[0]:] * powers[place]
    return mixed(np.add.reduceat(values, starts - starts[0]))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:count + i]
    return mixed(total)


def shingles(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words in lower case; a shorter text is one run."""
    hashes = word_hashes(text, lower=True)
    return np.unique(windows(hashes, max(min(size, len(hashes)), 1)))
