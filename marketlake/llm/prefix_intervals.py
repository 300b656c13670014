"""Common prefixes of a text's suffixes, from its Burrows-Wheeler transform.

Suffixes that begin with the same string are neighbours when sorted, an interval. Extending
the string by a symbol to its left leads from its interval to that of the longer string, by
counting in the transform alone. Going breadth first from the empty string, interval ends are
met in the order of the prefix length that they limit. The search stops at the length asked
for: neighbours without an end between them then share at least that many bytes.
"""

from __future__ import annotations

import numpy as np


def bounded_order(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all rotations of ``text``, sorted by their first ``length`` bytes at least."""
    n = len(text)
    ring = np.resize(text, n + 7)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | ring[i:i + n]
    order = np.argsort(key)
    key = key[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    known = 8
    while known < length:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        starts = order[tied]
        pair = rank[starts] * n + rank[(starts + known) % n]
        by_pair = np.argsort(pair)
        pair, starts = pair[by_pair], starts[by_pair]
        order[tied] = starts
        first[tied] = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[starts] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        known *= 2
    return order


def occurs_again(text: np.ndarray, length: int) -> np.ndarray:
    """For each start in a byte array, read as a ring: does its string of ``length`` bytes start elsewhere too?"""
    n = len(text)
    order = bounded_order(text, length)
    transform = text[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    extended = np.empty(n, dtype=np.int64)
    extended[by_symbol] = np.arange(n)
    symbols = transform[by_symbol]
    here, there = by_symbol[:-1][symbols[1:] == symbols[:-1]], by_symbol[1:][symbols[1:] == symbols[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[here], preceding[there] = there, here

    ends = np.zeros(n + 1, dtype=bool)
    ends[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(interval)) + (low - np.cumsum(sizes) + sizes)[interval]
        opens, closes = preceding[rows] < low[interval], following[rows] >= high[interval]
        # Each symbol of an interval opens and closes once; both lists are put in the same order.
        lows, highs = extended[rows[opens]], extended[rows[closes]] + 1
        lows = lows[np.argsort(interval[opens] * n + lows)]
        highs = highs[np.argsort(interval[closes] * n + highs - 1)]
        new = ~ends[highs]
        low, high = lows[new], highs[new]
        ends[high] = True
    again = np.empty(n, dtype=bool)
    again[order] = ~ends[1:] | ~ends[:-1]
    return again
