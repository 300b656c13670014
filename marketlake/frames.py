"""Small DataFrame helpers shared across modules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames) -> DataFrame:
    """Stack frames with the same columns (matched by name) into one."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)
