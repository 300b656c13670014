"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stored import discard, stored


def components(links: DataFrame) -> DataFrame:
    """For links ``a`` - ``b``, every linked id but the smallest of its component, and that one.

    Returns ``id`` and ``component``. Each round hangs the larger neighbours of every node on
    its smallest neighbour, and then the smaller ones, until only stars around the smallest
    ids are left; the number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        before = state
        ways = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        least = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        hung = ways.join(least, "node").where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b")).distinct()
        roots = hung.groupBy("b").agg(F.min("a").alias("root"))
        joined = hung.join(roots, "b")
        last, links = links, stored(joined.select(F.col("root").alias("a"), "b").union(joined.where("a <> root").select("root", "a")).distinct(), "links")
        discard(last)
