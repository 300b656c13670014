"""The distributed dense rank equals a window dense_rank, even when one group is spread
over many tasks."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators.ranking import dense_rank_within


def test_dense_rank_matches_the_window_function(spark):
    rnd = random.Random(3)
    rows = [("big", f"s{i}", float(rnd.randint(0, 40))) for i in range(300)]
    rows += [("big", "n1", None), ("big", "n2", None), ("small", "a", 5.0), ("small", "b", 5.0),
             (None, "x", 1.0), (None, "y", 2.0)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    for descending in (True, False):
        got = dense_rank_within(df, ["g"], "v", descending, partitions=7)
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
        want = df.withColumn("rank", F.dense_rank().over(Window.partitionBy("g").orderBy(order)).cast("int"))
        assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
