"""Ranking within groups that may be very large.

A ``Window.partitionBy(group)`` puts each group in one task. For a dense rank within a
group of unbounded size, this module instead range-partitions the group's distinct values
(in rank order) over many tasks, numbers them in order inside each task, and adds the
number of values the group has in earlier tasks, taken from a small per-task count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition id in its upper 31 bits and the row's
# position within the partition in its lower 33 bits.
_POSITION_BITS = 33


def dense_rank_within(df: DataFrame, group_cols, value: str, descending: bool = True,
                      name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the dense rank of ``value`` within each group; NULL values rank last.

    Equal values share a rank and ranks have no gaps, like ``dense_rank()`` over
    ``Window.partitionBy(group).orderBy(value)``, but no group is ever held by one task.
    """
    group_cols = list(group_cols)
    order: Column = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    spark = df.sparkSession
    # Sums of doubles can differ in the last digit between two runs of one plan; stored rows
    # are the same on both sides of the join below.
    df = df.checkpoint()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(*group_cols, value).distinct()
    ranged = (values.repartitionByRange(n, *[F.col(c) for c in group_cols], order)
              .sortWithinPartitions(*[F.col(c) for c in group_cols], order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    ranged = ranged.checkpoint()
    per_task = ranged.groupBy(*group_cols, "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in group_cols], F.col("_pid").alias("_o_pid"),
                       "_first", "_offset")
    # Groups may be NULL (a NULL month is one group), so the keys are compared null-safely.
    on = [ranged[c].eqNullSafe(o[f"_o_{c}"]) for c in group_cols] + [ranged["_pid"] == o["_o_pid"]]
    ranks = (ranged.join(o, on).select(*group_cols, F.col(value).alias("_v"),
                                        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias(name)))
    cond = [df[c].eqNullSafe(ranks[c]) for c in group_cols] + [df[value].eqNullSafe(ranks["_v"])]
    return df.join(ranks, cond, "inner").select(*[df[c] for c in df.columns], ranks[name])
