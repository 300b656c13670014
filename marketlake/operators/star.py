"""Facts and dimensions of sales, with integer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key of the member that stands for a missing or unmatched id.
UNKNOWN = 0
_PLACE_BITS = 33


def dimension(rows: DataFrame, column: str, key: str) -> DataFrame:
    """One member per value of ``column`` with a ``key`` from 1 on without gaps, and the unknown one.

    Values are dealt out by range and numbered in place; each task adds the number of values in
    the ranges before its own. Only one count per task passes through the driver.
    """
    placed = (rows.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(column).sortWithinPartitions(column)
              .select(column, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("place"))
              .checkpoint())
    before, starts = 0, []
    for part, count in sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect()):
        starts.append((part, before))
        before += count
    offsets = rows.sparkSession.createDataFrame(starts, "part int, before long")
    members = placed.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("place") + 1).alias(key), column)
    return members.union(members.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long"), F.lit(None).cast(rows.schema[column].dataType)))


def sales_facts(items: DataFrame, orders: DataFrame, customers: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per item line with the keys of its product, seller, person and purchase day.

    ``dimensions`` maps each id column to its dimension. Ids compare exactly; one that is null
    or has no member gets the unknown key.
    """
    buyers = (orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left").drop("customer_id"))
    rows = items.join(buyers, "order_id", "left")
    keys: list[Column] = []
    for column, members in dimensions.items():
        key = next(c for c in members.columns if c != column)
        rows = rows.join(members.where(F.col(column).isNotNull()), column, "left")
        keys.append(F.coalesce(key, F.lit(UNKNOWN)).alias(key))
    gmv = F.col("order_item_qty") * F.col("price").cast("double") + F.col("freight_value").cast("double")
    return rows.select("order_id", *keys, F.col("order_item_qty").alias("item_quantity"), gmv.alias("gmv"))
