"""A small filter of ids: tells which rows of a large table can match, before it is shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. It always takes 16 MB, so it can be sent to every task.
BITS = 1 << 27


def may_be_in(ids: DataFrame, column: str = "id") -> Column:
    """Whether ``column`` of another table can be one of ``ids``, whole numbers.

    Never wrong for an id that is there. Others pass by chance, the more the fuller the
    filter is, so an exact join has to follow. Null is never in it.
    """
    bit = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))
    words = (ids.where(F.col(column).isNotNull()).select(bit.alias("bit"))
             .groupBy((F.col("bit") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))
             .toPandas())
    filled = np.zeros(BITS // 64, dtype=np.int64)
    filled[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = ids.sparkSession.sparkContext.broadcast(filled)

    @F.pandas_udf("boolean")
    def contained(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy(dtype=np.int64)
        return pd.Series((shared.value[at // 64] >> (at % 64)) & 1 == 1)

    return F.col(column).isNotNull() & contained(bit)
