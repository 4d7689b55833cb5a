"""A bit filter of fixed size that thins rows before a shuffle.

The filter holds one bit per hashed key.  It may let other keys pass, never
the reverse, so an exact join always follows it and results do not depend on
its size.  With more keys than bits it merely stops saving work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_ROW_BITS = 1 << 15  # of each binary value that bitmap_construct_agg fills


def bit_filter(keys: DataFrame, column: str) -> Broadcast:
    """Broadcast of the 16 MB filter over the bigint ``column`` of ``keys``."""
    place = F.col(column).bitwiseAND(F.lit(BITS - 1))
    rows = (
        keys.select(place.alias("place"))
        .groupBy(F.shiftright("place", 15).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(_ROW_BITS - 1))).alias("bits"))
    )
    table = np.zeros((BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row, bits in rows.toLocalIterator():
        table[row] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.reshape(-1))


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which int64 or uint64 ``keys`` the filter lets pass."""
    place = keys.astype(np.int64) & np.int64(BITS - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def passes(held: Broadcast, column: str) -> Column:
    """Whether the filter ``held`` lets the bigint ``column`` pass."""

    @F.pandas_udf("boolean")
    def check(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(held.value, keys.to_numpy()))

    return check(column)
