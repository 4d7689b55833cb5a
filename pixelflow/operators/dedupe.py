"""Last-record-wins lookups for dimension exports.

An export may list a key more than once; the record further down the file
(larger position) replaces the earlier one.  ``max_by`` over a group keeps the
winner with a partial aggregation on each map task, so a key repeated millions
of times still ships one row per task, and no window has to hold a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, key: str, order: str, keep_null_key: bool = False) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``; NULL keys dropped unless kept."""
    values = [c for c in df.columns if c != key]
    src = df if keep_null_key else df.where(F.col(key).isNotNull())
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order))
    return src.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in values])


def latest_by(df: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key`` with ``values`` of the row greatest by ``order`` (a tuple)."""
    rank = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), rank)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner.alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in values])
    )
