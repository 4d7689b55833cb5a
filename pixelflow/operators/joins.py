"""Lookup joins that keep rows without a key from piling onto one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_lookup(rows: DataFrame, key: Column, lookup: DataFrame, lookup_key: str, spread: Column) -> DataFrame:
    """``rows`` left-joined to ``lookup`` (one row per string key) on ``key``; row count unchanged.

    A NULL key never matches, yet a shuffled join still hashes every NULL-key
    row to the same partition, so when a third of all events are anonymous
    one task would receive all of them.  Here the join is on (stand-in key,
    is-anonymous): a NULL key is replaced by ``spread`` (any per-row value,
    such as the event id) and flagged, no lookup row carries the flag, so
    anonymous rows are spread over every partition and come back unmatched.
    Whether the lookup is broadcast is left to the planner (AQE measures it).
    The lookup's key column is dropped; ``rows`` keeps its own.
    """
    left = rows.withColumn("_jk", F.coalesce(key, spread.cast("string"))).withColumn("_anon", key.isNull())
    right = lookup.withColumn("_lk", F.col(lookup_key)).withColumn("_lanon", F.lit(False))
    cond = (left["_jk"] == right["_lk"]) & (left["_anon"] == right["_lanon"])
    return left.join(right, cond, "left").drop(right[lookup_key]).drop("_jk", "_anon", "_lk", "_lanon")
