"""Weighted rendezvous sharding.

Every shard draws a score for a record's key and the highest score wins, so
the key and the shard weights alone decide.  Adding a shard moves only the
records that the new shard wins; no other record changes place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(1 << 52)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0 to len(weights) - 1) of a record.  A NULL key is a key like any other.

    A shard's chance is its weight's share of the total; a weight of 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")

    def score(shard: int, weight: float) -> Column:
        draw = F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0null")), F.lit(shard))
        unit = (F.shiftrightunsigned(draw, 12).cast("double") + 0.5) / F.lit(_UNIT)  # above 0 and below 1, both exactly
        return F.struct((F.lit(-float(weight)) / F.log(unit)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return -best["shard"]


def assign_shards(
    records: DataFrame, key: str, weights: Sequence[float], order: Sequence[str] = (), buckets: int = 1024
) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's gapless position in its shard.

    Slots follow hash buckets of all columns named in ``key`` and ``order``;
    a bucket is numbered by one task, and the buckets before it are counted
    beforehand (at most shards x buckets counts).  Raise ``buckets`` with the
    input.  Rows equal in all those columns take adjoining slots in any order.
    Columns of ``records`` named shard or slot are replaced.
    """
    columns = [key, *order]
    placed = records.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights),
            "_bucket": F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int"),
        }
    )
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "_bucket").orderBy(*columns)
    return (
        placed.withColumn("_at", F.row_number().over(inside))
        .join(offsets, ["shard", "_bucket"])
        .withColumn("slot", F.col("_before") + F.col("_at") - 1)
        .drop("_bucket", "_at", "_before")
    )


def write_shards(records: DataFrame, path: str, shard: str = "shard") -> None:
    """Write sharded records as Parquet, one folder for each shard."""
    records.write.partitionBy(shard).parquet(path)
