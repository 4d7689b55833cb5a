"""left_lookup: exact left-join results, and rows without a key spread over partitions."""

from pyspark.sql import functions as F

from pixelflow.operators.joins import left_lookup


def test_left_lookup_matches_plain_left_join_and_spreads_null_keys(spark):
    rows = [(i, None if i % 3 else f"u{i % 4}") for i in range(300)] + [(1000, "missing"), (1001, "")]
    events = spark.createDataFrame(rows, "id bigint, user_id string")
    # A lookup with a NULL key, an empty key and a key no event has.
    lookup = spark.createDataFrame(
        [("u0", "gold"), ("u1", "silver"), (None, "ghost"), ("", "blank"), ("zz", "unused")],
        "user_id string, tier string",
    )
    got = left_lookup(events, F.col("user_id"), lookup, "user_id", F.col("id"))
    assert got.columns == ["id", "user_id", "tier"]
    plain = events.join(lookup, "user_id", "left").select("id", "user_id", "tier")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = (
            left_lookup(events, F.col("user_id"), lookup, "user_id", F.col("id"))
            .where(F.col("user_id").isNull())
            .select(F.spark_partition_id().alias("p"))
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert parts > 1
