"""Approximate aggregates for very large event tables.

HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-Khanna
quantile summaries (``percentile_approx``) are mergeable, so each map task
ships one small sketch per group instead of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.functions import payload as P
from pixelflow.operators.items import event_items

# Relative standard deviation of the distinct-count sketches: 1%, so that
# nearly all estimates land well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Size of stored user sketches (2 ** 14 cells): a standard error below 1%, exact for small numbers.
SKETCH_LOG2 = 14
# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_users(raw: DataFrame) -> DataFrame:
    """Estimated distinct users and sessions per day ('' and 'undefined' not counted), exact events."""
    def real(c: str) -> F.Column:
        return F.when(~F.col(c).isin("", "undefined"), F.col(c))

    return raw.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct(real("user_id"), DISTINCT_RSD).alias("users"),
        F.approx_count_distinct(real("session_id"), DISTINCT_RSD).alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_revenue_quantiles(enriched: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of stated order revenue per loyalty tier."""
    rows = (
        enriched.where(F.col("event_type") == "purchase")
        .select("loyalty_status", P.revenue(P.parse(F.col("payload"))).cast("double").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("loyalty_status").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "loyalty_status", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_buyers_by_sku(enriched: DataFrame) -> DataFrame:
    """Exact item lines and estimated distinct buyers per purchased SKU."""
    lines = event_items(enriched.where(F.col("event_type") == "purchase")).where(F.col("sku").isNotNull())
    return lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("buyers"),
    )


def daily_user_sketches(raw: DataFrame) -> DataFrame:
    """(day, users): a sketch of each day's distinct users, to be stored and merged.  Anonymous events count for the day only."""
    user = F.when(~F.col("user_id").isin("", "undefined"), F.col("user_id"))
    return raw.groupBy(F.to_date("created_at").alias("day")).agg(F.hll_sketch_agg(user, SKETCH_LOG2).alias("users"))


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Distinct users of each stored day and of the 7 and 30 days that end with it, from the sketches alone.

    A day may have several sketches, one for each time that events were added to it.
    """
    days = sketches.select(F.col("day").alias("_stored")).distinct()
    spread = sketches.withColumn("_ago", F.explode(F.sequence(F.lit(0), F.lit(29)))).withColumn("day", F.date_add("day", F.col("_ago")))
    spread = spread.join(days, F.col("day") == F.col("_stored"), "left_semi")

    def users(n: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("_ago") < n, F.col("users")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"users_{n}")

    return spread.groupBy("day").agg(users(1), users(7), users(30))
