"""Revenue in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.functions import payload as P
from pixelflow.operators.analytics import PURCHASE

BASE = "EUR"


def currency_normalised_revenue(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchase revenue in euro per day and loyalty tier, by the latest rate published on or before the day.

    Of several rates for one day the last published counts.  Purchases are
    added up by day, tier and currency before they meet the rates, so the
    as-of join runs over a few rows per day, and no currency is a hot key.
    ``unconverted`` counts purchases in a currency without any rate so far.
    """
    v = P.parse(F.col("payload"))
    purchases = enriched.where(F.col("event_type") == PURCHASE).select(
        F.to_date("created_at").alias("day"), "loyalty_status", P.text(v, "$.ecommerce.currency").alias("currency"), P.revenue(v).alias("revenue")
    )
    sums = purchases.where(F.col("revenue").isNotNull()).groupBy("currency", "day", "loyalty_status").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("rows"))
    daily = rates.groupBy("currency", F.to_date("rate_date").alias("day")).agg(F.max_by("rate", "rate_seq").alias("rate"))
    as_of = Window.partitionBy("currency").orderBy("day")  # a day's rate is among its own purchases' peers
    rated = sums.unionByName(daily, allowMissingColumns=True).withColumn("rate", F.last("rate", ignorenulls=True).over(as_of)).where(F.col("rows").isNotNull())
    rate = F.when(F.col("currency") == BASE, F.lit(1.0)).otherwise(F.col("rate"))
    known = rate.isNotNull()
    return rated.groupBy("day", "loyalty_status").agg(
        F.sum(F.col("revenue").cast("double") * rate).alias("revenue_eur"),
        F.sum(F.when(known, F.col("rows")).otherwise(0)).alias("converted"),
        F.sum(F.when(known, 0).otherwise(F.col("rows"))).alias("unconverted"),
    )
