"""Visits and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def client_visits(pushes: DataFrame, gap: str = "INTERVAL 30 MINUTES") -> DataFrame:
    """Each browser's visits: pushes of which each follows the one before within ``gap``.

    Pushes are first cut into visits within each hour, so that a browser behind
    a third of the log is spread over as many tasks as it has hours.  A
    browser has at most a few of these pieces per hour, and only the pieces are put
    together in order of time.  A page load counts once in each visit it belongs to.
    """
    gap = F.expr(gap)
    rows = pushes.select("client_id", F.date_trunc("hour", "ts").alias("_hour"), "ts", "seq", "session_id", (F.col("event") == "purchase").cast("int").alias("_purchase"))
    rows = rows.repartition("client_id", "_hour").dropDuplicates(["client_id", "_hour", "seq"])
    in_hour = Window.partitionBy("client_id", "_hour").orderBy("ts", "seq")
    starts = F.col("ts") - F.lag("ts").over(in_hour) > gap
    rows = rows.withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("int")).withColumn("_piece", F.sum("_starts").over(in_hour))
    piece = ["client_id", "_hour", "_piece"]
    pages = rows.groupBy(*piece, "session_id").agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("pushes"), F.sum("_purchase").alias("purchases"))

    in_order = Window.partitionBy("client_id").orderBy("_hour", "_piece")
    pieces = rows.groupBy(*piece).agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    fresh = F.coalesce(F.col("_from") - F.lag("_to").over(in_order) > gap, F.lit(True))
    visits = pieces.withColumn("_fresh", fresh.cast("int")).select(*piece, F.sum("_fresh").over(in_order).alias("visit"))
    return (
        pages.join(visits, piece)
        .groupBy("client_id", "visit", "session_id")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("pushes").alias("pushes"), F.sum("purchases").alias("purchases"))
        .groupBy("client_id", "visit")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("pushes").alias("pushes"), F.count("*").alias("page_loads"), F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"))
    )


def weekly_retention(enriched: DataFrame) -> DataFrame:
    """For users first seen in the same week, how many are active in each later week.

    All that is kept of a user is the set of their active weeks, which map tasks
    merge before the only shuffle of events.  Everybody is active in their first
    week, so its count is the size of the cohort.
    """
    week = F.date_trunc("week", "created_at").cast("date")  # weeks begin on Monday
    users = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("_week"))
    later = (F.datediff("_week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
