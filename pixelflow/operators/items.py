"""Typed views of the ecommerce part of event payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.functions import payload as P


def event_items(events: DataFrame, id_col: str = "raw_event_id") -> DataFrame:
    """One row per element of ``ecommerce.items`` when that is a JSON array.

    The lateral explode stays inside the scan's stage: no shuffle.  Elements
    that are not objects give NULL fields; events without an items array give
    no rows.
    """
    v = P.parse(F.col("payload"))
    exploded = events.select(
        F.col(id_col).alias("raw_event_id"), "event_type", "user_id",
        F.posexplode(P.items(v)).alias("position", "item"),
    )
    item = F.col("item")
    return exploded.select(
        "raw_event_id",
        F.col("position").cast("int").alias("position"),
        "event_type",
        "user_id",
        P.text(item, "$.sku").alias("sku"),
        P.text(item, "$.name").alias("name"),
        P.text(item, "$.category").alias("category"),
        P.amount(item, "$.price").alias("price"),
    )


def ecommerce_fields(events: DataFrame) -> DataFrame:
    """Typed ecommerce and payload-user fields of each event; NULL where absent."""
    v = F.col("_v")
    return events.select("raw_event_id", "event_type", P.parse(F.col("payload")).alias("_v")).select(
        "raw_event_id",
        "event_type",
        P.text(v, "$.user.id").alias("payload_user_id"),
        P.text(v, "$.user.email").alias("payload_user_email"),
        P.transaction_id(v).alias("transaction_id"),
        P.revenue(v).alias("revenue"),
        P.text(v, "$.ecommerce.currency").alias("currency"),
        P.integral(v, "$.ecommerce.checkout_step").alias("checkout_step"),
        F.size(P.items(v)).cast("int").alias("_n"),
        P.items(v).isNull().alias("_no_items"),
    ).select(
        "raw_event_id", "event_type", "payload_user_id", "payload_user_email", "transaction_id",
        "revenue", "currency", "checkout_step",
        F.when(~F.col("_no_items"), F.col("_n")).alias("item_count"),
    )
