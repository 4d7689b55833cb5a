"""The per-user contact table: latest CRM attributes plus cleaned contact fields.

It is a type-1 dimension keyed by user id.  A run takes each seen user's
attributes from their latest enriched event, joins the cleaned contact export,
and upserts the result: new keys are inserted, existing keys have every
attribute replaced (NULLs included) and ``updated_at`` moved, other keys stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.functions.text import clean_text
from pixelflow.operators.dedupe import last_per_key, latest_by
from pixelflow.operators.enrich import dedupe_profiles, timestamp_literal

CONTACT_COLUMNS = ["user_id", "user_email", "loyalty_status", "country", "salutation", "phone", "updated_at"]
ATTRIBUTES = ["user_email", "loyalty_status", "country", "salutation", "phone"]


def latest_user_attributes(enriched: DataFrame, order: Sequence[str] = ("enriched_at", "id")) -> DataFrame:
    """Email, tier and country from each user's row that is greatest by ``order``.

    The winner's values are taken as they are, even NULL.  ``max_by`` keeps one
    candidate per user per map task, so a user with a third of all events costs
    no more than any other in the shuffle.
    """
    return latest_by(
        enriched.select("user_id", "user_email", "loyalty_status", "country", "id", "enriched_at"),
        "user_id",
        ["user_email", "loyalty_status", "country", "id"],
        order,
    ).withColumnRenamed("id", "latest_id")


def clean_contacts(contact_details: DataFrame) -> DataFrame:
    """One cleaned contact per exact id: the last record in the export wins."""
    latest = last_per_key(contact_details.select("id", "salutation", "phone", "file_pos"), "id", "file_pos")
    return latest.select(
        F.col("id").alias("user_id"),
        clean_text(F.col("salutation")).alias("salutation"),
        clean_text(F.col("phone")).alias("phone"),
    )


def join_contacts(users: DataFrame, contact_details: DataFrame) -> DataFrame:
    """Seen users with their cleaned contact fields; contacts of unseen users drop out.

    The contact export is reduced to one cleaned row per id before the join,
    so repeated export records never multiply users.
    """
    return users.join(clean_contacts(contact_details), "user_id", "left")


def contact_updates(enriched: DataFrame, contact_details: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Rows to upsert: every seen user with latest attributes and cleaned contact fields."""
    return updates_of_users(latest_user_attributes(enriched), contact_details, now)


def updates_of_users(users: DataFrame, contact_details: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Rows to upsert from one row of latest attributes per user."""
    return join_contacts(users, contact_details).select(
        "user_id", "user_email", "loyalty_status", "country", "salutation", "phone",
        timestamp_literal(now).alias("updated_at"),
    )


def upsert_user_contacts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-1 upsert by user_id: every update row, and the target rows without one.  Each side is read once."""
    rest = CONTACT_COLUMNS[1:]
    old = target.select("user_id", F.struct(*rest).alias("_old"))
    new = updates.select("user_id", F.struct(*rest).alias("_new"))
    return old.join(new, "user_id", "full_outer").select("user_id", F.coalesce("_new", "_old").alias("_row")).select("user_id", "_row.*")


def build_user_contacts(
    enriched: DataFrame, contact_details: DataFrame, target: DataFrame, now: dt.datetime | str
) -> DataFrame:
    """The contact table after this run's upsert."""
    return upsert_user_contacts(target, contact_updates(enriched, contact_details, now))


def contact_changes(
    enriched: DataFrame, contact_details: DataFrame, target: DataFrame, now: dt.datetime | str
) -> DataFrame:
    """What the upsert does to each key: inserted, updated, same or kept.

    ``changed_columns`` counts attributes that differ null-safely (NULL versus
    a value differs, two NULLs are equal).
    """
    updates = contact_updates(enriched, contact_details, now).select(
        "user_id", *[F.col(c).alias(f"new_{c}") for c in ATTRIBUTES], F.lit(True).alias("_seen")
    )
    old = target.select("user_id", *[F.col(c).alias(f"old_{c}") for c in ATTRIBUTES], F.lit(True).alias("_old"))
    both = updates.join(old, "user_id", "full_outer")
    diffs = sum(
        (F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(1)).otherwise(F.lit(0)) for c in ATTRIBUTES),
        F.lit(0),
    )
    seen, existed = F.col("_seen").isNotNull(), F.col("_old").isNotNull()
    change = (
        F.when(seen & ~existed, F.lit("inserted"))
        .when(seen & (diffs > 0), F.lit("updated"))
        .when(seen, F.lit("same"))
        .otherwise(F.lit("kept"))
    )
    return both.select(
        "user_id",
        change.alias("change"),
        F.when(seen & existed, diffs).otherwise(F.lit(0)).cast("int").alias("changed_columns"),
    )


def customer_lookup(profiles: DataFrame, contact_details: DataFrame) -> DataFrame:
    """One row per id of either export, with the latest profile, the latest cleaned contact, and which of them exist."""
    known = dedupe_profiles(profiles).withColumn("in_profiles", F.lit(True))
    named = clean_contacts(contact_details).withColumnRenamed("user_id", "id").withColumn("in_contacts", F.lit(True))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("in_profiles", "in_contacts")]
    return known.join(named, "id", "full_outer").select("id", "email", "loyalty_status", "country", "salutation", "phone", *flags)
