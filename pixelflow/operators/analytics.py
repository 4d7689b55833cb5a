"""Analytic reports over raw and enriched events.

Every report is a DataFrame expression: filters and projections reach the
Parquet scan, aggregations run partial-then-final (so a hot user or session is
combined on the map side before any shuffle), and joins are left to AQE, which
broadcasts a side only after measuring it and splits skewed keys otherwise.
Aggregation always happens before a join when the join only needs the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.functions import payload as P
from pixelflow.functions.identity import sanitize_id
from pixelflow.operators.items import event_items
from pixelflow.operators.joins import left_lookup

ADD, CHECKOUT, PURCHASE, PAGE_VIEW = "add_to_cart", "checkout", "purchase", "page_view"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- counts


def event_counts(raw: DataFrame) -> DataFrame:
    """Raw events per event type, largest first."""
    return (
        raw.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("total_events"))
        .orderBy(F.desc("total_events"), F.asc("event_type"))
    )


def daily_event_counts(raw: DataFrame) -> DataFrame:
    """Events, sessions and users per calendar day and type; ''/'undefined' ids are not counted."""
    def real(c: str) -> F.Column:
        return F.when(~F.col(c).isin("", "undefined"), F.col(c))

    return raw.groupBy(F.to_date("created_at").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(real("session_id")).alias("sessions"),
        F.count_distinct(real("user_id")).alias("users"),
    )


def events_by_tier_and_type(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("loyalty_status", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


# ---------------------------------------------------------------- revenue


def _purchase_revenue(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return events.where(F.col("event_type") == PURCHASE).select(
        *extra, P.revenue(P.parse(F.col("payload"))).alias("revenue")
    )


def revenue_by_tier(purchases: DataFrame) -> DataFrame:
    """Sum of stated revenue per tier, rounded half away from zero; NULL tier shown as 'unknown'.

    Grouping happens on the stored value and the label is applied after, so a
    NULL tier and a real 'unknown' tier stay two rows.
    """
    return (
        purchases.groupBy("loyalty_status")
        .agg(F.sum("revenue").alias("revenue"))
        .select(
            F.coalesce(F.col("loyalty_status"), F.lit("unknown")).alias("loyalty_status"),
            F.round("revenue", 2).cast("double").alias("revenue"),
            F.col("loyalty_status").isNull().alias("_null_tier"),
        )
        .orderBy(F.desc_nulls_last("revenue"), "loyalty_status", "_null_tier")
        .drop("_null_tier")
    )


def revenue_by_loyalty(enriched: DataFrame) -> DataFrame:
    """Stated purchase revenue per CRM loyalty tier, largest first."""
    return revenue_by_tier(_purchase_revenue(enriched, ["loyalty_status"]))


def revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Revenue, orders and average order per CRM country and payload currency."""
    v = P.parse(F.col("payload"))
    rows = enriched.where(F.col("event_type") == PURCHASE).select(
        "country", P.text(v, "$.ecommerce.currency").alias("currency"), P.revenue(v).alias("revenue")
    )
    return rows.groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        (F.sum("revenue") / F.count("revenue")).cast("double").alias("avg_order"),
    )


def user_activity_summary(enriched: DataFrame) -> DataFrame:
    """Per enriched user: activity span, sessions, purchases, orders, revenue and latest tier."""
    v = P.parse(F.col("payload"))
    is_purchase = F.col("event_type") == PURCHASE
    rows = enriched.where(F.col("user_id").isNotNull()).select(
        "user_id", "session_id", "created_at", "enriched_at", "id", "loyalty_status",
        is_purchase.alias("is_purchase"),
        F.when(is_purchase, P.order_id(v)).alias("order_id"),
        F.when(is_purchase, P.revenue(v)).alias("revenue"),
    )
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        _count_if(F.col("is_purchase")).alias("purchases"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast(P.MONEY)).cast(P.MONEY).alias("revenue"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.max_by("loyalty_status", F.struct("enriched_at", "id")).alias("loyalty_status"),
    )


def repeat_buyers(enriched: DataFrame) -> DataFrame:
    """Users with two or more distinct orders, with the span between first and last."""
    v = P.parse(F.col("payload"))
    orders = (
        enriched.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())
        .select("user_id", "created_at", P.order_id(v).alias("order_id"))
        .where(F.col("order_id").isNotNull())
    )
    return (
        orders.groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("created_at").alias("first_order"),
            F.max("created_at").alias("last_order"),
        )
        .where(F.col("orders") >= 2)
    )


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids stored on two or more purchase rows, with the revenue counted twice."""
    v = P.parse(F.col("payload"))
    rows = (
        raw.where(F.col("event_type") == PURCHASE)
        .select("id", F.nullif(P.string_field(v, "$.ecommerce.transaction_id"), F.lit("")).alias("transaction_id"),
                F.coalesce(P.revenue(v), F.lit(0).cast(P.MONEY)).alias("revenue"))
        .where(F.col("transaction_id").isNotNull())
    )
    return (
        rows.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("revenue").alias("_total"),
            F.min_by("revenue", "id").alias("_first"),
        )
        .where(F.col("copies") >= 2)
        .select("transaction_id", "copies", "first_id", "last_id",
                (F.col("_total") - F.col("_first")).cast(P.MONEY).alias("extra_revenue"))
    )


# ---------------------------------------------------------------- products


def product_funnel(enriched: DataFrame, user_id: str) -> DataFrame:
    """Item occurrences added to cart versus purchased, by SKU and name, for one user."""
    items = event_items(enriched.where(F.col("user_id") == F.lit(user_id)))
    return (
        items.groupBy("sku", "name")
        .agg(
            _count_if(F.col("event_type") == ADD).alias("add_to_cart_count"),
            _count_if(F.col("event_type") == PURCHASE).alias("purchase_count"),
        )
        .orderBy(F.asc_nulls_first("sku"), F.asc_nulls_first("name"))
    )


def product_funnel_all_users(enriched: DataFrame) -> DataFrame:
    """Storefront-wide item occurrences per (sku, name) in carts, checkouts and purchases."""
    counts = event_items(enriched).groupBy("sku", "name").agg(
        _count_if(F.col("event_type") == ADD).alias("add_to_cart_count"),
        _count_if(F.col("event_type") == CHECKOUT).alias("checkout_count"),
        _count_if(F.col("event_type") == PURCHASE).alias("purchase_count"),
    )
    return counts.withColumn(
        "purchase_rate",
        F.when(F.col("add_to_cart_count") > 0, F.col("purchase_count") / F.col("add_to_cart_count")).cast("double"),
    )


def top_products_by_purchases(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the most purchased item lines, with their distinct buyers.

    The sort ends in a limit, so Spark plans a per-partition top-k and merges
    only k rows per partition; the rank window then runs over those k rows.
    """
    lines = event_items(enriched.where(F.col("event_type") == PURCHASE)).where(F.col("sku").isNotNull())
    top = (
        lines.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("purchased"), F.count_distinct("user_id").alias("buyers"))
        .orderBy(F.desc("purchased"), F.asc("sku"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("purchased"), F.asc("sku")))
    return top.select(rank.cast("int").alias("rank"), "sku", "purchased", "buyers").orderBy("rank")


def category_item_value(enriched: DataFrame) -> DataFrame:
    """Item lines and listed value per category, carts versus purchases."""
    lines = event_items(enriched.where(F.col("event_type").isin(ADD, PURCHASE)))
    zero = F.lit(0).cast(P.MONEY)
    is_add, is_buy = F.col("event_type") == ADD, F.col("event_type") == PURCHASE
    return lines.groupBy("category").agg(
        _count_if(is_add).alias("cart_lines"),
        F.coalesce(F.sum(F.when(is_add, F.col("price"))), zero).cast(P.MONEY).alias("cart_value"),
        _count_if(is_buy).alias("purchase_lines"),
        F.coalesce(F.sum(F.when(is_buy, F.col("price"))), zero).cast(P.MONEY).alias("purchase_value"),
    )


def basket_pairs(enriched: DataFrame, min_together: int = 2) -> DataFrame:
    """SKU pairs bought in the same purchase event, with the number of such events.

    Pairs are formed inside each event row from its own item array (a
    payload's items), so no join or shuffle is needed to pair them; only the
    pair counts are aggregated, combined map-side first.  Each SKU is exploded
    with the SKUs after it in the sorted basket, one generator after the
    other, so a row never holds more than its basket at once: a basket of n
    SKUs streams its n(n-1)/2 pairs instead of building them as one array.
    """
    v = P.parse(F.col("payload"))
    skus = F.array_sort(
        F.array_distinct(
            F.filter(F.transform(P.items(v), lambda e: P.text(e, "$.sku")), lambda s: s.isNotNull())
        )
    )
    baskets = (
        enriched.where(F.col("event_type") == PURCHASE)
        .select(skus.alias("skus"))
        .where(F.size("skus") > 0)
    )
    baskets_with_sku = baskets.select(F.count(F.lit(1))).scalar()
    later = F.slice("skus", F.col("_i") + F.lit(2), F.size("skus") - F.col("_i") - F.lit(1))
    return (
        baskets.select("skus", F.posexplode("skus").alias("_i", "sku_a"))
        .select("sku_a", F.explode(later).alias("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_together)
        .withColumn("support", (F.col("together") / baskets_with_sku).cast("double"))
    )


# ---------------------------------------------------------------- sessions


def _without_purchase(checkouts: DataFrame, enriched: DataFrame) -> DataFrame:
    """``checkouts`` whose session no purchase shares; a NULL session is shared with nothing."""
    purchased = enriched.where((F.col("event_type") == PURCHASE) & F.col("session_id").isNotNull())
    return checkouts.join(purchased.select("session_id").distinct(), "session_id", "left_anti")


def _abandoned_sessions(enriched: DataFrame) -> DataFrame:
    """Different (email, session_id) of checkouts without a purchase.

    Repeats go before the join, so a session behind many checkouts is one row
    per email there, and a skewed one can still be split.
    """
    email = F.coalesce(F.col("user_email"), F.lit("unknown")).alias("email")
    checkouts = enriched.where(F.col("event_type") == CHECKOUT).select(email, "session_id").distinct()
    return _without_purchase(checkouts, enriched).select("email", "session_id")


def abandoned_checkouts(enriched: DataFrame) -> DataFrame:
    """Checkouts whose session saw no purchase, with SQL ``NOT IN`` semantics.

    With no purchases at all every checkout qualifies (NULL session included);
    a single purchase with a NULL session empties the answer.  The two counts
    are scalar subqueries; the anti-join itself never broadcasts unmeasured data.
    """
    purchases = enriched.where(F.col("event_type") == PURCHASE)
    n = purchases.agg(F.count(F.lit(1))).scalar()
    with_session = purchases.agg(F.count("session_id")).scalar()
    return _abandoned_sessions(enriched).where((n == 0) | ((n == with_session) & F.col("session_id").isNotNull()))


def abandoned_checkouts_ignoring_nulls(enriched: DataFrame) -> DataFrame:
    """Checkouts whose (non-NULL) session no purchase shares; NULL sessions set aside."""
    return _abandoned_sessions(enriched.where(F.col("session_id").isNotNull()))


def abandoned_checkouts_by_tier(enriched: DataFrame) -> DataFrame:
    """Abandoned checkout sessions, users and rows per loyalty tier and country."""
    checkouts = enriched.where((F.col("event_type") == CHECKOUT) & F.col("session_id").isNotNull())
    rows = _without_purchase(checkouts.select("session_id", "loyalty_status", "country", "user_id"), enriched)
    return rows.groupBy("loyalty_status", "country").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("checkouts"),
    )


def converting_session_pairs(enriched: DataFrame) -> DataFrame:
    """(user_id, session_id) groups holding both an add to cart and a purchase; NULL is a value."""
    et = F.col("event_type")
    return (
        enriched.where(et.isin(ADD, PURCHASE))
        .groupBy("user_id", "session_id")
        .agg(F.bool_or(et == ADD).alias("_a"), F.bool_or(et == PURCHASE).alias("_p"))
        .where(F.col("_a") & F.col("_p"))
        .select("user_id", "session_id")
    )


def converting_sessions(enriched: DataFrame, contacts: DataFrame) -> DataFrame:
    """Converting sessions per user with the contact email; anonymous pairs share one row."""
    per_user = converting_session_pairs(enriched).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions_with_add_and_purchase")
    )
    emails = contacts.select("user_id", "user_email")
    return (
        per_user.join(emails, "user_id", "left")
        .select("user_id", "user_email", "sessions_with_add_and_purchase")
        .orderBy(F.desc("sessions_with_add_and_purchase"), F.asc_nulls_first("user_id"))
    )


def cart_to_purchase_time(enriched: DataFrame) -> DataFrame:
    """Seconds from a group's first add to cart to its first purchase not earlier than that.

    The first add per (user, session) is aggregated first; purchases then meet
    one row per group in a null-safe equi-join.
    """
    keys = ["user_id", "session_id"]
    first_add = (
        enriched.where(F.col("event_type") == ADD)
        .groupBy(*keys)
        .agg(F.min("created_at").alias("first_add"))
    )
    purchases = enriched.where(F.col("event_type") == PURCHASE).select(
        F.col("user_id").alias("_u"), F.col("session_id").alias("_s"), F.col("created_at").alias("_t")
    )
    cond = first_add["user_id"].eqNullSafe(purchases["_u"]) & first_add["session_id"].eqNullSafe(purchases["_s"])
    joined = first_add.join(purchases, cond, "inner").where(F.col("_t") >= F.col("first_add"))
    return (
        joined.groupBy(*keys, "first_add")
        .agg(F.min("_t").alias("first_purchase"))
        .select(
            *keys, "first_add", "first_purchase",
            F.timestamp_diff("SECOND", F.col("first_add"), F.col("first_purchase"))
            .cast("bigint").alias("seconds"),
        )
    )


def session_attribution(enriched: DataFrame) -> DataFrame:
    """First and last page view (touch) of a user before each of their purchases.

    Views without a session aren't touches; a purchase without any keeps its
    row.  Each user's events are cut into hours, and only one summary row per
    hour is carried along the user, so a busy account is spread over many tasks.
    """
    touch = F.when(
        (F.col("event_type") == "page_view") & F.col("session_id").isNotNull(),
        F.struct("created_at", "raw_event_id", "session_id"),
    )
    hour = F.date_diff(F.to_date("created_at"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("created_at")
    rows = enriched.where(F.col("event_type").isin("page_view", PURCHASE) & F.col("user_id").isNotNull()).select(
        "user_id", F.coalesce(hour, F.lit(-(1 << 30))).alias("hour"), "created_at", "raw_event_id", "event_type", touch.alias("touch")
    )
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.min("touch").alias("first"), F.max("touch").alias("last"))
    before = hours.select("user_id", "hour", F.min("first").over(earlier).alias("first"), F.max("last").over(earlier).alias("last"))
    so_far = (
        Window.partitionBy("user_id", "hour").orderBy("created_at", "raw_event_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    within = rows.withColumn("_first", F.min("touch").over(so_far)).withColumn("_last", F.max("touch").over(so_far))
    purchases = within.where(F.col("event_type") == PURCHASE).join(before, ["user_id", "hour"])
    first, last = F.coalesce("first", "_first"), F.coalesce("_last", "last")
    return purchases.select(
        "raw_event_id", "user_id", F.col("created_at").alias("purchased_at"),
        first["session_id"].alias("first_session_id"), first["created_at"].alias("first_touch_at"),
        last["session_id"].alias("last_session_id"), last["created_at"].alias("last_touch_at"),
    )


def checkout_funnel_by_day(enriched: DataFrame) -> DataFrame:
    """Sessions per first-seen day and how many reached cart, checkout and purchase."""
    et = F.col("event_type")
    sessions = (
        enriched.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("created_at").alias("_start"),
            F.bool_or(et == ADD).alias("_cart"),
            F.bool_or(et == CHECKOUT).alias("_checkout"),
            F.bool_or(et == PURCHASE).alias("_purchase"),
        )
    )
    return (
        sessions.groupBy(F.to_date("_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            _count_if(F.col("_cart")).alias("with_cart"),
            _count_if(F.col("_checkout")).alias("with_checkout"),
            _count_if(F.col("_purchase")).alias("with_purchase"),
        )
        .withColumn("purchase_rate", (F.col("with_purchase") / F.col("sessions")).cast("double"))
    )


def session_summary(enriched: DataFrame) -> DataFrame:
    """One line per page load: its user, span, event mix and whether it converted."""
    et = F.col("event_type")
    user_rank = F.when(F.col("user_id").isNotNull(), F.col("id"))
    return (
        enriched.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max_by("user_id", user_rank).alias("user_id"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.min("created_at").alias("started"),
            F.max("created_at").alias("ended"),
            _count_if(et == ADD).alias("carts"),
            _count_if(et == CHECKOUT).alias("checkouts"),
            _count_if(et == PURCHASE).alias("purchases"),
        )
        .withColumn("converted", F.col("purchases") > 0)
    )


# ---------------------------------------------------------------- users and contacts


def profiles_without_events(profiles: DataFrame, enriched: DataFrame) -> DataFrame:
    """CRM profile records whose exact id no enriched event carries."""
    seen = enriched.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return profiles.select("id", "email", "loyalty_status", "file_pos").join(seen, "id", "left_anti")


def contacts_without_events(contact_details: DataFrame, enriched: DataFrame) -> DataFrame:
    """Contact ids no enriched event carries, with their record count and last position."""
    per_id = (
        contact_details.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("records"), F.max("file_pos").alias("last_pos"))
    )
    seen = enriched.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return per_id.join(seen, "id", "left_anti")


def events_with_contacts(enriched: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every enriched event with the phone and salutation of its user, ordered by user.

    The raw event id is a secondary sort key so that the range partitioner can
    split a very active user over several output partitions.
    """
    lookup = contacts.select("user_id", "phone", "salutation")
    events = enriched.select("raw_event_id", "user_id", "event_type", "user_email")
    return (
        left_lookup(events, F.col("user_id"), lookup, "user_id", F.col("raw_event_id"))
        .select("raw_event_id", "user_id", "event_type", "user_email", "phone", "salutation")
        .orderBy(F.asc_nulls_first("user_id"), "raw_event_id")
    )


def events_per_user(contacts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enriched event count for every contact row, 0 when none, largest first.

    Events are counted per user before the join, so the join sees one row per
    user instead of every event.
    """
    counts = (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        contacts.select("user_id", "user_email")
        .join(counts, "user_id", "left")
        .select("user_id", "user_email", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_events"))
        .orderBy(F.desc("total_events"), F.asc("user_id"))
    )


# ---------------------------------------------------------------- feeds


def recent_events(df: DataFrame, by: str, n: int = 50) -> DataFrame:
    """The ``n`` newest rows by ``by`` then id, newest first (a per-partition top-k)."""
    return df.orderBy(F.desc(by), F.desc("id")).limit(n)


def sanitize_ids(raw: DataFrame) -> DataFrame:
    """Session and user ids equal to the literal 'undefined' become NULL."""
    return raw.withColumn("session_id", sanitize_id(F.col("session_id"))).withColumn(
        "user_id", sanitize_id(F.col("user_id"))
    )


def checkout_step_dropoff(enriched: DataFrame) -> DataFrame:
    """Per checkout step: sessions that reached it, went on to a later step, or bought.

    A session reaches a step when one of its checkout rows carries that
    ``ecommerce.checkout_step``.  Both inputs are aggregated to one row per
    (session, step) and per session before they meet, so a busy session costs
    one row in the join.
    """
    v = P.parse(F.col("payload"))
    rows = enriched.where(F.col("session_id").isNotNull() & F.col("event_type").isin(CHECKOUT, PURCHASE))
    steps = (
        rows.where(F.col("event_type") == CHECKOUT)
        .select("session_id", P.integral(v, "$.ecommerce.checkout_step").alias("checkout_step"))
        .where(F.col("checkout_step").isNotNull())
        .distinct()
    )
    per_session = rows.select(
        "session_id", P.integral(v, "$.ecommerce.checkout_step").alias("_step"), "event_type"
    ).groupBy("session_id").agg(
        F.max("_step").alias("_top"), F.bool_or(F.col("event_type") == PURCHASE).alias("_bought")
    )
    return (
        steps.join(per_session, "session_id")
        .groupBy("checkout_step")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            _count_if(F.col("_top") > F.col("checkout_step")).alias("reached_later_step"),
            _count_if(F.col("_bought")).alias("purchased"),
        )
    )
