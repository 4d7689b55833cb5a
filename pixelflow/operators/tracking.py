"""Browser-side tracking rules replayed over an exported push log.

Each push carries the browser (``client_id``), the page load (``session_id``)
and its order number (``seq``).  Marketing consent is decided per page load by
``consent_update`` pushes (false until the first decision; a NULL decision
decides nothing).  A login (``user_login``) lasts for the browser across page
loads until a later login replaces it.  Only ecommerce pushes with consent
from a logged-in user become pixel requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.functions import payload as P
from pixelflow.functions import urls as U
from pixelflow.operators.ingest import parse_pixel_requests
from pixelflow.operators.sequence import carry_forward

ECOMMERCE_EVENTS = ("add_to_cart", "checkout", "purchase")
#: Order numbers that a task may hold of one browser's pushes at most.
BLOCK = 1 << 22


def unique_pushes(pushes: DataFrame) -> DataFrame:
    """The push log with rows exported twice (same seq) kept once."""
    return pushes.dropDuplicates(["seq"])


def with_states(pushes: DataFrame, consent: bool = True, login: bool = True, block: int = BLOCK) -> DataFrame:
    """The pushes, copies (same seq) kept once, with ``consent`` and with ``user_id`` and ``user_email``, as asked for.

    consent is the page load's latest decision at or before the push, else
    false.  The user is that of the browser's latest login.  Both are carried in
    one pass over the log.
    """
    states = {}
    if consent:
        pushes = pushes.withColumn("_decision", F.when(F.col("event") == "consent_update", F.col("marketing_consent")))
        states["consent"] = ["session_id"], "_decision"
    if login:
        pushes = pushes.withColumn("_login", F.when((F.col("event") == "user_login") & F.col("user.id").isNotNull(), F.col("user")))
        states["_user"] = [], "_login"
    rows = carry_forward(pushes, "client_id", "seq", states, block)
    if consent:
        rows = rows.withColumn("consent", F.coalesce("consent", F.lit(False)))
    if login:
        rows = rows.withColumn("user_id", F.col("_user.id")).withColumn("user_email", F.col("_user.email"))
    return rows.drop("_decision", "_login", "_user")


def consent_state(pushes: DataFrame, block: int = BLOCK) -> DataFrame:
    return with_states(pushes, login=False, block=block).select("seq", "client_id", "session_id", "event", "consent")


def carry_identity(pushes: DataFrame, block: int = BLOCK) -> DataFrame:
    return with_states(pushes, consent=False, block=block).select(
        "seq", "client_id", "session_id", "event", "user_id", "user_email"
    )


def gated_pushes(pushes: DataFrame, block: int = BLOCK) -> DataFrame:
    """The ecommerce pushes with consent and user.  Other events but decisions and logins are left out from the start."""
    relevant = pushes.where(F.col("event").isin("consent_update", "user_login", *ECOMMERCE_EVENTS))
    return with_states(relevant, block=block).where(F.col("event").isin(*ECOMMERCE_EVENTS))


def consent_gate(pushes: DataFrame, require_login: bool = True, block: int = BLOCK) -> DataFrame:
    """Ecommerce pushes that may be collected: consent true and, if required, a logged-in user."""
    g = gated_pushes(pushes, block)
    keep = F.col("consent")
    if require_login:
        keep = keep & F.col("user_id").isNotNull()
    return g.where(keep).select("seq", "client_id", "session_id", "ts", "event", "user_id", "ecommerce")


def pixel_payload(ecommerce: Column) -> Column:
    """The payload the tag sends: {"ecommerce": <parsed value>}, or {} when unparseable."""
    value = P.strict_json_text(ecommerce)
    return F.when(value.isNotNull(), F.concat(F.lit('{"ecommerce":'), value, F.lit("}"))).otherwise(F.lit("{}"))


def pixel_url(event_type: Column, session_id: Column, user_id: Column, payload: Column) -> Column:
    """/collect-pixel?eventType=..&sessionId=..&userId=..&payload=.., values percent-encoded."""
    parts = [("eventType", event_type), ("sessionId", session_id), ("userId", user_id), ("payload", payload)]
    pieces = []
    for i, (name, value) in enumerate(parts):
        pieces += [F.lit(("?" if i == 0 else "&") + name + "="), F.coalesce(U.encode(value), F.lit(""))]
    return F.concat(F.lit(U.COLLECT_PATH), *pieces)


def to_pixel_requests(sent: DataFrame) -> DataFrame:
    """Gate output (seq, ts, event, session_id, user_id, ecommerce) as collector requests."""
    payload = pixel_payload(F.col("ecommerce"))
    return sent.select(
        F.col("seq").alias("request_seq"),
        F.col("ts").alias("received_at"),
        pixel_url(F.col("event"), F.col("session_id"), F.col("user_id"), payload).alias("url"),
        F.col("event").alias("event_type"),
        "session_id",
        "user_id",
        payload.alias("payload"),
    )


def replay_pushes(pushes: DataFrame, block: int = BLOCK) -> DataFrame:
    """The pixel requests the tag would send for this push log."""
    return to_pixel_requests(consent_gate(pushes, True, block))


def audit_requests(pushes: DataFrame, log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Compares the collector's request log with what the browsers were allowed to send.

    One row per page load and event type with the requests allowed, received,
    lost, repeated and forbidden (sent without consent or login, or never pushed):
    received = allowed - lost + repeated + forbidden.  The log doesn't say which push
    a request belongs to, so they are matched by session, event type, user and
    payload as a JSON value.  Requests that the collector refuses were sent
    too and count as received.
    """
    allowed = replay_pushes(pushes, block).withColumn("allowed", F.lit(1))
    received = parse_pixel_requests(log).withColumn("allowed", F.lit(0))
    sides = [side.select("session_id", "event_type", "user_id", "payload", "allowed") for side in (allowed, received)]
    # Numbers such as 1e1 take two passes to reach their final text.
    once = F.coalesce(P.strict_json_text(F.col("payload")), F.col("payload"))
    rows = sides[0].unionByName(sides[1]).withColumn("payload", once).withColumn("payload", F.coalesce(P.strict_json_text(F.col("payload")), F.col("payload")))
    a, r = F.sum("allowed"), F.sum(1 - F.col("allowed"))
    matched = rows.groupBy("session_id", "event_type", "user_id", F.md5(F.col("payload").cast("binary")).alias("payload")).agg(a.alias("a"), r.alias("r"))
    known, both = F.col("a") > 0, {"allowed": F.col("a"), "received": F.col("r")}
    faults = {
        "lost": F.greatest(F.col("a") - F.col("r"), F.lit(0)),
        "repeated": F.when(known, F.greatest(F.col("r") - F.col("a"), F.lit(0))).otherwise(0),
        "forbidden": F.when(known, 0).otherwise(F.col("r")),
    }
    return matched.groupBy("session_id", "event_type").agg(*(F.sum(value).alias(name) for name, value in (both | faults).items()))


def gate_outcomes(pushes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ecommerce pushes per day, event and outcome (sent, no_consent, not_logged_in)."""
    g = gated_pushes(pushes, block)
    outcome = (
        F.when(~F.col("consent"), F.lit("no_consent"))
        .when(F.col("user_id").isNull(), F.lit("not_logged_in"))
        .otherwise(F.lit("sent"))
    )
    return g.groupBy(F.to_date("ts").alias("day"), "event", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("pushes"), F.count_distinct("client_id").alias("clients")
    )


def consent_decisions_by_day(pushes: DataFrame) -> DataFrame:
    """consent_update pushes per day and decision, with browsers and page loads."""
    mc = F.col("marketing_consent")
    decision = F.when(mc, F.lit("granted")).when(~mc, F.lit("declined")).otherwise(F.lit("unknown"))
    rows = unique_pushes(pushes.where(F.col("event") == F.lit("consent_update")))
    return rows.groupBy(F.to_date("ts").alias("day"), decision.alias("decision")).agg(
        F.count(F.lit(1)).alias("pushes"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("client_id", "session_id").alias("page_loads"),
    )


def recent_pushes(pushes: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` pushes of each page load, rank 1 the newest.

    Copies of a push share its page load and seq, so ``dense_rank`` gives
    them one rank; the rank filter is planned as a window group limit applied
    on the map side before the only shuffle, and copies are dropped afterwards
    on the same partitioning.  A long page load ships at most ``n`` distinct
    pushes per task.
    """
    w = Window.partitionBy("client_id", "session_id").orderBy(F.desc("seq"))
    ranked = pushes.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return ranked.dropDuplicates(["client_id", "session_id", "seq"]).select(
        "client_id", "session_id", F.col("rank").cast("int").alias("rank"), "seq", "event", "ts"
    )


def logins(pushes: DataFrame) -> DataFrame:
    """Unique user_login pushes that name a user id."""
    rows = pushes.where((F.col("event") == F.lit("user_login")) & F.col("user.id").isNotNull())
    return unique_pushes(rows).select("client_id", "session_id", "ts", F.col("user.id").alias("user_id"))


def client_user_links(pushes: DataFrame) -> DataFrame:
    """Per (browser, user id): logins, page loads and first and last login time."""
    return logins(pushes).groupBy("client_id", "user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("session_id").alias("page_loads"),
        F.min("ts").alias("first_login"),
        F.max("ts").alias("last_login"),
    )
