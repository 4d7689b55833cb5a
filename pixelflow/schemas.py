"""Schemas of the stored tables and the exports they are built from."""

from pyspark.sql import types as T

S, L, TS, B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Accepted collector events, append-only.
RAW_EVENTS = _struct(
    ("id", L, False), ("event_type", S, False), ("session_id", S, True),
    ("user_id", S, True), ("payload", S, False), ("created_at", TS, False),
)

# One row per raw event with the resolved user and CRM attributes.
ENRICHED_EVENTS = _struct(
    ("id", L, False), ("raw_event_id", L, False), ("event_type", S, False),
    ("session_id", S, True), ("user_id", S, True), ("payload", S, False),
    ("user_email", S, True), ("loyalty_status", S, True), ("country", S, True),
    ("created_at", TS, False), ("enriched_at", TS, False),
)

# One row per seen user: latest CRM attributes plus cleaned contact fields.
USER_CONTACTS = _struct(
    ("user_id", S, False), ("user_email", S, True), ("loyalty_status", S, True),
    ("country", S, True), ("salutation", S, True), ("phone", S, True),
    ("updated_at", TS, False),
)

# Refused collector requests with the first reason they failed.
REJECTED_REQUESTS = _struct(
    ("request_seq", L, False), ("received_at", TS, False), ("reason", S, False),
)

# CRM profile export; file_pos is the record's position in the export.
CRM_PROFILES = _struct(
    ("id", S, True), ("email", S, True), ("loyalty_status", S, True),
    ("country", S, True), ("file_pos", L, True),
)

# Contact export; file_pos is the record's position in the export.
CONTACT_DETAILS = _struct(
    ("id", S, True), ("salutation", S, True), ("phone", S, True), ("file_pos", L, True),
)

# Collector request log: one line per logged pixel request.
HIT_LOG = _struct(("request_seq", L, False), ("received_at", TS, False), ("url", S, False))

# Browser data-layer pushes exported as a log.
DATALAYER_PUSHES = _struct(
    ("client_id", S, False), ("session_id", S, False), ("seq", L, False), ("ts", TS, False),
    ("event", S, True), ("marketing_consent", B, True),
    ("user", _struct(("id", S, True), ("email", S, True)), True),
    ("ecommerce", S, True),
)

# Pixel requests the tag sends, as written for the collector.
PIXEL_REQUESTS = _struct(
    ("request_seq", L, False), ("received_at", TS, False), ("url", S, False),
    ("event_type", S, True), ("session_id", S, True), ("user_id", S, True),
    ("payload", S, True),
)

# For each user and write, the attributes on the latest enriched event; latest_id is that event's.
USER_LATEST = _struct(("user_id", S, False), ("user_email", S, True), ("loyalty_status", S, True), ("country", S, True), ("latest_id", L, False))

# Running results of the counting streams.
EVENT_COUNTS = _struct(("event_type", S, True), ("total_events", L, True))
TIER_REVENUE = _struct(("loyalty_status", S, True), ("revenue", T.DecimalType(38, 6), True))

# A mergeable sketch of each day's distinct users; a day may have several.
DAILY_USERS = _struct(("day", T.DateType(), True), ("users", T.BinaryType(), True))

# Checkouts that no purchase followed in time, as found by the stream; due_at is when the wait was over.
ABANDONED = _struct(("raw_event_id", L, False), ("email", S, False), ("session_id", S, False), ("due_at", TS, False))
