"""The collector's decoding and validation against a plain Python version."""

import json
import os
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import pytest
from pixelflow.plans import reports

NAMES = {"eventType": "event_type", "sessionId": "session_id", "userId": "user_id", "payload": "payload"}
TYPES = {"page_view", "add_to_cart", "checkout", "purchase"}
BAD_PCT = re.compile(r"%(?![0-9A-Fa-f]{2})")


def _reject_constant(name):
    raise ValueError(name)


def decode(raw):
    """(value, bad) for a raw parameter value."""
    if raw is None:
        return None, False
    if BAD_PCT.search(raw):
        return None, True
    try:
        return unquote_to_bytes(raw.replace("+", " ")).decode("utf-8"), False
    except UnicodeDecodeError:
        return None, True


def parse(url):
    query = url.split("?", 1)[1].split("#", 1)[0] if "?" in url else None
    parts = query.split("&") if query is not None else []
    out, repeated, bad = {}, False, False
    for name, column in NAMES.items():
        found = [p for p in parts if p.split("=", 1)[0] == name]
        repeated |= len(found) > 1
        raw = None if not found else (found[0].split("=", 1)[1] if "=" in found[0] else "")
        out[column], b = decode(raw)
        bad |= b
    return out, repeated, bad


def strict(text):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None


def classify(url):
    p, repeated, bad = parse(url)
    if repeated or bad:
        return "malformed_request", p
    text = p["payload"]
    value = strict(text) if text else None
    if text and value is None and text.strip() != "null":
        return "malformed_json", p
    if p["event_type"] not in TYPES:
        return "invalid_event_type", p
    if not text or not isinstance(value, (dict, list)):
        return "invalid_payload", p
    return None, p


def test_reject_reason_counts_match_python(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    log = reports.hit_log(spark, path)
    lines = [r for r in log.collect() if r.url.split("?", 1)[0] == "/collect-pixel"]
    per_day, refused = Counter(), Counter()
    for r in lines:
        day = r.received_at.date()
        per_day[day] += 1
        reason = classify(r.url)[0]
        if reason is not None:
            refused[(day, reason)] += 1
    got = {(r.day, r.reason): (r.refused, r.refused_share) for r in reports.reject_reason_counts(spark, path).collect()}
    assert got == {k: (n, n / per_day[k[0]]) for k, n in refused.items()}
