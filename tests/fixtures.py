"""Small hand-built inputs: a twelve-event shop scenario with odd rows.

All ids, emails and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pixelflow import schemas

A = {"sku": "A", "name": "Alpha"}
B = {"sku": "B", "name": "Beta"}
T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def _items(*items):
    return {"ecommerce": {"items": list(items)}}


def raw_rows():
    def row(i, et, sess, user, payload):
        text = payload if isinstance(payload, str) else json.dumps(payload)
        return (i, et, sess, user, text, T0 + dt.timedelta(seconds=i))

    return [
        row(1, "page_view", "s1", None, "{}"),
        row(2, "add_to_cart", "s1", "u1", _items(A)),
        row(3, "checkout", "s1", "u1", _items(A, B)),
        row(4, "purchase", "s1", "u1", {"ecommerce": {"revenue": 100.10, "items": [A, A]}}),
        row(5, "checkout", "s2", "", {"user": {"id": "u2", "email": "p2@example.com"}, "ecommerce": {"items": [B]}}),
        row(6, "purchase", "s3", "u9", {"user": {"id": "u1", "email": "old@example.com"},
                                         "ecommerce": {"revenue": 20.25, "items": [B]}}),
        row(7, "page_view", "s3", "u9", "[]"),
        row(8, "add_to_cart", "s4", None, _items(A)),
        row(9, "purchase", "s4", None, {"ecommerce": {"revenue": 5, "items": [A]}}),
        row(10, "checkout", None, "u1", {"ecommerce": {"items": []}}),
        row(11, "checkout", "s5", None, "{}"),
        row(12, "purchase", "s6", "u2", "{}"),
    ]


def profile_rows():
    return [
        ("u1", "a@example.com", "gold", "Germany", 1),
        ("u2", "", "silver", "Austria", 2),
        ("u3", "c@example.com", "new", "Switzerland", 3),
    ]


def contact_rows():
    return [("u1", " Ms. ", "\t+49 1 ", 1), ("u2", "", "0043 2", 2), ("u3", "Mr.", "+41 3", 3)]


def raw_events(spark, rows=None):
    return spark.createDataFrame(raw_rows() if rows is None else rows, schemas.RAW_EVENTS)


def profiles(spark, rows=None):
    return spark.createDataFrame(profile_rows() if rows is None else rows, schemas.CRM_PROFILES)


def contacts(spark, rows=None):
    return spark.createDataFrame(contact_rows() if rows is None else rows, schemas.CONTACT_DETAILS)
