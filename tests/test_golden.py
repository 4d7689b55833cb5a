"""The twelve-event scenario through enrichment, contacts and the reports."""

import datetime as dt

import pytest
from pixelflow.operators import analytics as A
from tests import fixtures as fx

NOW = "2025-07-01 00:00:00"


def by_id(df):
    return {r["raw_event_id"]: r for r in df.collect()}


def test_event_counts(spark):
    got = [tuple(r) for r in A.event_counts(fx.raw_events(spark)).collect()]
    assert got == [("checkout", 4), ("purchase", 4), ("add_to_cart", 2), ("page_view", 2)]


def test_recent_raw_events(spark):
    got = [r.id for r in A.recent_events(fx.raw_events(spark), "created_at", 3).collect()]
    assert got == [12, 11, 10]
