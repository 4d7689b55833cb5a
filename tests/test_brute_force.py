"""Approximate reports and identity clusters against exact Python versions."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pixelflow.plans import reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _close(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


def test_approx_daily_users(spark, folder):
    raw = reports.raw_events(spark, folder).collect()
    users, sessions, events = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in raw:
        day = r.created_at.date()
        events[day] += 1
        if r.user_id not in (None, "", "undefined"):
            users[day].add(r.user_id)
        if r.session_id not in (None, "", "undefined"):
            sessions[day].add(r.session_id)
    got = {r.day: r for r in reports.approx_daily_users(spark, folder).collect()}
    assert set(got) == set(events)
    for day, r in got.items():
        assert r.events == events[day]
        assert _close(r.users, len(users[day])) and _close(r.sessions, len(sessions[day]))


def test_approx_revenue_quantiles(spark, folder):
    fields = reports.ecommerce_fields(spark, folder).where(F.col("event_type") == "purchase")
    tiers = reports.enriched_history(spark, folder).select("raw_event_id", "loyalty_status")
    values = defaultdict(list)
    for r in fields.join(tiers, "raw_event_id").where(F.col("revenue").isNotNull()).collect():
        values[r.loyalty_status].append(float(r.revenue))
    got = {r.loyalty_status: r for r in reports.approx_revenue_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for tier, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[tier].orders == n
        for q, v in ((0.5, got[tier].p50), (0.9, got[tier].p90), (0.99, got[tier].p99)):
            exact_rank = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_buyers(spark, folder):
    items = reports.event_items(spark, folder).where((F.col("event_type") == "purchase") & F.col("sku").isNotNull())
    lines, buyers = defaultdict(int), defaultdict(set)
    for r in items.collect():
        lines[r.sku] += 1
        if r.user_id is not None:
            buyers[r.sku].add(r.user_id)
    got = {r.sku: r for r in reports.approx_distinct_buyers_by_sku(spark, folder).collect()}
    assert set(got) == set(lines)
    for sku, r in got.items():
        assert r.lines == lines[sku] and _close(r.buyers, len(buyers[sku]))


def test_identity_clusters_match_union_find(spark, folder):
    pairs = {(r.client_id, r.user_id) for r in reports.client_user_links(spark, folder).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in pairs:
        parent[find(("c", c))] = find(("u", u))
    members = defaultdict(lambda: (set(), set()))
    for c, u in pairs:
        root = find(("u", u))
        members[root][0].add(u)
        members[root][1].add(c)
    expected = {}
    for users, clients in members.values():
        for u in users:
            expected[u] = (min(users), len(users), len(clients))
    got = {r.user_id: (r.cluster, r.users, r.clients) for r in reports.identity_clusters(spark, folder).collect()}
    assert got == expected
