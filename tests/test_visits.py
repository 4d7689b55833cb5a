"""Visits, retention, revenue in euro and rolling users on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from pixelflow.operators.approx import daily_user_sketches, rolling_active_users
from pixelflow.operators.currency import currency_normalised_revenue
from pixelflow.operators.visits import client_visits, weekly_retention
from pixelflow import schemas

T0 = dt.datetime(2025, 6, 2, 0, 0)  # a Monday
MINUTE = dt.timedelta(minutes=1)


def test_visits_match_brute_force_for_busy_and_quiet_browsers(spark):
    draw, rows = random.Random(1), []
    for seq in range(1500):
        client = draw.choice(["busy"] * 4 + ["b", "c", "d"])
        at = T0 + draw.randint(0, 4000) * MINUTE
        rows.append((client, f"{client}{draw.randint(0, 30)}", seq, at, draw.choice(["purchase", "page_view", None, "Purchase"])))
    rows += [("edge", "e1", 2000, T0, None), ("edge", "e1", 2001, T0 + 30 * MINUTE, "purchase"), ("edge", "e1", 2002, T0 + 60 * MINUTE + dt.timedelta(microseconds=1), None)]
    by_client = defaultdict(list)
    for client, page, seq, at, event in rows:
        by_client[client].append((at, seq, page, event))
    expected = set()
    for client, pushes in by_client.items():
        visits = []
        for push in sorted(pushes, key=lambda p: p[:2]):
            if not visits or push[0] - visits[-1][-1][0] > 30 * MINUTE:
                visits.append([])
            visits[-1].append(push)
        for n, v in enumerate(visits, 1):
            expected.add((client, n, v[0][0], v[-1][0], len(v), len({p[2] for p in v}), sum(p[3] == "purchase" for p in v)))
    log = spark.createDataFrame(rows + rows[::7], "client_id string, session_id string, seq long, ts timestamp_ntz, event string")
    got = [tuple(r) for r in client_visits(log).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected
    assert client_visits(log.limit(0)).collect() == []


def enriched(spark, rows):
    """Enriched events from (event_type, user_id, payload, tier, created_at)."""
    whole = [(i, i, kind, "s", user, payload, None, tier, None, at, T0) for i, (kind, user, payload, tier, at) in enumerate(rows)]
    return spark.createDataFrame(whole, schemas.ENRICHED_EVENTS)


def test_retention_counts_each_user_once_a_week(spark):
    week = dt.timedelta(days=7)
    seen = [("a", T0), ("a", T0 + week - MINUTE), ("a", T0 + 2 * week), ("b", T0 + MINUTE), ("undefined", T0 + week), ("undefined", T0 + 3 * week), (None, T0 - week)]
    got = weekly_retention(enriched(spark, [("page_view", user, "{}", None, at) for user, at in seen]))
    monday = T0.date()
    assert {tuple(r) for r in got.collect()} == {
        (monday, 0, 2, 2, 1.0),
        (monday, 2, 2, 1, 0.5),
        (monday + week, 0, 1, 1, 1.0),
        (monday + week, 2, 1, 1, 1.0),
    }


def test_revenue_takes_the_latest_rate_up_to_its_day(spark):
    day = dt.timedelta(days=1)

    def order(revenue, currency, tier, at):
        money = f', "currency": {currency}' if currency else ""
        return "purchase", "u", f'{{"ecommerce": {{"revenue": {revenue}{money}}}}}', tier, at

    rows = [
        order("100", '"USD"', "gold", T0),  # before any rate of its day: that of Friday
        order('"50.5"', '"USD"', "gold", T0),
        order("10", '"EUR"', "gold", T0 + MINUTE),
        order("10", '"usd"', "gold", T0),
        order("10", None, None, T0),
        order('"n/a"', '"USD"', "", T0),
        order("1", '"USD"', "", T0 + day + 23 * 60 * MINUTE),
        order("7", '"GBP"', "new", T0),  # first published a day later
        ("checkout", "u", '{"ecommerce": {"revenue": 5, "currency": "EUR"}}', "gold", T0),
    ]
    rates = [(1, "USD", T0 - 3 * day, 0.5), (2, "USD", T0 + day, 0.7), (4, "USD", T0 + day, 0.9), (3, "USD", T0 + day, 0.8), (5, "GBP", T0 + day, 1.2), (6, "EUR", T0 - day, 9.0)]
    got = currency_normalised_revenue(enriched(spark, rows), spark.createDataFrame(rates, "rate_seq long, currency string, rate_date timestamp_ntz, rate double"))
    first = T0.date()
    assert {tuple(r) for r in got.collect()} == {(first, "gold", 85.25, 3, 1), (first, None, None, 0, 1), (first + day, "", 0.9, 1, 0), (first, "new", None, 0, 1)}


def test_rolling_users_merge_stored_days(spark):
    day = dt.timedelta(days=1)
    seen = [("a", 0), ("b", 0), ("a", 3), ("c", 3), ("", 5), ("undefined", 5), (None, 8), ("d", 29), ("a", 40)]
    raw = spark.createDataFrame([(i, "page_view", None, user, "{}", T0 + n * day) for i, (user, n) in enumerate(seen)], schemas.RAW_EVENTS)
    stored = daily_user_sketches(raw.where("id % 2 = 0")).unionByName(daily_user_sketches(raw.where("id % 2 = 1")))  # events of a day that come in two loads
    got = {(r.day - T0.date()).days: tuple(r)[1:] for r in rolling_active_users(stored).collect()}
    assert got == {0: (2, 2, 2), 3: (2, 3, 3), 5: (0, 3, 3), 8: (0, 2, 3), 29: (1, 1, 4), 40: (1, 1, 2)}
