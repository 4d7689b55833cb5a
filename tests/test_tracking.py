"""Consent, login carry-over and the gate on a hand-built push log."""

import datetime as dt
import json

import pytest

from pixelflow import schemas
from pixelflow.operators import identity_graph, tracking
from pixelflow.operators.identity_graph import identity_clusters

T0 = dt.datetime(2025, 6, 1, 9, 0, 0)
ITEM = json.dumps({"items": [{"sku": "A"}]})


def push(seq, client, session, event, consent=None, user=None, ecommerce=None):
    return (client, session, seq, T0 + dt.timedelta(seconds=seq), event, consent, user, ecommerce)


def log(spark):
    # Made-up browsers and users.
    rows = [
        push(1, "c1", "p1", "add_to_cart", ecommerce=ITEM),
        push(2, "c1", "p1", "consent_update", consent=True),
        push(3, "c1", "p1", "add_to_cart", ecommerce=ITEM),
        push(4, "c1", "p1", "user_login", user=("u1", "u1@example.com")),
        push(5, "c1", "p1", "add_to_cart", ecommerce=ITEM),
        push(6, "c1", "p1", "consent_update", consent=False),
        push(7, "c1", "p1", "purchase", ecommerce=ITEM),
        push(8, "c1", "p2", "add_to_cart", ecommerce="{truncated"),
        push(9, "c1", "p2", "consent_update", consent=None),
        push(10, "c1", "p2", "checkout", ecommerce=ITEM),
        push(11, "c1", "p3", "consent_update", consent=True),
        push(12, "c1", "p3", "checkout", ecommerce="{truncated"),
    ]
    rows.append(rows[4])  # exported twice
    return spark.createDataFrame(rows, schemas.DATALAYER_PUSHES)


def test_consent_and_identity(spark):
    consent = {r.seq: r.consent for r in tracking.consent_state(log(spark), block=4).collect()}
    assert [consent[s] for s in range(1, 13)] == [False, True, True, True, True, False, False,
                                                  False, False, False, True, True]
    ident = {r.seq: r.user_id for r in tracking.carry_identity(log(spark), block=4).collect()}
    assert [ident[s] for s in range(1, 13)] == [None, None, None] + ["u1"] * 9


def test_gate_with_and_without_login(spark):
    assert [r.seq for r in tracking.consent_gate(log(spark), True, block=4).orderBy("seq").collect()] == [5, 12]
    no_login = tracking.consent_gate(log(spark), False, block=4).orderBy("seq").collect()
    assert [r.seq for r in no_login] == [3, 5, 12]


def test_identity_clusters_follow_long_chains(spark):
    # A chain c0-u0-c1-u1-...; plus a separate pair.
    edges = []
    for i in range(12):
        edges.append((f"c{i:02d}", f"u{i:02d}"))
        edges.append((f"c{i + 1:02d}", f"u{i:02d}"))
    edges.append(("x", "zz"))
    df = spark.createDataFrame(edges, "client_id string, user_id string")
    got = {r.user_id: (r.cluster, r.users, r.clients) for r in identity_clusters(df).collect()}
    assert all(v == ("u00", 12, 13) for k, v in got.items() if k != "zz")
    assert got["zz"] == ("zz", 1, 1)


def test_audit_of_received_requests(spark):
    # Push 5 is the only one allowed; made-up requests add faults around it.
    good = tracking.replay_pushes(log(spark)).first().url
    urls = [good, good.replace("userId=u1", "userId=u2"), good.replace("&userId=u1", ""), "/other?eventType=add_to_cart",
            "/collect-pixel?eventType=purchase&sessionId=p1&userId=u1&payload=%7Bbroken"]

    def audit(urls):
        requests = spark.createDataFrame([(i, T0, url) for i, url in enumerate(urls)], schemas.HIT_LOG)
        return {tuple(r)[:2]: tuple(r)[2:] for r in tracking.audit_requests(log(spark), requests).collect()}

    cart, bought, checkout = ("p1", "add_to_cart"), ("p1", "purchase"), ("p3", "checkout")
    # (allowed, received, lost, repeated, forbidden)
    assert audit(urls + [good]) == {cart: (1, 4, 0, 1, 2), bought: (0, 1, 0, 0, 1), checkout: (1, 0, 1, 0, 0)}
    assert audit([]) == {cart: (1, 0, 1, 0, 0), checkout: (1, 0, 1, 0, 0)}
    # Spaces and the order of keys make no other JSON value.
    other = good[: good.index("&payload=")] + "&payload=" + '{ "ecommerce" : {"items":[ {"sku":"A"}]}}'.replace(" ", "%20").replace('"', "%22")
    assert audit([other])[cart] == (1, 1, 0, 0, 0)


@pytest.mark.parametrize("share", [1 << 18, 40])
def test_components_are_the_same_in_one_share_and_in_several(spark, monkeypatch, share):
    monkeypatch.setattr(identity_graph, "SHARE", share)
    edges = [(i, i + 3) for i in range(0, 150)] + [(500, 400), (7, 7)]
    got = {r.node: r.component for r in identity_graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: i % 3 for i in range(153)} | {400: 400, 500: 400}
