"""Recommendations against a plain count over made-up users."""

import json
import math
import random
from collections import defaultdict

import pytest

from pixelflow.operators.recommend import best_products, product_recommendations


def events(spark, rows):
    shaped = [(i, kind, user, payload if isinstance(payload, str) else json.dumps({"ecommerce": {"items": [{"sku": s} for s in payload]}}))
              for i, (kind, user, payload) in enumerate(rows)]
    return spark.createDataFrame(shaped, "raw_event_id long, event_type string, user_id string, payload string")


def expected(chosen, k):
    users = defaultdict(set)
    for user, skus in chosen.items():
        for sku in skus:
            users[sku].add(user)
    out = {}
    for user, skus in chosen.items():
        scores = {}
        for other in users.keys() - skus:
            score = math.fsum(len(users[sku] & users[other]) / math.sqrt(len(users[sku]) * len(users[other])) for sku in skus)
            if score:
                scores[other] = round(score, 6)
        for rank, sku in enumerate(sorted(scores, key=lambda s: (-scores[s], s))[:k], 1):
            out[user, rank] = sku, pytest.approx(scores[sku], abs=1.1e-6)
    return out


@pytest.mark.parametrize("block", [3, 1000])
def test_recommendations_equal_a_plain_count(spark, block):
    rng = random.Random(5)
    skus = [f"p{i:02d}" for i in range(24)]
    # u0 has almost everything; many users share one set; ids differ in case only.
    chosen = {"u0": set(skus[:20]), "U0": {"p01"}} | {f"same{i}": {"p02", "p21"} for i in range(30)}
    chosen |= {f"u{i}": set(rng.sample(skus, rng.randint(1, 5))) for i in range(1, 40)}
    rows = [(rng.choice(["add_to_cart", "purchase"]), user, [sku]) for user, held in chosen.items() for sku in sorted(held)]
    got = product_recommendations(events(spark, rows + rows[:50]), 4, block).collect()
    assert {(r.user_id, r["rank"]): (r.sku, r.score) for r in got} == expected(chosen, 4)


def test_what_is_no_choice_counts_for_nothing(spark):
    rows = [
        ("purchase", "a", ["x", "y"]), ("purchase", "b", ["x", None]), ("purchase", "c", ["alone"]),
        ("checkout", "b", ["y"]), ("purchase", None, ["x", "z"]), ("purchase", "", ["x", "z"]), ("purchase", "undefined", ["x", "z"]),
        ("purchase", "b", "{not json"), ("purchase", "b", '{"ecommerce": {"items": "x"}}'),
    ]
    assert [tuple(r) for r in product_recommendations(events(spark, rows)).collect()] == [("b", 1, "y", 0.707107)]
    assert product_recommendations(events(spark, rows[2:4])).count() == 0
    assert product_recommendations(events(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("sets_at_once, similarities_at_once, parts", [(1000, 10_000, 1), (7, 10_000, 1), (7, 300, 3)])
def test_only_the_best_products_leave_a_task(spark, sets_at_once, similarities_at_once, parts):
    rng = random.Random(6)
    skus = [f"p{i:02d}" for i in range(30)]
    near = {(a, b): rng.choice([0.5, 0.25, 0.125]) for a in skus for b in skus if a != b}
    sets = {f"s{i}": sorted(rng.sample(skus, rng.randint(1, 6))) for i in range(50)} | {"none": ["unknown"]}
    similar = spark.createDataFrame([(a, b, s) for (a, b), s in near.items()], "sku string, other string, similarity double")
    asked = spark.createDataFrame(list(sets.items()), "set string, skus array<string>")
    got = [tuple(r) for r in best_products(asked, similar, 3, sets_at_once, similarities_at_once).collect()]
    assert len(got) <= 3 * parts * len(sets)
    for name, held in sets.items():
        scores = {b: sum(near.get((a, b), 0) for a in held) for b in skus if b not in held}
        best = sorted(((name, b, s) for b, s in scores.items() if s), key=lambda r: (-r[2], r[1]))[:3]
        assert sorted((r for r in got if r[0] == name), key=lambda r: (-r[2], r[1]))[:3] == best
