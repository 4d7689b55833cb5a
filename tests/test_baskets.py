"""basket_pairs on hand-made purchases against pairs counted in Python."""

import itertools
import json
from collections import Counter

from pixelflow.operators.analytics import basket_pairs


def test_pairs_match_python_count(spark):
    # Made-up purchases: repeated SKUs, an item without a SKU, a one-item
    # basket, a numeric SKU, a non-purchase and a payload that is not JSON.
    baskets = [
        ["a", "b", "c", "d", "e", "f"],
        ["b", "a", "a", None, "c"],
        ["z"],
        ["c", "a", 7],
        [],
    ]
    rows = [("purchase", json.dumps({"ecommerce": {"items": [{"sku": s} for s in b]}})) for b in baskets]
    rows += [("add_to_cart", json.dumps({"ecommerce": {"items": [{"sku": "a"}, {"sku": "b"}]}})),
             ("purchase", "{not json")]
    df = spark.createDataFrame(rows, "event_type string, payload string")
    expected = Counter()
    with_sku = 0
    for b in baskets:
        skus = sorted({str(s) for s in b if s is not None})
        with_sku += bool(skus)
        expected.update(itertools.combinations(skus, 2))
    got = {(r["sku_a"], r["sku_b"]): (r["together"], r["support"]) for r in basket_pairs(df, 1).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(expected)
    assert all(abs(v[1] - v[0] / with_sku) < 1e-12 for v in got.values())
