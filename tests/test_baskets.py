"""Basket analyses against brute-force counts on small made-up orders."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

from tillroll.plans.baskets import frequent_itemsets, item_families, item_pair_cooccurrence

# (order_id, menu_id, day, quantity): order 3 buys item 1 on two dates,
# order 4 has only a refund line, order 5 a zero line next to a real one.
LINES = [
    (1, 1, 1, 2), (1, 2, 1, 1), (1, 3, 1, 1),
    (2, 1, 2, 1), (2, 2, 2, 3),
    (3, 1, 3, 1), (3, 1, 4, 1), (3, 3, 3, 2),
    (4, 2, 5, -1),
    (5, 2, 6, 0), (5, 3, 6, 1),
    (6, 1, 7, 1), (6, 2, 7, 1), (6, 3, 7, 1), (6, 4, 7, 1),
]


def _order_clean(spark):
    rows = [(o, m, dt.date(2024, 1, d), q) for o, m, d, q in LINES]
    return spark.createDataFrame(rows, "order_id bigint, menu_id bigint, sales_date date, quantity bigint")


def _baskets():
    b: dict[int, set[int]] = {}
    for o, m, _, q in LINES:
        if q > 0:
            b.setdefault(o, set()).add(m)
    return list(b.values())


def test_pairs_match_brute_force(spark):
    baskets = _baskets()
    n = len(baskets)
    items = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    got = {(r["item_a"], r["item_b"]): r for r in item_pair_cooccurrence(_order_clean(spark)).collect()}
    assert set(got) == set(pairs)
    for (a, b), together in pairs.items():
        r = got[(a, b)]
        assert r["together"] == together
        assert abs(r["support"] - together / n) < 1e-12
        assert abs(r["confidence_a_b"] - together / items[a]) < 1e-12
        assert abs(r["lift"] - together * n / (items[a] * items[b])) < 1e-12


def test_frequent_itemsets_match_brute_force(spark):
    baskets = _baskets()
    n = len(baskets)
    expected = {}
    universe = sorted({i for b in baskets for i in b})
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            k = sum(1 for b in baskets if set(combo) <= b)
            if k >= 0.4 * n:
                expected[combo] = k
    got = {tuple(r["items"]): r for r in frequent_itemsets(_order_clean(spark), 0.4).collect()}
    assert {k: r["baskets"] for k, r in got.items()} == expected
    assert all(r["size"] == len(k) and abs(r["support"] - r["baskets"] / n) < 1e-12 for k, r in got.items())


def test_item_families(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (9, 12), (20, 21), (7, 7)], "item_a bigint, item_b bigint")
    got = {r["menu_id"]: r["component_id"] for r in item_families(edges).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 12: 3, 20: 20, 21: 20, 7: 7}


def test_long_chain_of_items_is_one_family(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 150)], "item_a bigint, item_b bigint")
    got = {r["menu_id"]: r["component_id"] for r in item_families(edges).collect()}
    assert got == dict.fromkeys(range(1, 151), 1)
