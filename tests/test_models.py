"""Demand models on small made-up series with known answers, and frequent
item sets against brute force on real baskets."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import numpy as np

from tillroll.jobs.common import clean_inputs
from tillroll.plans import baskets

START = dt.date(2023, 1, 2)


def test_frequent_itemsets_on_real_baskets(spark, small_dir):
    oc = clean_inputs(spark, small_dir).order_clean
    sets = [set(r["items"]) for r in baskets.baskets(oc).collect()]
    n = len(sets)
    counts = Counter()
    for s in sets:
        for size in range(1, min(len(s), 3) + 1):
            counts.update(itertools.combinations(sorted(s), size))
    expected = {k: v for k, v in counts.items() if v >= 0.005 * n}
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_itemsets(oc).collect()}
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    assert os.path.basename(small_dir) == "sf0.001"
    assert all(r <= n for r in got.values())
