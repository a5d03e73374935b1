"""Top-k search against all inner products of small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tillroll.llm import vector_search
from tillroll.llm.vector_search import exact_scores, quantised, segment_statistics, top_matches


def _vectors():
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(19)]) for i in range(700)]
    rows += [(1000 + i, rows[100][1]) for i in range(40)]
    rows += [(2000 + i, [0.5, -0.25, i / 8]) for i in range(4)]
    return rows + [(3000, None), (3100, [0.1, None]), (3200, [float("nan")] * 19), (3300, [float("inf")] * 19),
                   (3400, []), (3500, [2.0 ** 40] * 19), (None, [0.0] * 19)]


def _expected(rows, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in usable if i % 100 == 0):
        hits = sorted((-min(max(sum(a * b for a, b in zip(usable[q], v)), -2 ** 63), 2 ** 63 - 1), i)
                      for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(hits[:k])}
    return out


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rows = _vectors()
    table = quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3))
    got = [tuple(r) for r in top_matches(table.where("id % 100 = 0"), table, 10).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 10)


def test_statistics_bound_the_inner_product():
    rng = np.random.default_rng(1)
    q, x = rng.integers(-900, 900, (20, 21)).astype(float), rng.integers(-900, 900, (30, 21)).astype(float)
    before = np.inf
    for segments in (1, 3, 21):
        bound = segment_statistics(q, segments) @ segment_statistics(x, segments).T
        assert (bound >= exact_scores(q, x) - 1e-6).all() and (bound <= before + 1e-6).all()
        before = bound


def test_empty_table(spark):
    none = quantised(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert top_matches(none, none).count() == 0
