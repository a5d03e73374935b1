"""Connected components against a plain union-find on small made-up graphs."""

from __future__ import annotations

import random

from tillroll.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _got(spark, edges):
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    rows = connected_components(df, "a", "b").collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


def test_long_chain_settles(spark):
    ids = list(range(150))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    assert set(_got(spark, edges).values()) == {0}


def test_random_graph_star_loop_and_nulls(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    edges += [(1000, x) for x in range(1001, 1100)] + [(5000, 5000), (-7, -9), (-7, -9)]
    assert _got(spark, edges + [(None, 3), (4, None)]) == _expected(edges)


def test_empty_edges(spark):
    assert _got(spark, []) == {}
