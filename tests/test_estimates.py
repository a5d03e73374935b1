"""Sampling, sketches and the forecast, checked against their exact
counterparts and the stated error bounds on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll.jobs.common import clean_inputs
from tillroll.plans import orders


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    i = clean_inputs(spark, os.path.join(data_root, "sf0.01"))
    return i, i.order_clean.checkpoint(eager=True)


def test_stratified_sample_takes_whole_orders_within_bounds(inputs):
    _, oc = inputs
    sample = orders.stratified_order_sample(oc)
    picked = sample.select("order_id").distinct()
    all_lines = oc.join(picked, "order_id", "left_semi").count()
    assert sample.count() == all_lines
    firsts = oc.groupBy("order_id").agg(F.min("sales_date").alias("d"))
    strata = firsts.groupBy(F.year("d").alias("y"), F.month("d").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    chosen = {(r["year"], r["month"]): r["k"] for r in
              sample.groupBy("year", "month").agg(F.countDistinct("order_id").alias("k")).collect()}
    for r in strata.collect():
        k = chosen.get((r["y"], r["m"]), 0)
        assert abs(k - 0.01 * r["n"]) <= 3 * math.sqrt(0.0099 * r["n"]) + 1
    assert sorted(sample.collect()) == sorted(orders.stratified_order_sample(oc).collect())


def test_approx_distinct_orders_within_error(inputs):
    _, oc = inputs
    exact = {r["sales_date"]: r["n"] for r in oc.groupBy("sales_date").agg(
        F.countDistinct("order_id").alias("n")).collect()}
    for r in orders.approx_distinct_orders_per_day(oc).collect():
        n = exact[r["sales_date"]]
        assert abs(r["approx_orders"] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters(inputs):
    _, oc = inputs
    n = oc.count()
    exact = {r["menu_id"]: r["c"] for r in oc.groupBy("menu_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["menu_id"]: r for r in orders.heavy_hitter_items(oc).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    for m, r in got.items():
        assert exact[m] >= 0.005 * n
        assert abs(r["approx_lines"] - exact[m]) <= 0.001 * n


def test_approx_quantiles_rank_rule(inputs):
    i, oc = inputs
    baskets = orders.order_basket_stats(oc, i.menu_clean)
    values = baskets.where(F.col("order_value").isNotNull()).select(
        F.year("first_date").alias("year"), F.col("order_value").cast("double").alias("v"))
    by_year: dict[int, list[float]] = {}
    for r in values.collect():
        by_year.setdefault(r["year"], []).append(r["v"])
    for r in orders.approx_order_value_quantiles(baskets).collect():
        vals = sorted(by_year[r["year"]])
        n = len(vals)
        assert r["orders"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [k + 1 for k, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
