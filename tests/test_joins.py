"""Promotions matched to dates: every range form, and plans that hold at size."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fixtures import DAILY_SALES, as_text, raw_tables
from pyspark.sql import functions as F

from tillroll.functions.money import capped_discount
from tillroll.operators.joins import join_active_promotions, join_promotion_totals
from tillroll.plans import cleaning, marts, orders

D = dt.date
#: Made-up promotions: within a year, over new year, open-ended, reversed,
#: and two that are equal.
PROMOTIONS = [
    (1, D(2023, 3, 1), D(2023, 3, 5)), (2, D(2022, 12, 30), D(2023, 1, 2)), (3, D(2023, 3, 4), D(9999, 12, 31)),
    (4, D(2023, 3, 9), D(2023, 3, 1)), (5, D(2023, 3, 5), D(2023, 3, 5)), (5, D(2023, 3, 5), D(2023, 3, 5)),
]


@pytest.fixture()
def promotions(spark):
    rows = [(i, a, b, Decimal("0.1"), Decimal(i)) for i, a, b in PROMOTIONS]
    return spark.createDataFrame(rows, "id bigint, start_date date, end_date date, disc_value decimal(12,4), "
                                       "max_disc decimal(12,2)")


def test_active_promotions_match_brute_force(spark, promotions):
    days = [D(2022, 12, 29) + dt.timedelta(days=n) for n in range(80)] + [None]
    lines = spark.createDataFrame([(n, d) for n, d in enumerate(days)], "line int, sales_date date")
    got = sorted((r.line, r.promotion_id or 0) for r in join_active_promotions(lines, promotions).collect())
    expected = []
    for n, d in enumerate(days):
        ids = [i for i, a, b in PROMOTIONS if d is not None and a <= d <= b]
        expected += [(n, i) for i in ids or [0]]
    assert got == sorted(expected)


def test_open_ended_promotion_needs_no_nested_loop(spark, promotions):
    lines = spark.range(10).selectExpr("id", "date_add(DATE'2023-03-01', int(id)) AS sales_date")
    plan = join_active_promotions(lines, promotions)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_overlaps_match_brute_force(promotions):
    got = sorted((r.id_a, r.id_b, r.overlap_start, r.overlap_end)
                 for r in orders.promotion_overlap_report(promotions).collect())
    valid = [p for p in PROMOTIONS if p[1] <= p[2]]
    pairs = [(p, q) for n, p in enumerate(valid) for q in valid[n + 1:]]
    expected = [(p[0], q[0], max(p[1], q[1]), min(p[2], q[2])) for p, q in pairs if max(p[1], q[1]) <= min(p[2], q[2])]
    assert got == sorted(expected)


def test_marts_agree_without_broadcasts(spark):
    raw_orders, menu, sheet = raw_tables(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        agg = marts.build_daily_item_aggregate(cleaning.clean_orders(raw_orders), cleaning.clean_menu(menu),
                                               cleaning.clean_promotions(sheet))
        assert "BroadcastHashJoin" not in agg._jdf.queryExecution().executedPlan().toString()
        assert as_text(marts.daily_sales(agg).orderBy("sales_id").collect()) == DAILY_SALES
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_promotion_totals_equal_the_sum_over_copies(spark):
    """Made-up promotions whose caps bind at, just below and just above some
    amounts; one rate is zero and one is negative."""
    lines = spark.sql("""SELECT id AS line, date_add(date'2024-01-01', CAST(id % 3 AS int)) AS sales_date,
                                CAST((id - 40) * 1.37 AS decimal(38,2)) AS line_sales FROM range(300)""")
    promotions = spark.sql("""SELECT id, date'2024-01-01' AS start_date, date_add(date'2024-01-01', CAST(id % 2 AS int)) AS end_date,
                                     CAST((id - 2) * 0.0730 AS decimal(12,4)) AS disc_value,
                                     CAST((id * 7 % 11 - 1) * 1.37 AS decimal(12,2)) AS max_disc FROM range(1, 40)""")
    copies = join_active_promotions(lines, promotions)
    discount = capped_discount(F.col("line_sales"), F.col("disc_value"), F.col("max_disc"))
    expected = copies.groupBy("line").agg(F.count(F.lit(1)), F.max("promotion_id"), F.sum(discount).cast("decimal(38,6)"))
    got = join_promotion_totals(lines, promotions)
    assert sorted(got.select("line", "copies", "promotion_id", "line_discount").collect()) == sorted(expected.collect())
