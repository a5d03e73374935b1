"""Sales gaps, name spellings and promotion budgets on hand-made tables with
expected rows.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tillroll.operators.checks import check_outputs
from tillroll.plans.budgets import promotion_budget_replay
from tillroll.plans.gaps import sales_gap_periods
from tillroll.plans.names import menu_name_drift
from tillroll.sources.tables import preview_table

ORDERS = "order_id bigint, menu_id bigint, sales_date string, quantity bigint"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS).selectExpr("order_id", "menu_id", "date(sales_date) sales_date", "quantity")


def test_sales_gap_periods(spark):
    """Item 1 misses two trading days and a closed one, item 2 stops selling, item 3 only has a refund."""
    rows = [(1, 1, "2024-03-01", 14), (2, 1, "2024-03-05", 1), (3, 2, "2024-03-01", 28), (4, 2, "2024-03-02", 28),
            (5, 2, "2024-03-04", 28), (6, 1, "2024-03-06", 1), (7, 3, "2024-03-02", -1), (8, 1, "2024-03-04", 0)]
    got = sorted(map(tuple, sales_gap_periods(orders(spark, rows)).collect()))
    assert got == [(1, date(2024, 3, 2), date(2024, 3, 4), 3, False, 1, pytest.approx(1.0)),
                   (2, date(2024, 3, 3), date(2024, 3, 3), 1, False, 1, 0.0),
                   (2, date(2024, 3, 5), date(2024, 3, 6), 2, True, 0, pytest.approx(6.0))]
    assert sales_gap_periods(orders(spark, rows[-1:])).isEmpty()


def test_menu_name_drift(spark):
    """A tab, a no-break space and an accent written as two characters."""
    names = ["Tea", "Tea\t", " Tea", "TEA", "Café", "Café"]
    rows = [(1, n, 1, 1, date(2024, 1, 1 + (n == "TEA"))) for n in names]
    schema = "menu_id bigint, _name string, price int, cogs int, effective_date date"
    got = {r["name"]: tuple(r)[3:] for r in menu_name_drift(
        spark.createDataFrame(rows[:3] + rows[:1], schema), spark.createDataFrame(rows[3:] + [(1, None, 1, 1, None)], schema)).collect()}
    day = [date(2024, 1, 1)]
    assert got == {"Tea": (1, False, False, True, 1, day), "Tea\t": (1, True, False, False, 1, day),
                   " Tea": (1, True, True, False, 1, day), "TEA": (1, False, False, True, 0, []),
                   "Café": (1, False, True, False, 0, []), "Café": (1, False, True, False, 0, [])}


def test_promotion_budget_replay(spark):
    """A repeated promotion, a reversed one and one without sales a year earlier."""
    rows = [(1, 1, "2023-03-03", 2), (2, 1, "2023-03-03", 20), (3, 1, "2024-03-01", 1), (4, 9, "2024-03-01", 5)]
    menu = spark.sql("SELECT 1L menu_id, 'a' name, 10.00BD price, 1.00BD cogs, date'2020-01-01' effective_date")
    promotions = spark.sql("""SELECT id, date(s) start_date, date(e) end_date, 0.5000BD disc_value, 15.00BD max_disc FROM VALUES
        (1L, '2024-03-01', '2024-03-02'), (1L, '2024-03-01', '2024-03-02'), (2L, '2024-03-02', '2024-03-01'),
        (3L, '2023-03-03', '2023-03-03') AS t(id, s, e)""")
    got = sorted(((r[0], *r[3:]) for r in promotion_budget_replay(orders(spark, rows), menu, promotions).collect()), key=str)
    one = (1, Decimal(220), Decimal(25), Decimal(10), Decimal(5))
    assert got == [one, one, (3, None, None, Decimal(220), Decimal(25))]


def test_check_output_and_preview(spark):
    """A NULL and a repeated key, and fewer rows than asked for."""
    table = spark.createDataFrame([(2, "b"), (1, None), (2, "c")], "id int, v string")
    summary = check_outputs({"t": (table, ["id"])}).first().asDict()
    assert summary["table_name"] == "t" and 3 in summary.values()
    assert [r["id"] for r in preview_table(table, 10, "id").collect()] == [1, 2, 2]
    assert preview_table(table, 1, "id").collect() == [(1, None)]
