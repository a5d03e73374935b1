"""Margin reports, duplicate items and the check of loads on hand-made tables
with expected rows.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tillroll.plans.margins import menu_engineering, profit_bridge, shop_monthly_sales
from tillroll.plans.names import duplicate_menu_items
from tillroll.plans.reconciliation import load_reconciliation

ORDERS = "order_id bigint, menu_id bigint, sales_date date, quantity bigint"
MENU = "menu_id bigint, name string, price decimal(12,2), cogs decimal(12,2), effective_date date"


def menu(spark, *rows):
    return spark.createDataFrame([(i, n, D(p), D(c), date(y, 1, 1)) for i, n, p, c, y in rows], MENU)


def test_menu_engineering(spark):
    """Item 2 sits exactly on both lines; item 4 is only returned and item 5 has no price."""
    prices = menu(spark, (1, "a", 5, 4, 2020), (2, "b", 5, 3, 2020), (3, "c", 9, 2, 2020), (4, "d", 9, 2, 2020))
    day = date(2024, 3, 1)
    orders = spark.createDataFrame([(1, 1, day, 16), (1, 2, day, 7), (2, 3, day, 4), (3, 4, day, -1), (3, 5, day, 9),
                                    (4, 4, date(2024, 4, 1), 1)], ORDERS)
    got = {tuple(r)[1:3]: (r["units"], r["margin"], r["class"]) for r in menu_engineering(orders, prices).collect()}
    # In March 27 units of three items earn 58: 70% of the mean are 6.3 units, the average margin is 2.15.
    assert got == {(3, 1): (16, D(16), "plowhorse"), (3, 2): (7, D(14), "plowhorse"), (3, 3): (4, D(28), "puzzle"),
                   (4, 4): (1, D(7), "star")}
    even = spark.createDataFrame([(1, 1, day, 13), (1, 2, day, 7)], ORDERS)
    equal = menu(spark, (1, "a", 5, 3, 2020), (2, "b", 5, 3, 2020))
    assert {r["class"] for r in menu_engineering(even, equal).collect()} == {"star"}


def test_profit_bridge(spark):
    """Price and cost change for item 1; item 2 is dropped, item 3 added; effects are rounded half away from zero."""
    prices = menu(spark, (1, "a", "10.00", "4.00", 2022), (1, "a", "10.01", "5.00", 2024), (2, "b", 3, 1, 2022), (3, "c", 3, 1, 2022))
    orders = spark.createDataFrame([
        (1, 1, date(2023, 5, 1), 8), (2, 2, date(2023, 5, 2), 5), (3, 1, date(2024, 5, 9), 5), (4, 3, date(2024, 5, 9), 2),
        (5, 1, date(2024, 6, 1), 1)], ORDERS)
    got = sorted(map(tuple, profit_bridge(orders, prices).collect()))
    assert got == [(2024, 5, 1, D(48), D("25.05"), D(-18), D("0.05"), D(-5), D(0)),
                   (2024, 5, 2, D(10), D(0), D(0), D(0), D(0), D(-10)),
                   (2024, 5, 3, D(0), D(4), D(0), D(0), D(0), D(4))]
    # Two prices in one month: 3 units for 10.00 a year earlier, 2 and 4 units later: -3.333... and +3.333...
    thirds = menu(spark, (1, "a", "3.34", 0, 2022), (2, "b", "0.01", 0, 2022)).unionByName(
        spark.createDataFrame([(1, "a", D("3.33"), D(0), date(2023, 5, 2))], MENU))
    sold = spark.createDataFrame([(1, 1, date(2023, 5, 1), 1), (2, 1, date(2023, 5, 2), 2), (3, 1, date(2024, 5, 2), 2)], ORDERS)
    (row,) = profit_bridge(sold, thirds).collect()
    assert (row["volume_effect"], row["price_effect"], row["cost_effect"]) == (D("-3.33"), D("-0.01"), D(0))


def test_duplicate_menu_items(spark):
    """1, 2 and 3 are joined through names of 2; accents count, but not how they are written."""
    prices = menu(spark, (1, "Iced  Tea", 1, 1, 2020), (2, " iced\ttea ", 1, 1, 2020), (2, "Café", 1, 1, 2021),
                  (3, "CAFÉ", 1, 1, 2020), (4, "Cafe", 1, 1, 2020), (5, " ", 1, 1, 2020), (6, "\t", 1, 1, 2020))
    orders = spark.createDataFrame([(1, 2, date(2024, 1, 2), 3), (2, 2, date(2024, 1, 1), 1), (3, 4, date(2024, 1, 1), 1)], ORDERS)
    got = sorted(map(tuple, duplicate_menu_items(orders, prices).collect()))
    assert got == [(1, 1, 3, 0, None, None), (2, 1, 3, 4, date(2024, 1, 1), date(2024, 1, 2)), (3, 1, 3, 0, None, None)]


def test_load_reconciliation(spark):
    """Row 1 comes twice in two date forms, row 2 with two quantities, row 3 never; loads 1 and 2 share row 4."""
    rows = [(0, "1", "2024-01-02"), (1, "1", "2024-01-02"), (1, "1.0", "01/02/2024"), (2, "1", "2024-01-02"), (2, None, "2024-01-02"),
            (4, "1", "x"), (5, "1", None), (9, "1", None), (9, "1", None)]
    lines = spark.createDataFrame([(i, 7, 7, q, d) for i, q, d in rows],
                                  "row_index bigint, order_id bigint, menu_id bigint, quantity string, sales_date string")
    at = datetime(2024, 1, 3)
    loads = spark.createDataFrame([(1, 0, 4, at), (2, 4, 5, at), (3, 8, 7, at)],
                                  "load_id bigint, first_row bigint, last_row bigint, loaded_at timestamp_ntz")
    got = sorted(map(tuple, load_reconciliation(lines, loads).collect()), key=str)
    assert got == [(1, at, 5, 4, 1, 2, 1, 1), (2, at, 2, 2, 0, 0, 0, 1), (3, at, 0, 0, 0, 0, 0, 0), (None, None, 0, 1, 0, 1, 0, 0)]
    assert load_reconciliation(lines, loads.limit(0)).count() == 1
    assert load_reconciliation(lines.limit(0), loads).count() == 3


def test_shop_monthly_sales(spark):
    """A row repeated in one shop counts once, in another shop again; one file lies in no folder."""
    rows = [("x/shop-1/a.csv", 1, 1, 2, "2024-01-02"), ("x/shop-1/b.csv", 1, 1, 2, "2024-01-02"), ("x/shop-2/a.csv", 1, 1, 2, "2024-01-02"),
            ("x/shop-2/a.csv", 2, 1, 4, "01/03/2024"), ("c.csv", 3, 1, 0, "2024-02-01"), ("c.csv", 3, 2, 5, "2024-01-01"),
            ("c.csv", None, 1, 5, "2024-01-01")]
    lines = spark.createDataFrame(rows, "file_name string, order_id bigint, menu_id bigint, quantity bigint, sales_date string")
    got = sorted(map(tuple, shop_monthly_sales(lines, menu(spark, (1, "a", 10, 4, 2020))).collect()), key=str)
    assert got == [("shop-1", 2024, 1, 1, 2, D(20), D(12), pytest.approx(0.25)),
                   ("shop-2", 2024, 1, 2, 6, D(60), D(36), pytest.approx(0.75)), (None, 2024, 2, 1, 0, D(0), D(0), None)]
