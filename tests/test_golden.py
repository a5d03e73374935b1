"""The hand-worked example: cleaning, the calendar and the three marts."""

from __future__ import annotations

from fixtures import (DAILY_SALES, MTD_SALES, ORDER_CLEAN, PERIOD_CLEAN, WEEKLY_SALES, as_text,
                      raw_tables)
from tillroll.plans import cleaning, marts


def _clean(spark):
    orders, menu, promotions = raw_tables(spark)
    return (cleaning.clean_orders(orders), cleaning.clean_menu(menu),
            cleaning.clean_promotions(promotions))


def test_order_clean(spark):
    order_clean, _, _ = _clean(spark)
    assert order_clean.columns == ["order_id", "menu_id", "sales_date", "quantity"]
    assert as_text(order_clean.collect()) == ORDER_CLEAN


def test_menu_and_promotion_clean(spark):
    _, menu_clean, promotion_clean = _clean(spark)
    assert menu_clean.columns == ["menu_id", "name", "price", "cogs", "effective_date"]
    assert sorted(as_text(menu_clean.collect())) == [
        (1, "Latte", "100", "40", "2023-12-01"), (1, "Latte", "120", "50", "2024-02-01"),
        (2, "Tea", "50", "20", "2023-12-01"), (3, "Cake", "80", "30", "2024-03-01")]
    assert sorted(r["id"] for r in promotion_clean.collect()) == [1, 2, 3]


def test_period_clean(spark):
    order_clean, _, _ = _clean(spark)
    period = cleaning.period_dimension(order_clean).orderBy("sales_date")
    assert dict(period.dtypes)["week"] == "string"
    assert as_text(period.collect()) == PERIOD_CLEAN


def test_daily_sales(spark):
    agg = marts.build_daily_item_aggregate(*_clean(spark))
    daily = marts.daily_sales(agg).orderBy("sales_id")
    assert as_text(daily.collect()) == DAILY_SALES


def test_weekly_sales(spark):
    order_clean, menu_clean, promotion_clean = _clean(spark)
    agg = marts.build_daily_item_aggregate(order_clean, menu_clean, promotion_clean)
    weekly = marts.weekly_sales(agg, promotion_clean).orderBy("weekly_sales_id")
    assert as_text(weekly.collect()) == WEEKLY_SALES


def test_mtd_sales(spark):
    agg = marts.build_daily_item_aggregate(*_clean(spark))
    mtd = marts.mtd_sales(agg).orderBy("month_to_date_sales_id")
    assert as_text(mtd.collect()) == MTD_SALES


def test_no_promotions(spark):
    order_clean, menu_clean, promotion_clean = _clean(spark)
    none = promotion_clean.limit(0)
    agg = marts.build_daily_item_aggregate(order_clean, menu_clean, none)
    daily = marts.daily_sales(agg).collect()
    assert {float(r["discount_value"]) for r in daily} == {0.0}
    weekly = marts.weekly_sales(agg, none).collect()
    assert all(r["weekly_discount"] is None and r["weekly_profit"] is None for r in weekly)


def test_no_orders(spark):
    order_clean, menu_clean, promotion_clean = _clean(spark)
    agg = marts.build_daily_item_aggregate(order_clean.limit(0), menu_clean, promotion_clean)
    daily = marts.daily_sales(agg)
    assert daily.count() == 0
    assert daily.columns == ["sales_id", "sales_date", "menu_id", "daily_quantity", "daily_sales",
                             "daily_cogs", "discount_value", "daily_profit"]
    assert marts.mtd_sales(agg).count() == 0
