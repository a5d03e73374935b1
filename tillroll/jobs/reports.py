"""Runnable report jobs: each takes a session and the folder of raw tables
and returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.common import (clean_inputs, materialized_aggregate, raw_menu, raw_orders,
                                  raw_promotions)
from tillroll.plans import (audits, baskets, budgets, cleaning, gaps, late_lines, margins, marts, models, names, orders,
                            reconciliation, reports)
from tillroll.session import write_through
from tillroll.sources.tables import read_source
from tillroll.sources.warehouse import Warehouse


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_sales(materialized_aggregate(clean_inputs(spark, data_dir)))


def _priced_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines counted per date, item and quantity, with prices; the
    promotions; and the counted lines themselves."""
    inputs = clean_inputs(spark, data_dir)
    sold = marts.sold_lines(inputs.order_clean)
    return marts.priced_order_lines(sold, inputs.menu_clean), inputs.promotion_clean, sold


def run_margin_by_item_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gross and net margin per item."""
    return reports.margin_by_item_month(_daily(spark, data_dir))


def run_monthly_item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's share of the month's sales."""
    return reports.monthly_item_share(_daily(spark, data_dir))


def run_top_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling items per month."""
    return reports.top_items_by_month(_daily(spark, data_dir))


def run_rolling_7day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day sales and quantity per item."""
    return reports.rolling_7day_sales(_daily(spark, data_dir))


def run_year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly item sales against the same month a year earlier."""
    return reports.year_over_year_monthly(_daily(spark, data_dir))


def run_week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly item sales against the week before."""
    return reports.week_over_week_growth(_daily(spark, data_dir))


def run_ytd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date running totals per item."""
    return reports.ytd_sales(_daily(spark, data_dir))


def run_abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto classes of items by share of sales."""
    return reports.abc_classification(_daily(spark, data_dir))


def run_weekday_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, sales by day of week as seven columns."""
    return reports.weekday_sales_pivot(_daily(spark, data_dir))


def run_sales_rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rolled up by year, month and item with subtotals."""
    return reports.sales_rollup_cube(_daily(spark, data_dir))


def run_reconciled_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals that add up exactly to the daily mart."""
    return reports.reconciled_weekly_sales(_daily(spark, data_dir))


def run_sales_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust anomaly scores of item-day quantities."""
    return reports.sales_anomaly_flags(_daily(spark, data_dir))


def run_promotion_discount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount granted per day and promotion."""
    return reports.promotion_discount_by_day(*_priced_sales(spark, data_dir))


def run_discount_cap_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each promotion's cap bound."""
    return reports.discount_cap_hits(*_priced_sales(spark, data_dir))


def run_mart_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laws tying the three marts together."""
    inputs = clean_inputs(spark, data_dir)
    agg = materialized_aggregate(inputs)
    daily = marts.daily_sales(agg).checkpoint(eager=True)
    weekly = marts.weekly_sales(agg, inputs.promotion_clean).checkpoint(eager=True)
    mtd = marts.mtd_sales(agg).checkpoint(eager=True)
    return reports.mart_consistency_check(daily, weekly, mtd)


def run_latest_price_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart with only the price version in force per line."""
    i = clean_inputs(spark, data_dir)
    return marts.latest_price_daily_sales(i.order_clean, i.menu_clean, i.promotion_clean)


def run_best_promotion_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart with only the best promotion per line."""
    i = clean_inputs(spark, data_dir)
    return marts.best_promotion_daily_sales(i.order_clean, i.menu_clean, i.promotion_clean)


def run_first_last_sale_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale per item and whether it sold unpriced."""
    i = clean_inputs(spark, data_dir)
    return orders.first_last_sale_per_item(i.order_clean, i.menu_clean)


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    i = clean_inputs(spark, data_dir)
    return orders.order_basket_stats(i.order_clean, i.menu_clean)


def run_order_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order lines, items, units and value."""
    return _baskets(spark, data_dir)


def run_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact order-value percentiles per year."""
    return orders.order_value_percentiles(_baskets(spark, data_dir))


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based order-value percentiles per year."""
    return orders.approx_order_value_quantiles(_baskets(spark, data_dir))


def run_approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders per day."""
    return orders.approx_distinct_orders_per_day(clean_inputs(spark, data_dir).order_clean)


def run_heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items on at least 1% of clean lines."""
    return orders.heavy_hitter_items(clean_inputs(spark, data_dir).order_clean)


def run_stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% sample of whole orders, stratified by month."""
    return orders.stratified_order_sample(clean_inputs(spark, data_dir).order_clean)


def run_weekday_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and weekday, units against the average day."""
    return orders.weekday_seasonality_index(clean_inputs(spark, data_dir).order_clean)


def run_full_calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar of the sales range."""
    return orders.full_calendar_dimension(clean_inputs(spark, data_dir).order_clean)


def run_late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that arrived over a week behind later-dated lines."""
    return orders.late_order_lines(raw_orders(spark, data_dir))


def run_sales_date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the date text forms in the raw export."""
    return orders.sales_date_forms(raw_orders(spark, data_dir))


def run_data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw column."""
    return orders.data_quality_profile({
        "order_lines": raw_orders(spark, data_dir),
        "menu_prices": raw_menu(spark, data_dir),
        "promotion_sheet": raw_promotions(spark, data_dir)})


def run_quarantine_bad_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows cleaning discards, with reasons, to a quarantine table,
    clean the kept rows into order_clean, and return the quarantine."""
    flagged = write_through(orders.flag_bad_order_rows(raw_orders(spark, data_dir)), "flagged-order-rows")
    bad = flagged.where(flagged["reason"].isNotNull())
    kept = flagged.where(flagged["reason"].isNull()).drop("reason")
    tables = {"order_quarantine": bad, "order_clean": cleaning.clean_orders(kept, sort=False)}
    return Warehouse(spark).replace("staging", tables)["order_quarantine"]


def run_order_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lost or multiplied at each step."""
    i = clean_inputs(spark, data_dir)
    return orders.order_line_audit(raw_orders(spark, data_dir), i.order_clean, i.menu_clean, i.promotion_clean)


def run_menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu versions as validity ranges."""
    return orders.menu_price_history(clean_inputs(spark, data_dir).menu_clean)


def run_price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units four weeks before and after each price change."""
    i = clean_inputs(spark, data_dir)
    return orders.price_change_impact(i.menu_clean, i.order_clean)


def run_promotion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active promotions per day."""
    return orders.promotion_calendar(clean_inputs(spark, data_dir).promotion_clean)


def run_promotion_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping promotions."""
    return orders.promotion_overlap_report(clean_inputs(spark, data_dir).promotion_clean)


def run_promotion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day sales during each promotion against the four weeks before."""
    i = clean_inputs(spark, data_dir)
    return orders.promotion_effectiveness(i.order_clean, i.menu_clean, i.promotion_clean)


def run_item_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items bought in the same order, with support, confidence and lift."""
    return baskets.item_pair_cooccurrence(clean_inputs(spark, data_dir).order_clean)


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sets in at least half a percent of baskets."""
    return baskets.frequent_itemsets(clean_inputs(spark, data_dir).order_clean)


def run_co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of items linked by strong co-purchase."""
    return baskets.co_purchase_components(clean_inputs(spark, data_dir).order_clean)


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, slope of log weekly units on log price."""
    i = clean_inputs(spark, data_dir)
    return models.price_elasticity(i.order_clean, i.menu_clean)


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units of busy items for the 28 days after the training data."""
    return models.demand_forecast(clean_inputs(spark, data_dir).order_clean.checkpoint(eager=True))


def run_item_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items clustered by weekday and month sales profile."""
    return models.item_clustering(clean_inputs(spark, data_dir).order_clean)


def run_promotion_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra daily units per promotion and item, controlling for trend,
    weekday and price."""
    i = clean_inputs(spark, data_dir)
    return models.promotion_uplift_model(i.order_clean, i.menu_clean, i.promotion_clean)


def run_menu_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines the marts drop for want of a price, per item and month."""
    i = clean_inputs(spark, data_dir)
    return audits.menu_price_gaps(i.order_clean, i.menu_clean)


def run_promotion_stacking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how far overlapping promotions inflate counted quantity and sales."""
    i = clean_inputs(spark, data_dir)
    return audits.promotion_stacking_impact(i.order_clean, i.menu_clean, i.promotion_clean)


def run_promotion_budget_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each promotion would have cost a year earlier, and what it cost."""
    i = clean_inputs(spark, data_dir)
    return budgets.promotion_budget_replay(i.order_clean, i.menu_clean, i.promotion_clean)


def run_sales_gap_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of days on which an item didn't sell."""
    return gaps.sales_gap_periods(clean_inputs(spark, data_dir).order_clean)


def run_menu_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of each item's name in the price list and its edits."""
    return names.menu_name_drift(raw_menu(spark, data_dir), read_source(spark, data_dir, "menu_edits"))


def run_late_line_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much late order lines changed each month's marts, per refresh."""
    i = clean_inputs(spark, data_dir)
    return late_lines.late_line_mart_drift(raw_orders(spark, data_dir), read_source(spark, data_dir, "order_loads"),
                                           i.menu_clean, i.promotion_clean)


def run_menu_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's items by popularity and unit margin."""
    i = clean_inputs(spark, data_dir)
    return margins.menu_engineering(i.order_clean, i.menu_clean)


def run_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved each item's monthly gross profit against a year earlier."""
    i = clean_inputs(spark, data_dir)
    return margins.profit_bridge(i.order_clean, i.menu_clean)


def run_duplicate_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items kept under several ids."""
    i = clean_inputs(spark, data_dir)
    return names.duplicate_menu_items(i.order_clean, i.menu_clean)


def run_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load of the order table against the rows that arrived."""
    return reconciliation.load_reconciliation(raw_orders(spark, data_dir), read_source(spark, data_dir, "order_loads"))
