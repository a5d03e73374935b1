"""Runnable jobs for cleaning, staging and the three marts.

Each ``run_*`` function takes a session and the folder holding the raw
tables (``order_lines``, ``menu_prices``, ``promotion_sheet`` as Parquet),
replaces the warehouse table it is responsible for, and returns that table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import week_start
from tillroll.jobs.common import clean_inputs, materialized_aggregate, raw_orders
from tillroll.plans import cleaning, marts
from tillroll.session import checkpoint_root
from tillroll.sources.warehouse import Warehouse


def _replace(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    return Warehouse(spark).replace(layer, {name: df})[name]


def run_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order_lines into the staged order_clean table, sorted by key."""
    out = cleaning.clean_orders(raw_orders(spark, data_dir), sort=False)
    staged = _replace(spark, out, "staging", "order_clean")
    return staged.orderBy(*cleaning.ORDER_KEY)


def run_clean_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean menu_prices into the staged menu_clean table."""
    out = clean_inputs(spark, data_dir).menu_clean
    return _replace(spark, out, "staging", "menu_clean")


def run_clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean promotion_sheet into the staged promotion_clean table."""
    out = clean_inputs(spark, data_dir).promotion_clean
    return _replace(spark, out, "staging", "promotion_clean")


def run_period_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage period_clean: every observed sales date with week and month."""
    out = cleaning.period_dimension(clean_inputs(spark, data_dir).order_clean)
    return _replace(spark, out, "staging", "period_clean")


def run_priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines joined to every effective price version."""
    inputs = clean_inputs(spark, data_dir)
    return marts.priced_order_lines(inputs.order_clean, inputs.menu_clean)


def run_promoted_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines fanned out over active promotions with capped discounts."""
    inputs = clean_inputs(spark, data_dir)
    priced = marts.priced_order_lines(inputs.order_clean, inputs.menu_clean)
    return marts.promoted_order_lines(priced, inputs.promotion_clean, inputs.order_clean).select(
        "order_id", "menu_id", "sales_date", "quantity", "effective_date", "line_sales", "line_cogs",
        "promotion_id", "disc_value", "max_disc", "line_discount")


def run_daily_item_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared per-day, per-item aggregate of all marts."""
    inputs = clean_inputs(spark, data_dir)
    return marts.build_daily_item_aggregate(inputs.order_clean, inputs.menu_clean, inputs.promotion_clean)


def run_weekly_promotion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rate and cap of the promotions covering each Monday that
    starts a week with sales."""
    inputs = clean_inputs(spark, data_dir)
    weeks = inputs.order_clean.select(week_start("sales_date").alias("week_start"))
    return marts.weekly_promotion_terms(weeks, inputs.promotion_clean)


def run_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart and replace mart table daily_sales."""
    agg = materialized_aggregate(clean_inputs(spark, data_dir))
    return _replace(spark, marts.daily_sales(agg), "marts", "daily_sales")


def run_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly mart and replace mart table weekly_sales."""
    inputs = clean_inputs(spark, data_dir)
    agg = materialized_aggregate(inputs)
    out = marts.weekly_sales(agg, inputs.promotion_clean)
    return _replace(spark, out, "marts", "weekly_sales")


def run_mtd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-to-date mart and replace mart table mtd_sales."""
    agg = materialized_aggregate(clean_inputs(spark, data_dir))
    return _replace(spark, marts.mtd_sales(agg), "marts", "mtd_sales")


__all__ = [name for name in dir() if name.startswith("run_")] + ["checkpoint_root"]
