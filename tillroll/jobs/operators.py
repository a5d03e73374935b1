"""Runnable jobs that show one operator of the marts at a time, over the
raw tables: each returns the operator's output where the full jobs use it
as an intermediate step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import ORDER_DATE_FORMS, require_date, sunday_week_number, week_start
from tillroll.functions.money import capped_discount_or_cap
from tillroll.jobs.common import clean_inputs, raw_menu, raw_orders
from tillroll.operators.cleaning import drop_duplicate_rows, drop_incomplete_rows, normalize_headers, rename_columns
from tillroll.operators.joins import join_active_promotions, join_effective_prices
from tillroll.plans import cleaning, marts
from tillroll.session import fresh_work_dir
from tillroll.sources.tables import read_table, replace_table
from tillroll.sources.warehouse import Warehouse


def run_drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows (index column dropped) with exact repeats removed."""
    return drop_duplicate_rows(cleaning.drop_index_column(raw_orders(spark, data_dir)))


def run_drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw order rows without any row holding a NULL (missing-value
    tokens count as NULL); repeats are kept."""
    typed = cleaning.typed_order_rows(cleaning.drop_index_column(raw_orders(spark, data_dir)))
    return drop_incomplete_rows(typed.select(*cleaning.ORDER_COLUMNS))


def run_normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu price list with its column names normalised."""
    return normalize_headers(raw_menu(spark, data_dir))


def run_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu price list with ``_name`` renamed to ``name``; rows as given."""
    return rename_columns(normalize_headers(raw_menu(spark, data_dir)), {"_name": "name"})


def run_join_effective_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines paired with every price version in effect."""
    i = clean_inputs(spark, data_dir)
    return join_effective_prices(i.order_clean, i.menu_clean).select(
        "order_id", "menu_id", "sales_date", "quantity", "effective_date", "price", "cogs")


def run_join_active_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines fanned out over the promotions active on their date."""
    i = clean_inputs(spark, data_dir)
    priced = join_effective_prices(i.order_clean, i.menu_clean)
    return join_active_promotions(priced, i.promotion_clean, dates=i.order_clean).select(
        "order_id", "menu_id", "sales_date", "quantity", "effective_date", "price", "cogs",
        "promotion_id", "disc_value", "max_disc")


def run_capped_discount_or_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted lines with the month-to-date form of the line discount: the
    capped amount, or the cap itself when amount or rate is missing."""
    i = clean_inputs(spark, data_dir)
    priced = marts.priced_order_lines(i.order_clean, i.menu_clean)
    promoted = marts.promoted_order_lines(priced, i.promotion_clean, i.order_clean)
    discount = capped_discount_or_cap(F.col("line_sales"), F.col("disc_value"), F.col("max_disc"))
    return promoted.select("order_id", "menu_id", "sales_date", "effective_date", "promotion_id", "line_sales",
                           F.coalesce(discount, F.lit(0)).cast(marts.DISCOUNT).alias("line_discount"))


def run_join_week_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals per item paired with every promotion covering the
    week's Monday (none: one row without)."""
    i = clean_inputs(spark, data_dir)
    weeks = marts.weekly_totals(marts.build_daily_item_aggregate(i.order_clean, i.menu_clean, i.promotion_clean))
    joined = join_active_promotions(weeks.drop("promotion_id"), i.promotion_clean, point="week_start")
    return joined.select("week_start", "menu_id", "weekly_sales", "promotion_id", "disc_value", "max_disc")


def run_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and item: quantity, sales, cost, discount (0 without a
    promotion) and profit, before numbering."""
    i = clean_inputs(spark, data_dir)
    return marts.daily_sales_rows(marts.build_daily_item_aggregate(i.order_clean, i.menu_clean, i.promotion_clean))


def run_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Monday and item: highest promotion id and summed measures."""
    i = clean_inputs(spark, data_dir)
    return marts.weekly_totals(marts.build_daily_item_aggregate(i.order_clean, i.menu_clean, i.promotion_clean))


def run_daily_totals_with_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and item, with year and month: the day's highest promotion id
    (0 without) and summed quantity, sales, cost, discount and profit."""
    i = clean_inputs(spark, data_dir)
    agg = marts.build_daily_item_aggregate(i.order_clean, i.menu_clean, i.promotion_clean)
    return agg.select("year", "month", "sales_date", "menu_id", "promotion_id", "quantity", "sales", "cogs",
                      "discount", (F.col("gross_profit") - F.col("discount")).cast(marts.DISCOUNT).alias("profit"))


def run_normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-NULL sales date text of the raw export with the
    date it parses to (the job fails on text in no known form)."""
    texts = raw_orders(spark, data_dir).where(F.col("sales_date").isNotNull()).select("sales_date").distinct()
    return texts.select(F.col("sales_date").alias("sales_date_text"),
                        require_date("sales_date", ORDER_DATE_FORMS, "sales_date").alias("sales_date"))


def _sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_inputs(spark, data_dir).order_clean.select("sales_date").distinct()


def run_year_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed sales date with its year and month."""
    return _sales_dates(spark, data_dir).select(
        "sales_date", F.year("sales_date").cast("int").alias("year"), F.month("sales_date").cast("int").alias("month"))


def run_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed sales date with the Monday on or before it."""
    return _sales_dates(spark, data_dir).select("sales_date", week_start("sales_date").alias("week_start"))


def run_sunday_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Monday starting a week with sales, with its Sunday-first week
    number of the year."""
    mondays = _sales_dates(spark, data_dir).select(week_start("sales_date").alias("week_start")).distinct()
    return mondays.select("week_start", sunday_week_number("week_start").alias("week"))


def run_read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order_clean, then read it back from the staging layer."""
    warehouse = Warehouse(spark)
    warehouse.replace("staging", {"order_clean": clean_inputs(spark, data_dir).order_clean})
    return warehouse.table("staging", "order_clean")


def run_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write menu_clean to one path twice (the second replacing the first)
    and read it back."""
    path = f"{fresh_work_dir(spark, 'replace-table')}/menu_clean"
    menu_clean = clean_inputs(spark, data_dir).menu_clean
    replace_table(menu_clean, path)
    replace_table(menu_clean, path)
    return read_table(spark, path)
