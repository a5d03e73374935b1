"""The three sales marts and the steps they share.

Every mart starts from the same lines: clean order rows paired with every
price version in effect on their date, then fanned out over every promotion
active that day.  Lines of one date, item and quantity fare alike, so they are
counted first and that count is written once: prices and promotions meet a
table bounded by calendar and menu, not by the number of orders.  The result
is a per-day, per-item aggregate, of which the daily, weekly and month-to-date
marts are projections, roll-ups or running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sunday_week_number, week_start
from tillroll.functions.money import capped_discount, zero_if_missing
from tillroll.operators.joins import (active_promotions, join_active_promotions, join_best_promotion,
                                      join_effective_prices, join_latest_price, join_promotion_totals)
from tillroll.operators.windows import add_sequential_id, running_totals
from tillroll.session import write_through

MONEY = "decimal(38,2)"
DISCOUNT = "decimal(38,6)"

DAILY_COLUMNS = ["sales_id", "sales_date", "menu_id", "daily_quantity", "daily_sales", "daily_cogs", "discount_value",
                 "daily_profit"]
WEEKLY_COLUMNS = ["weekly_sales_id", "week", "menu_id", "promotion_id", "weekly_quantity", "weekly_sales", "weekly_cogs",
                  "weekly_discount", "weekly_profit"]


def count_lines(order_clean: DataFrame) -> DataFrame:
    """Order lines counted per date, item and quantity."""
    return order_clean.groupBy("menu_id", "sales_date", "quantity").agg(F.count(F.lit(1)).alias("lines"))


def sold_lines(order_clean: DataFrame) -> DataFrame:
    """The counted order lines as a written table."""
    return write_through(count_lines(order_clean), "sold-lines")


def line_measures(lines: DataFrame) -> DataFrame:
    """Add line sales, cost and gross profit: quantity times price and cogs."""
    q = F.col("quantity").cast("decimal(20,0)")
    return lines.withColumns({
        "line_sales": (q * F.col("price")).cast(MONEY),
        "line_cogs": (q * F.col("cogs")).cast(MONEY),
        "line_gross_profit": (q * (F.col("price") - F.col("cogs"))).cast(MONEY),
    })


def priced_order_lines(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Order lines joined to every effective price version, with measures."""
    return line_measures(join_effective_prices(order_clean, menu_clean)).select(
        *order_clean.columns, "effective_date", "price", "cogs", "line_sales", "line_cogs", "line_gross_profit")


def promoted_order_lines(priced: DataFrame, promotion_clean: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Priced lines, one copy per promotion active on the date (one copy
    without a promotion when none is), with the capped line discount.
    ``dates`` may name a cheaper table that holds all sales dates."""
    joined = join_active_promotions(priced, promotion_clean, "sales_date", dates)
    return joined.withColumn(
        "line_discount",
        capped_discount(F.col("line_sales"), F.col("disc_value"), F.col("max_disc")).cast(DISCOUNT))


def daily_item_aggregate(promoted: DataFrame, *per: str) -> DataFrame:
    """One row per sales date and item with lines, the shared base of all
    marts, from lines that stand for ``lines`` order lines each.  Where one
    also stands for its ``copies`` in several promotions, its discount is
    that of all copies.  Columns in ``per`` split the rows further.

    Sums and maxima compose, so weekly totals are roll-ups of these rows and
    month-to-date totals are running sums of them.
    """
    copies = F.col("lines") * F.col("copies") if "copies" in promoted.columns else F.col("lines")

    def total(measure, kind: str, times=copies):
        return F.sum((measure * times).cast(kind)).cast(kind)

    agg = promoted.groupBy("sales_date", "menu_id", *per).agg(
        total(F.col("quantity"), "bigint").alias("quantity"),
        total(F.col("line_sales"), MONEY).alias("sales"),
        total(F.col("line_cogs"), MONEY).alias("cogs"),
        total(F.col("line_gross_profit"), MONEY).alias("gross_profit"),
        total(zero_if_missing(F.col("line_discount"), DISCOUNT), DISCOUNT, F.col("lines")).alias("discount"),
        zero_if_missing(F.max("promotion_id"), "bigint").alias("promotion_id"))
    return agg.select(
        "sales_date", "menu_id", *per,
        F.year("sales_date").cast("int").alias("year"),
        F.month("sales_date").cast("int").alias("month"),
        week_start("sales_date").alias("week_start"),
        "quantity", "sales", "cogs", "gross_profit", "discount", "promotion_id")


def build_daily_item_aggregate(order_clean: DataFrame, menu_clean: DataFrame,
                               promotion_clean: DataFrame) -> DataFrame:
    """Clean tables to the per-day, per-item aggregate."""
    return aggregate_sold_lines(sold_lines(order_clean), menu_clean, promotion_clean)


def aggregate_sold_lines(sold: DataFrame, menu_clean: DataFrame, promotion_clean: DataFrame) -> DataFrame:
    """The same from order lines that are counted already (see :func:`sold_lines`)."""
    return daily_item_aggregate(join_promotion_totals(priced_order_lines(sold, menu_clean), promotion_clean, dates=sold))


def daily_sales_rows(agg: DataFrame) -> DataFrame:
    """Daily mart rows from the aggregate, before numbering."""
    return agg.select(
        "sales_date", "menu_id",
        F.col("quantity").alias("daily_quantity"),
        F.col("sales").alias("daily_sales"),
        F.col("cogs").alias("daily_cogs"),
        F.col("discount").alias("discount_value"),
        (F.col("gross_profit") - F.col("discount")).cast(DISCOUNT).alias("daily_profit"))


def daily_sales(agg: DataFrame) -> DataFrame:
    """Daily mart from the aggregate, numbered by sales_date then menu_id."""
    numbered = add_sequential_id(daily_sales_rows(agg), "sales_id", ["sales_date"], ["menu_id"])
    return numbered.select(DAILY_COLUMNS)


def weekly_promotion_terms(weeks: DataFrame, promotion_clean: DataFrame) -> DataFrame:
    """Per ``week_start`` of ``weeks`` that a promotion covers: highest rate
    and highest cap, each taken on its own, and how many promotion rows
    cover it."""
    active = active_promotions(weeks, promotion_clean, "week_start")
    return active.groupBy(F.col("day").alias("week_start")).agg(
        F.max("disc_value").alias("max_rate"),
        F.max("max_disc").alias("max_cap"),
        F.count(F.lit(1)).alias("promotions"))


def weekly_totals(agg: DataFrame) -> DataFrame:
    """Roll the daily aggregate up to Monday-start weeks per item."""
    return agg.groupBy("week_start", "menu_id").agg(
        F.max("promotion_id").alias("promotion_id"),
        F.sum("quantity").cast("bigint").alias("weekly_quantity"),
        F.sum("sales").cast(MONEY).alias("weekly_sales"),
        F.sum("cogs").cast(MONEY).alias("weekly_cogs"),
        F.sum("gross_profit").cast(MONEY).alias("weekly_gross_profit"))


def weekly_sales_rows(agg: DataFrame, promotion_clean: DataFrame) -> DataFrame:
    """Weekly rows keyed by week_start, before numbering.

    The discount is computed once per week and item from the terms of the
    promotions covering the Monday; with none it is NULL, and so is profit.
    """
    weeks = weekly_totals(agg).join(weekly_promotion_terms(agg, promotion_clean), "week_start", "left")
    discount = capped_discount(F.col("weekly_sales"), F.col("max_rate"), F.col("max_cap")).cast(DISCOUNT)
    return weeks.select(
        "week_start",
        sunday_week_number("week_start").alias("week"),
        "menu_id", "promotion_id", "weekly_quantity", "weekly_sales", "weekly_cogs",
        discount.alias("weekly_discount"),
        (F.col("weekly_gross_profit") - discount).cast(DISCOUNT).alias("weekly_profit"))


def weekly_sales(agg: DataFrame, promotion_clean: DataFrame) -> DataFrame:
    """Weekly mart, numbered by week_start then menu_id."""
    numbered = add_sequential_id(weekly_sales_rows(agg, promotion_clean), "weekly_sales_id",
                                 ["week_start"], ["menu_id"])
    return numbered.select(WEEKLY_COLUMNS)


MTD_MEASURES = {
    "month_to_date_quantity": "quantity",
    "month_to_date_sales": "sales",
    "month_to_date_cogs": "cogs",
    "month_to_date_discount": "discount",
    "month_to_date_profit": "profit",
}


def mtd_rows(agg: DataFrame) -> DataFrame:
    """Month-to-date running totals per item, before numbering."""
    day = agg.withColumn("profit", (F.col("gross_profit") - F.col("discount")).cast(DISCOUNT))
    run = running_totals(day, ["year", "month", "menu_id"], ["sales_date"], MTD_MEASURES)
    return run.select(
        "year", "month", "sales_date", "menu_id", "promotion_id",
        F.col("month_to_date_quantity").cast("bigint").alias("month_to_date_quantity"),
        F.col("month_to_date_sales").cast(MONEY).alias("month_to_date_sales"),
        F.col("month_to_date_cogs").cast(MONEY).alias("month_to_date_cogs"),
        F.col("month_to_date_discount").cast(DISCOUNT).alias("month_to_date_discount"),
        F.col("month_to_date_profit").cast(DISCOUNT).alias("month_to_date_profit"))


def mtd_sales(agg: DataFrame) -> DataFrame:
    """Month-to-date mart, numbered by year, month, sales_date, menu_id
    (the same order as sales_date, menu_id)."""
    numbered = add_sequential_id(mtd_rows(agg), "month_to_date_sales_id", ["sales_date"], ["menu_id"])
    return numbered.select("month_to_date_sales_id", "year", "month", "sales_date", "menu_id",
                           "promotion_id", *MTD_MEASURES)


def latest_price_daily_sales(order_clean: DataFrame, menu_clean: DataFrame,
                             promotion_clean: DataFrame) -> DataFrame:
    """Daily mart where each line takes only the price version in force on
    its date; promotions still fan out and unpriced lines are dropped."""
    sold = sold_lines(order_clean)
    lines = line_measures(join_latest_price(sold, menu_clean).where(F.col("price").isNotNull()))
    return daily_sales(daily_item_aggregate(join_promotion_totals(lines, promotion_clean, dates=sold)))


def best_promotion_daily_sales(order_clean: DataFrame, menu_clean: DataFrame,
                               promotion_clean: DataFrame) -> DataFrame:
    """Daily mart where each line keeps only its single best promotion (the
    largest capped discount, ties to the highest id); price versions still
    fan out."""
    priced = priced_order_lines(sold_lines(order_clean), menu_clean)
    return daily_sales(daily_item_aggregate(join_best_promotion(priced, promotion_clean)))
