"""Reports over the daily mart: margins, shares, rankings, rolling and
period-over-period views, Pareto classes, pivots and roll-ups.

All of them start from the daily mart, whose size is bounded by days times
items however many order lines fed it, so their shuffles are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.dates import week_start
from tillroll.operators.checks import sequential_id_failures
from tillroll.operators.joins import promotion_day_totals
from tillroll.operators.windows import running_totals

MONEY = "decimal(38,2)"
DISCOUNT = "decimal(38,6)"


def _ratio(num, den):
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _with_year_month(daily: DataFrame) -> DataFrame:
    return daily.withColumns({"year": F.year("sales_date").cast("int"),
                              "month": F.month("sales_date").cast("int")})


def margin_by_item_month(daily: DataFrame) -> DataFrame:
    """Monthly sales, cost, discount, profit and gross and net margin per item."""
    m = _with_year_month(daily).groupBy("menu_id", "year", "month").agg(
        F.sum("daily_sales").cast(MONEY).alias("sales"),
        F.sum("daily_cogs").cast(MONEY).alias("cogs"),
        F.sum("discount_value").cast(DISCOUNT).alias("discount"),
        F.sum("daily_profit").cast(DISCOUNT).alias("profit"))
    return m.withColumns({
        "gross_margin": _ratio(F.col("sales") - F.col("cogs"), F.col("sales")),
        "net_margin": _ratio(F.col("profit"), F.col("sales")),
    })


def monthly_item_sales(daily: DataFrame) -> DataFrame:
    """Sales and quantity per year, month and item."""
    return _with_year_month(daily).groupBy("year", "month", "menu_id").agg(
        F.sum("daily_sales").cast(MONEY).alias("month_sales"),
        F.sum("daily_quantity").cast("bigint").alias("month_quantity"))


def monthly_item_share(daily: DataFrame) -> DataFrame:
    """Each item's share of its month's total sales."""
    m = monthly_item_sales(daily)
    total = F.sum("month_sales").over(Window.partitionBy("year", "month"))
    return m.select("year", "month", "menu_id", "month_sales",
                    _ratio(F.col("month_sales"), total).alias("share"))


def top_items_by_month(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling items of each month by sales amount; ties go to
    the smaller menu_id and ranks are never shared."""
    m = monthly_item_sales(daily)
    w = Window.partitionBy("year", "month").orderBy(F.col("month_sales").desc(), F.col("menu_id"))
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("year", "month", "rank", "menu_id", "month_sales",
                                                  "month_quantity")


def rolling_7day_sales(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sales and quantity per item on each day it
    sold; days without sales add nothing."""
    day_number = F.unix_date("sales_date")
    w = Window.partitionBy("menu_id").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "sales_date", "menu_id",
        F.sum("daily_sales").over(w).cast(MONEY).alias("sales_7d"),
        F.sum("daily_quantity").over(w).cast("bigint").alias("quantity_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"))


def year_over_year_monthly(daily: DataFrame) -> DataFrame:
    """Each item's monthly sales against the same month a year earlier."""
    m = monthly_item_sales(daily).select("menu_id", "year", "month", "month_sales")
    prior = m.select("menu_id", (F.col("year") + 1).alias("year"), "month",
                     F.col("month_sales").alias("prior_year_sales"))
    out = m.join(prior, ["menu_id", "year", "month"], "left")
    return out.select("menu_id", "year", "month", "month_sales", "prior_year_sales",
                      (_ratio(F.col("month_sales"), F.col("prior_year_sales")) - 1).alias("yoy_change"))


def week_over_week_growth(daily: DataFrame) -> DataFrame:
    """Each item's sales per Monday-start week against the week before."""
    w = daily.groupBy("menu_id", week_start("sales_date").alias("week_start")).agg(
        F.sum("daily_sales").cast(MONEY).alias("week_sales"))
    prev = w.select("menu_id", F.date_add("week_start", 7).alias("week_start"),
                    F.col("week_sales").alias("prev_week_sales"))
    out = w.join(prev, ["menu_id", "week_start"], "left")
    return out.select("menu_id", "week_start", "week_sales", "prev_week_sales",
                      (_ratio(F.col("week_sales"), F.col("prev_week_sales")) - 1).alias("growth"))


def ytd_sales(daily: DataFrame) -> DataFrame:
    """Year-to-date running quantity, sales and profit per item."""
    d = daily.withColumn("year", F.year("sales_date").cast("int"))
    run = running_totals(d, ["menu_id", "year"], ["sales_date"], {
        "ytd_quantity": "daily_quantity", "ytd_sales": "daily_sales", "ytd_profit": "daily_profit"})
    return run.select("year", "sales_date", "menu_id",
                      F.col("ytd_quantity").cast("bigint").alias("ytd_quantity"),
                      F.col("ytd_sales").cast(MONEY).alias("ytd_sales"),
                      F.col("ytd_profit").cast(DISCOUNT).alias("ytd_profit"))


def abc_classification(daily: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Pareto classes of items by cumulative share of all sales.

    The ranking window runs over one row per item (the menu), not over
    sales rows, so its single partition stays small.
    """
    totals = daily.groupBy("menu_id").agg(F.sum("daily_sales").cast(MONEY).alias("total_sales"))
    order = Window.orderBy(F.col("total_sales").desc(), F.col("menu_id"))
    running = F.sum("total_sales").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grand = F.sum("total_sales").over(Window.partitionBy())
    share = running.cast("double") / grand.cast("double")
    out = totals.select("menu_id", "total_sales",
                        F.row_number().over(order).cast("int").alias("position"),
                        share.alias("cumulative_share"))
    return out.withColumn("class", F.when(F.col("cumulative_share") <= a_share, "A")
                          .when(F.col("cumulative_share") <= b_share, "B").otherwise("C"))


WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekday_sales_pivot(daily: DataFrame) -> DataFrame:
    """Per item, total sales on each day of the week as seven columns."""
    dow = F.weekday("sales_date")
    sums = [F.coalesce(F.sum(F.when(dow == i, F.col("daily_sales"))), F.lit(0)).cast(MONEY).alias(name)
            for i, name in enumerate(WEEKDAY_COLUMNS)]
    return daily.groupBy("menu_id").agg(*sums)


def sales_rollup_cube(daily: DataFrame) -> DataFrame:
    """Totals by year, month and item with subtotals per month and year and a
    grand total, labelled by level."""
    d = _with_year_month(daily)
    r = d.rollup("year", "month", "menu_id").agg(
        F.grouping_id().alias("_g"),
        F.sum("daily_quantity").cast("bigint").alias("quantity"),
        F.sum("daily_sales").cast(MONEY).alias("sales"),
        F.sum("daily_profit").cast(DISCOUNT).alias("profit"))
    level = (F.when(F.col("_g") == 0, "item").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return r.select(level.alias("level"), "year", "month", "menu_id", "quantity", "sales", "profit")


def reconciled_weekly_sales(daily: DataFrame) -> DataFrame:
    """Weekly totals keyed by the Monday date that add up exactly to the
    daily mart (sums of its day rows, discount included)."""
    w = daily.groupBy(week_start("sales_date").alias("week_start"), "menu_id").agg(
        F.sum("daily_quantity").cast("bigint").alias("weekly_quantity"),
        F.sum("daily_sales").cast(MONEY).alias("weekly_sales"),
        F.sum("daily_cogs").cast(MONEY).alias("weekly_cogs"),
        F.sum("discount_value").cast(DISCOUNT).alias("weekly_discount"),
        F.sum("daily_profit").cast(DISCOUNT).alias("weekly_profit"))
    return w.select("week_start", F.year("week_start").cast("int").alias("year"), "menu_id",
                    "weekly_quantity", "weekly_sales", "weekly_cogs", "weekly_discount", "weekly_profit")


def sales_anomaly_flags(daily: DataFrame, window_days: int = 28, threshold: float = 3.5) -> DataFrame:
    """Flag item-days whose quantity is far from the item's previous
    ``window_days`` calendar days, by a median/MAD robust score.

    The baseline days are gathered with a range window per item (days
    without a row count as 0), so each row carries at most ``window_days``
    values; median and MAD are computed on that bounded array.
    """
    day_number = F.unix_date("sales_date")
    w = Window.partitionBy("menu_id").orderBy(day_number).rangeBetween(-window_days, -1)
    prior = F.collect_list(F.struct(day_number.alias("d"), F.col("daily_quantity").alias("q"))).over(w)
    d = daily.select("sales_date", "menu_id", "daily_quantity", day_number.alias("_day"),
                     prior.alias("_prior"))
    by_day = F.map_from_entries("_prior")
    offsets = F.sequence(F.lit(1), F.lit(window_days))
    values = F.transform(offsets, lambda k: F.coalesce(
        F.try_element_at(by_day, F.col("_day") - k).cast("double"), F.lit(0.0)))

    def median(arr):
        s = F.array_sort(arr)
        n = F.size(s)
        return (F.element_at(s, ((n + 1) / 2).cast("int")) + F.element_at(s, (n / 2 + 1).cast("int"))) / 2

    d = d.withColumn("_vals", values)
    d = d.withColumn("baseline_median", median(F.col("_vals")))
    d = d.withColumn("mad", median(F.transform("_vals", lambda v: F.abs(v - F.col("baseline_median")))))
    score = F.when(F.col("mad") != 0, (F.col("daily_quantity") - F.col("baseline_median"))
                   / (F.lit(1.4826) * F.col("mad")))
    return d.select("sales_date", "menu_id", "daily_quantity", "baseline_median", "mad",
                    score.alias("score"),
                    (score.isNotNull() & (F.abs(score) > threshold)).alias("is_anomaly"))


def promotion_discount_by_day(priced: DataFrame, promotion_clean: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per day and promotion: line copies, the sales they applied to, the
    discount granted and how many items it touched."""
    items = priced.groupBy("sales_date").agg(F.countDistinct("menu_id").cast("bigint").alias("items"))
    out = promotion_day_totals(priced, promotion_clean, dates).groupBy("sales_date", "promotion_id").agg(
        F.sum("lines").cast("bigint").alias("line_copies"),
        F.sum("sales").cast(MONEY).alias("discounted_sales"),
        F.sum("discount").cast(DISCOUNT).alias("discount"))
    return out.join(items, "sales_date")


def discount_cap_hits(priced: DataFrame, promotion_clean: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per promotion: discounted line copies, how many hit the cap, the share
    that did and the total discount."""
    out = promotion_day_totals(priced, promotion_clean, dates).groupBy("promotion_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("capped_lines").cast("bigint").alias("capped_lines"),
        F.sum("discount").cast(DISCOUNT).alias("total_discount"))
    return out.select("promotion_id", "lines", "capped_lines",
                      _ratio(F.col("capped_lines"), F.col("lines")).alias("cap_hit_share"), "total_discount")


def mart_consistency_check(daily: DataFrame, weekly: DataFrame, mtd: DataFrame) -> DataFrame:
    """Laws tying the marts together, one row per check with its failures."""
    month_sums = _with_year_month(daily).groupBy("year", "month", "menu_id").agg(
        F.sum("daily_quantity").alias("q"), F.sum("daily_sales").alias("s"), F.sum("daily_cogs").alias("c"),
        F.sum("discount_value").alias("d"), F.sum("daily_profit").alias("p"))
    last = Window.partitionBy("year", "month", "menu_id").orderBy(F.col("sales_date").desc())
    month_end = (mtd.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
                 .select("year", "month", "menu_id",
                         F.col("month_to_date_quantity").alias("mq"), F.col("month_to_date_sales").alias("ms"),
                         F.col("month_to_date_cogs").alias("mc"), F.col("month_to_date_discount").alias("md"),
                         F.col("month_to_date_profit").alias("mp")))
    joined = month_sums.join(month_end, ["year", "month", "menu_id"], "full")
    differs = ~(F.col("q").eqNullSafe(F.col("mq")) & F.col("s").eqNullSafe(F.col("ms"))
                & F.col("c").eqNullSafe(F.col("mc")) & F.col("d").eqNullSafe(F.col("md"))
                & F.col("p").eqNullSafe(F.col("mp")))
    mtd_month_end = joined.agg(F.sum(differs.cast("bigint")).alias("failures")) \
        .select(F.lit("mtd_month_end").alias("check"), F.coalesce("failures", F.lit(0)).cast("bigint")
                .alias("failures"))
    dt = daily.agg(F.sum("daily_quantity").alias("q"), F.sum("daily_sales").alias("s"),
                   F.sum("daily_cogs").alias("c")).select(F.lit(1).alias("_k"), "*")
    wt = weekly.agg(F.sum("weekly_quantity").alias("wq"), F.sum("weekly_sales").alias("ws"),
                    F.sum("weekly_cogs").alias("wc")).select(F.lit(1).alias("_k"), "*")
    same = (F.col("q").eqNullSafe(F.col("wq")) & F.col("s").eqNullSafe(F.col("ws"))
            & F.col("c").eqNullSafe(F.col("wc")))
    weekly_totals = dt.join(wt, "_k").select(F.lit("weekly_totals").alias("check"),
                                            F.when(same, 0).otherwise(1).cast("bigint").alias("failures"))
    ids = [sequential_id_failures(daily, "sales_id").select(F.lit("daily_ids").alias("check"), "failures"),
           sequential_id_failures(weekly, "weekly_sales_id").select(F.lit("weekly_ids").alias("check"),
                                                                     "failures"),
           sequential_id_failures(mtd, "month_to_date_sales_id").select(F.lit("mtd_ids").alias("check"),
                                                                         "failures")]
    out = mtd_month_end.unionByName(weekly_totals)
    for part in ids:
        out = out.unionByName(part)
    return out
