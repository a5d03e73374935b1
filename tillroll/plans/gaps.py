"""Stretches of days on which an item didn't sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before a gap that say how much an item usually sells.
USUAL_DAYS = 28


def sales_gap_periods(order_clean: DataFrame) -> DataFrame:
    """One row per item and longest run of dates without a sale, after its
    first sale and up to the last date of any sale.

    ``closed_days`` are dates on which nothing sold at all: trading days are
    numbered, so the numbers of the sales around a gap tell how many lie in
    it.  ``lost_units`` are those of the other days, at the item's average
    over the 28 dates before the gap.  Refunds don't count as sales.
    """
    sold = order_clean.where("quantity > 0").groupBy("menu_id", "sales_date").agg(F.sum("quantity").alias("units"))
    # One row for each date, so this window is small.
    trading = sold.select("sales_date").distinct().withColumn("trading_day", F.row_number().over(Window.orderBy("sales_date")))
    last = trading.agg(F.max("sales_date").alias("last_date"), F.max("trading_day").alias("last_day"))
    item = Window.partitionBy("menu_id").orderBy("day")
    usual = F.sum("units").over(item.rangeBetween(1 - USUAL_DAYS, 0))
    sales = sold.join(trading, "sales_date").crossJoin(F.broadcast(last)).withColumn("day", F.unix_date("sales_date")) \
        .withColumns({"usual": usual, "next_date": F.lead("sales_date").over(item), "next_day": F.lead("trading_day").over(item)})
    is_open = F.col("next_date").isNull()
    gaps = sales.select(
        "menu_id", F.date_add("sales_date", 1).alias("gap_start"),
        F.when(is_open, F.col("last_date")).otherwise(F.date_sub("next_date", 1)).alias("gap_end"),
        is_open.alias("is_open"), "usual",
        (F.when(is_open, F.col("last_day") + 1).otherwise(F.col("next_day")) - F.col("trading_day") - 1).alias("open_days"))
    length = F.date_diff("gap_end", "gap_start") + 1
    return gaps.where("gap_start <= gap_end").select(
        "menu_id", "gap_start", "gap_end", length.alias("gap_days"), "is_open",
        (length - F.col("open_days")).alias("closed_days"),
        (F.col("usual") / F.lit(float(USUAL_DAYS)) * F.col("open_days")).alias("lost_units"))
