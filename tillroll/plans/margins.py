"""Monthly sales and gross profit, each order line at the one price in force
on its date.  Lines before their item's first price are left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import ORDER_DATE_FORMS, require_date
from tillroll.operators.joins import join_latest_price
from tillroll.plans.cleaning import ORDER_COLUMNS, ORDER_KEY

MONTH = ("year", "month")
MONEY = "decimal(38,2)"


def _at_price(column: str) -> Column:
    return F.sum(F.col("quantity").cast("decimal(20,0)") * F.col(column)).cast(MONEY)


def monthly_item_sales(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """``quantity``, ``sales`` and ``cost`` per year, month and item."""
    # A price holds for a whole day, so days are summed before prices join.
    days = order_clean.groupBy("menu_id", "sales_date").agg(F.sum("quantity").alias("quantity"))
    return join_latest_price(days, menu_clean).where("price IS NOT NULL") \
        .groupBy(F.year("sales_date").alias("year"), F.month("sales_date").alias("month"), "menu_id") \
        .agg(F.sum("quantity").alias("quantity"), _at_price("price").alias("sales"), _at_price("cogs").alias("cost"))


def menu_engineering(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Each month's items as stars, plowhorses, puzzles and dogs.

    An item is popular with at least 70% of the month's mean units per item,
    and profitable if a unit earns at least the month's average.  Both are
    compared as products of whole numbers and cents, so that an item exactly
    on the line passes.  Items whose units don't add up to more than 0 count
    nowhere.
    """
    items = monthly_item_sales(order_clean, menu_clean).where("quantity > 0") \
        .withColumn("margin", (F.col("sales") - F.col("cost")).cast(MONEY))
    month = Window.partitionBy(*MONTH)  # as many rows as the menu has items
    units, earned = F.col("quantity").cast("decimal(15,0)"), F.col("margin").cast("decimal(22,2)")
    all_units = F.sum("quantity").over(month).cast("decimal(15,0)")
    all_earned = F.sum("margin").over(month).cast("decimal(22,2)")
    popular = units * 10 * F.count(F.lit(1)).over(month) >= all_units * 7
    profitable = earned * all_units >= all_earned * units
    return items.select(
        *MONTH, "menu_id", F.col("quantity").alias("units"), "margin",
        (F.col("margin").cast("double") / F.col("quantity")).alias("unit_margin"),
        F.when(popular & profitable, "star").when(popular, "plowhorse").when(profitable, "puzzle").otherwise("dog").alias("class"))


def _rounded_share(amount: Column, share: Column, whole: Column) -> Column:
    """``amount * share / whole`` in cents, rounded half away from zero;
    ``whole`` is above 0.  Whole numbers keep the result exact."""
    cents = amount * share
    half_up = F.call_function("div", F.abs(cents) * 2 + whole, whole * 2)
    return F.when(cents < 0, -half_up).otherwise(half_up)


def profit_bridge(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """What moved each item's gross profit of a month against a year earlier:
    units, prices, costs, or that it wasn't sold in one of the two months.

    The four effects always add up to the change.  A month is only compared
    if both it and the month a year earlier have sales of any item.
    """
    measures = ("quantity", "sales", "cost")
    now = monthly_item_sales(order_clean, menu_clean)
    later = now.withColumn("year", F.col("year") + 1)
    months = now.select(*MONTH).distinct().join(later.select(*MONTH).distinct(), [*MONTH])
    both = now.withColumn("is_now", F.lit(True)).unionByName(later.withColumn("is_now", F.lit(False))) \
        .groupBy(*MONTH, "menu_id").agg(*[
            F.coalesce(F.sum(F.when(F.col("is_now") == now_, F.col(c))), F.lit(0)).alias(f"{c}{suffix}")
            for now_, suffix in ((True, ""), (False, "_before")) for c in measures])
    units, units_before = (F.col(c).cast("decimal(14,0)") for c in ("quantity", "quantity_before"))
    cents = {c: (F.col(c) * 100).cast("decimal(22,0)") for c in ("sales", "sales_before", "cost_before")}
    volume = _rounded_share(cents["sales_before"] - cents["cost_before"], units - units_before, units_before)
    # The sales a year earlier at today's units; the exact difference is rounded, not its parts.
    price = _rounded_share(cents["sales"] * units_before - cents["sales_before"] * units, F.lit(1), units_before)
    compared = (F.col("quantity") > 0) & (F.col("quantity_before") > 0)
    change = F.col("profit_after") - F.col("profit_before")
    return both.join(months, [*MONTH]).withColumns({
        "profit_before": F.col("sales_before") - F.col("cost_before"), "profit_after": F.col("sales") - F.col("cost"),
        "volume_effect": F.when(compared, volume.cast("decimal(36,0)") / 100).otherwise(0).cast(MONEY),
        "price_effect": F.when(compared, price.cast("decimal(36,0)") / 100).otherwise(0).cast(MONEY),
    }).select(
        *MONTH, "menu_id", F.col("profit_before").cast(MONEY).alias("profit_before"), F.col("profit_after").cast(MONEY).alias("profit_after"),
        "volume_effect", "price_effect",
        F.when(compared, change - F.col("volume_effect") - F.col("price_effect")).otherwise(0).cast(MONEY).alias("cost_effect"),
        F.when(compared, 0).otherwise(change).cast(MONEY).alias("assortment_effect"))


def shop_monthly_sales(order_rows: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Orders, units, sales, gross profit and share of the chain's sales per
    shop and month.

    ``order_rows`` are typed rows with their ``file_name``, whose folder is
    the shop; files without a folder form one shop, NULL.  Rows repeated
    within a shop count once, rows repeated in two shops in both.
    """
    folders = F.split("file_name", "/")
    shop = F.when(F.size(folders) > 1, F.element_at(folders, -2))
    rows = order_rows.select(shop.alias("shop"), *ORDER_COLUMNS).dropna(subset=list(ORDER_COLUMNS)).distinct() \
        .withColumn("sales_date", require_date("sales_date", ORDER_DATE_FORMS, "sales_date")) \
        .groupBy("shop", *ORDER_KEY).agg(F.sum("quantity").alias("quantity"))
    priced = join_latest_price(rows, menu_clean).where("price IS NOT NULL") \
        .withColumns({"year": F.year("sales_date"), "month": F.month("sales_date")})
    # First per order, so that no task holds the order numbers of a whole shop.
    totals = priced.groupBy("shop", *MONTH, "order_id").agg(
        F.sum("quantity").alias("units"), _at_price("price").alias("sales"), _at_price("cogs").alias("cost")) \
        .groupBy("shop", *MONTH).agg(
            F.count("order_id").alias("orders"), F.sum("units").alias("units"), F.sum("sales").cast(MONEY).alias("sales"),
            (F.sum("sales") - F.sum("cost")).cast(MONEY).alias("gross_profit"))
    chain = F.sum("sales").over(Window.partitionBy(*MONTH)).cast("double")  # one row per shop
    return totals.select("shop", *MONTH, "orders", "units", "sales", "gross_profit",
                         F.when(chain != 0, F.col("sales").cast("double") / chain).alias("sales_share"))
