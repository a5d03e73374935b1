"""Audits of the two ways the marts' joins change line counts.

The marts drop a line whose item has no price version yet (or is missing
from the menu), and count a line once per promotion covering its date.
These reports size both effects so that readers of the marts know how far
to trust them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import active_promotions
from tillroll.plans import marts


def menu_price_gaps(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Per item, year and month: clean lines (and their units) that no
    price version covers, split by reason: ``unknown_item`` when the item
    has no version at all, ``before_first_price`` when it sold before its
    first effective date."""
    first = menu_clean.groupBy("menu_id").agg(F.min("effective_date").alias("_first"))
    lines = order_clean.join(first, "menu_id", "left")
    reason = (F.when(F.col("_first").isNull(), F.lit("unknown_item"))
              .when(F.col("sales_date") < F.col("_first"), F.lit("before_first_price")))
    gaps = lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return gaps.groupBy("menu_id", F.year("sales_date").cast("int").alias("year"),
                        F.month("sales_date").cast("int").alias("month"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.min("sales_date").alias("first_date"), F.max("sales_date").alias("last_date"))


def promotion_stacking_impact(order_clean: DataFrame, menu_clean: DataFrame,
                              promotion_clean: DataFrame) -> DataFrame:
    """Per sales date with priced lines: how many promotions are active, and
    quantity and sales counted once per priced line against once per
    (line, covering promotion) copy as the marts count them."""
    priced = marts.priced_order_lines(order_clean, menu_clean)
    active = active_promotions(order_clean, promotion_clean).groupBy("day").agg(
        F.count(F.lit(1)).alias("active_promotions"))
    per_day = priced.groupBy("sales_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("priced_lines"),
        F.sum("quantity").cast("bigint").alias("quantity_once"),
        F.sum("line_sales").cast(marts.MONEY).alias("sales_once"))
    out = per_day.join(active, per_day["sales_date"] == active["day"], "left").drop("day")
    copies = F.greatest(F.coalesce(F.col("active_promotions"), F.lit(0)), F.lit(1))
    return out.select(
        "sales_date", F.coalesce("active_promotions", F.lit(0)).cast("bigint").alias("active_promotions"),
        "priced_lines", "quantity_once", (F.col("quantity_once") * copies).cast("bigint").alias("quantity_counted"),
        "sales_once", (F.col("sales_once") * copies).cast(marts.MONEY).alias("sales_counted"),
        (copies - 1).cast("double").alias("inflation"))
