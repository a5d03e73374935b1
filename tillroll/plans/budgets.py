"""Budgets for promotions, from sales of the same weekdays a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import by_year, join_latest_price
from tillroll.plans.marts import DISCOUNT, MONEY, sold_lines

#: 52 weeks, so that weekdays match.
YEAR_EARLIER = 364


def promotion_budget_replay(order_clean: DataFrame, menu_clean: DataFrame, promotion_clean: DataFrame) -> DataFrame:
    """For each promotion, the sales and discounts of the days it covers
    (``actual_``) and of the same weekdays a year earlier (``budget_``).

    Each promotion is taken alone.  Its discount applies to order lines at
    the price in force; sums over no lines are NULL.  Reversed promotions
    are left out, repeated ones give a row each.

    A discount is capped line by line, so totals can't be added up first.
    Lines of one date and value fare alike, though.  They are counted before
    promotions meet them, so long promotions copy a table bounded by calendar
    and price list, not the orders.
    """
    priced = join_latest_price(sold_lines(order_clean), menu_clean).where("price IS NOT NULL")
    values = priced.withColumn("value", (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast(MONEY)) \
        .groupBy("sales_date", "value").agg(F.sum("lines").alias("lines"))
    terms = ["id", "start_date", "end_date", "disc_value", "max_disc"]
    promotions = promotion_clean.where("start_date <= end_date").groupBy(terms).agg(F.count(F.lit(1)).alias("copies"))

    periods = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.date_sub("start_date", back).alias("from"), F.date_sub("end_date", back).alias("to"))
        for kind, back in (("budget", YEAR_EARLIER), ("actual", 0))]))
    ranges = by_year(promotions.select(periods.alias("p"), F.struct(*terms).alias("promotion")).select(
        "promotion", "p.kind", F.col("p.from").alias("start_date"), F.col("p.to").alias("end_date")))
    days = values.select("sales_date").distinct().withColumn("_year", F.year("sales_date"))
    covered = days.join(ranges, "_year").where("sales_date BETWEEN start_date AND end_date") \
        .select("sales_date", "promotion", "kind")

    discount = F.least((F.col("value") * F.col("promotion.disc_value")).cast(DISCOUNT), F.col("promotion.max_disc").cast(DISCOUNT))
    sums = [F.sum(F.when(F.col("kind") == kind, (amount * F.col("lines")).cast(money))).cast(money).alias(f"{kind}_{name}")
            for kind in ("budget", "actual") for name, amount, money in
            (("sales", F.col("value"), MONEY), ("discount", discount, DISCOUNT))]
    found = values.join(covered, "sales_date").groupBy("promotion").agg(*sums)
    return promotions.withColumn("promotion", F.struct(*terms)).join(found, "promotion", "left") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select("id", "start_date", "end_date", "budget_sales", "budget_discount", "actual_sales", "actual_discount")
