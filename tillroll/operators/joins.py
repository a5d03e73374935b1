"""Joins of order lines with the price list and with promotions.

Prices join on the item and every version already in effect on the sales
date: a line matches all earlier versions, not only the latest one.
Promotions join on the date alone: a line in *n* promotions becomes *n*
copies.  Promotions are first matched to the dates that occur, so that lines
join on the day and an open-ended promotion costs no more than any other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def join_effective_prices(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Pair each order line with every price version of its item in effect on
    its date (``effective_date <= sales_date``); lines with none vanish."""
    m = menu.select("menu_id", "price", "cogs", "effective_date")
    # A NULL comparison fails the inner join either way; written with
    # coalesce, it does not make Catalyst infer an "is not null" filter on
    # the sales date and push it below the cleaning aggregates, where it
    # would parse every raw date text a second time.
    in_effect = F.coalesce(orders["sales_date"] >= m["effective_date"], F.lit(False))
    return orders.join(m, (orders["menu_id"] == m["menu_id"]) & in_effect, "inner").drop(m["menu_id"])


def join_latest_price(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Pair each order line with the one version in force on its date: the
    greatest ``effective_date <= sales_date``; among versions of that date
    the highest price, then the highest cogs.

    Versions are closed into half-open validity ranges (the next later date
    of the item ends a version), then joined on the item and the range, so
    each line matches at most one version without a per-line window.
    Lines before the first version get NULL price columns.
    """
    per_date = (menu.groupBy("menu_id", "effective_date")
                .agg(F.max(F.struct("price", "cogs")).alias("v")))
    w = Window.partitionBy("menu_id").orderBy("effective_date")
    ranges = per_date.select(
        "menu_id", "effective_date",
        F.col("v.price").alias("price"), F.col("v.cogs").alias("cogs"),
        F.lead("effective_date").over(w).alias("valid_until"))
    cond = ((orders["menu_id"] == ranges["menu_id"])
            & (orders["sales_date"] >= ranges["effective_date"])
            & (ranges["valid_until"].isNull() | (orders["sales_date"] < ranges["valid_until"])))
    return orders.join(ranges, cond, "left").drop(ranges["menu_id"]).drop("valid_until")


def promotion_days(promotions: DataFrame, keep: tuple[str, ...] = ("id", "disc_value", "max_disc")) -> DataFrame:
    """One row per promotion and covered day; reversed ranges cover nothing."""
    return (promotions
            .where(F.col("start_date") <= F.col("end_date"))
            .select(F.explode(F.sequence("start_date", "end_date")).alias("day"), *keep))


def by_year(promotions: DataFrame) -> DataFrame:
    """``promotions`` once per calendar year they touch, in column ``_year``:
    a key on which ranges can be joined."""
    return promotions.where(F.col("start_date") <= F.col("end_date")) \
        .withColumn("_year", F.explode(F.sequence(F.year("start_date"), F.year("end_date"))))


def active_promotions(dates: DataFrame, promotions: DataFrame, point: str = "sales_date") -> DataFrame:
    """``day``, ``promotion_id``, ``disc_value`` and ``max_disc`` for every
    distinct date in column ``point`` and every promotion covering it."""
    days = dates.select(F.col(point).alias("day")).distinct().withColumn("_year", F.year("day"))
    terms = by_year(promotions.select(F.col("id").alias("promotion_id"), "start_date", "end_date", "disc_value", "max_disc"))
    return days.join(terms, "_year").where(F.col("day").between(F.col("start_date"), F.col("end_date"))) \
        .select("day", "promotion_id", "disc_value", "max_disc")


def join_active_promotions(lines: DataFrame, promotions: DataFrame, point: str = "sales_date",
                           dates: DataFrame | None = None) -> DataFrame:
    """Left join each line with every promotion whose inclusive range covers
    ``point``; adds ``promotion_id``, ``disc_value`` and ``max_disc`` (NULL
    for a line in no promotion).

    ``dates`` may name a cheaper table than ``lines`` that holds all values
    of ``point``.
    """
    active = active_promotions(lines if dates is None else dates, promotions, point)
    return lines.join(active, lines[point] == active["day"], "left").drop("day")


def discount_lines(active: DataFrame) -> DataFrame:
    """Active promotions with their discount, ``least(amount * disc_value,
    max_disc)``, as two straight lines: ``low_rate * amount + low_fixed`` for
    amounts up to ``until``, ``high_rate * amount + high_fixed`` above.

    Amounts and caps are in cents and rates have four decimals, so the place
    where the lines meet is found in whole numbers, without rounding.
    """
    whole = active.withColumns({"_rate": (F.col("disc_value") * 10_000).cast("bigint"),
                                "_cap": (F.col("max_disc") * 1_000_000).cast("bigint")})
    # The last whole cent at which a positive rate stays within the cap, or
    # at which a negative one is still above it.
    cents = F.expr("""CASE WHEN _rate > 0 THEN (_cap - pmod(_cap, _rate)) div _rate
                           WHEN _rate < 0 THEN -((_cap - pmod(_cap, -_rate)) div -_rate) - 1 ELSE 0 END""")
    none, rate, cap = F.lit(0).cast("decimal(12,4)"), F.col("disc_value").cast("decimal(12,4)"), F.col("max_disc").cast("decimal(12,2)")
    flat = F.least(cap, F.lit(0).cast("decimal(12,2)"))
    up, down = F.col("_rate") > 0, F.col("_rate") < 0
    return whole.withColumns({
        "until": (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)"),
        "low_rate": F.when(up, rate).otherwise(none), "low_fixed": F.when(up, 0).when(down, cap).otherwise(flat),
        "high_rate": F.when(down, rate).otherwise(none), "high_fixed": F.when(up, cap).when(down, 0).otherwise(flat),
    }).drop("_rate", "_cap")


def join_promotion_totals(lines: DataFrame, promotions: DataFrame, amount: str = "line_sales", point: str = "sales_date",
                          dates: DataFrame | None = None) -> DataFrame:
    """Each line once, with what its copies of :func:`join_active_promotions`
    add up to: ``copies``, the highest ``promotion_id`` and ``line_discount``,
    the sum of all capped discounts on ``amount`` (NULL without a promotion).

    The sum of a day's discounts is a chain of straight lines.  Lines and the
    amounts at which the chain bends are sorted together for each day, so the
    work grows with lines plus promotions, not with their product.
    """
    active = discount_lines(active_promotions(lines if dates is None else dates, promotions, point))

    def bend(above, copies: int, promotion_id, rate, fixed):
        """What is added to the chain for amounts greater than ``above``."""
        return F.struct(above.cast("decimal(38,2)").alias(amount), F.lit(copies).alias("_copies"), promotion_id.cast("bigint").alias("_id"),
                        (rate * 10_000).cast("bigint").alias("_rate"), (fixed * 100).cast("bigint").alias("_fixed"))

    bends = active.select(F.col("day").alias(point), F.inline(F.array(
        bend(F.lit(None), 1, F.col("promotion_id"), F.col("low_rate"), F.col("low_fixed")),
        bend(F.col("until"), 0, F.lit(None), F.col("high_rate") - F.col("low_rate"), F.col("high_fixed") - F.col("low_fixed")))))
    totals = bends.groupBy(point, amount).agg(
        F.sum("_copies").alias("_copies"), F.max("_id").alias("_id"), F.sum("_rate").alias("_rate"), F.sum("_fixed").alias("_fixed"))
    both = lines.withColumn("_bend", F.lit(0)).unionByName(totals.withColumn("_bend", F.lit(1)), allowMissingColumns=True)
    # Doubles are quick to sort by; the amount itself decides where they tie.
    so_far = Window.partitionBy(point).orderBy(F.col(amount).cast("double"), amount, "_bend").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumns({"copies": F.greatest(F.coalesce(F.sum("_copies").over(so_far), F.lit(1)), F.lit(1)),
                               "promotion_id": F.max("_id").over(so_far),
                               "_rate": F.sum("_rate").over(so_far), "_fixed": F.sum("_fixed").over(so_far)})
    # Rates were added up in ten-thousandths, fixed amounts in cents.
    rate, fixed = [F.col(c).cast("decimal(20,0)") * F.lit(Decimal(unit)) for c, unit in (("_rate", "0.0001"), ("_fixed", "0.01"))]
    discount = F.col(amount) * rate + fixed
    return placed.where("_bend = 0").select(*lines.columns, "copies", "promotion_id", discount.cast("decimal(38,6)").alias("line_discount"))


def promotion_day_totals(priced: DataFrame, promotions: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """For each day with priced lines and each promotion row active on it:
    ``lines``, their ``sales``, how many lines reach beyond the cap
    (``capped_lines``) and the sum of their capped discounts (``discount``).

    ``priced`` has ``line_sales`` and stands for ``lines`` order lines a row.
    A discount is two straight lines, so it only takes the number and sum of
    the amounts on either side of the place where they meet.  These are
    running sums over a day's distinct amounts; no line is copied for a
    promotion.  ``dates`` may name a cheaper table that holds all sales dates.
    """
    money, places = "decimal(25,2)", Window.partitionBy("sales_date")
    amounts = priced.groupBy("sales_date", "line_sales").agg(F.sum("lines").alias("_n"))
    amounts = amounts.withColumn("_sum", (F.col("line_sales") * F.col("_n")).cast(money))
    terms = discount_lines(active_promotions(priced if dates is None else dates, promotions)).withColumnsRenamed({"day": "sales_date", "until": "line_sales"})
    both = amounts.withColumn("_term", F.lit(0)).unionByName(terms.withColumn("_term", F.lit(1)), allowMissingColumns=True)
    so_far = places.orderBy("line_sales", "_term").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str, kind: str, window):
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast(kind)

    placed = both.withColumns({"_low_n": total("_n", "bigint", so_far), "_low_sum": total("_sum", money, so_far),
                               "lines": total("_n", "bigint", places), "sales": total("_sum", money, places)})
    high_n, high_sum = F.col("lines") - F.col("_low_n"), (F.col("sales") - F.col("_low_sum")).cast(money)
    parts = [F.col("low_rate") * F.col("_low_sum"), F.col("low_fixed") * F.col("_low_n"),
             F.col("high_rate") * high_sum, F.col("high_fixed") * high_n]
    discount = sum((p.cast("decimal(38,6)") for p in parts[1:]), parts[0].cast("decimal(38,6)"))
    capped = F.when(F.col("disc_value") > 0, high_n).when(F.col("disc_value") < 0, F.col("_low_n")) \
        .when(F.col("max_disc") < 0, F.col("lines")).otherwise(0)
    return placed.where("_term = 1 AND lines > 0").select(
        "sales_date", "promotion_id", "lines", "sales", capped.alias("capped_lines"), discount.cast("decimal(38,6)").alias("discount"))


def join_best_promotion(lines: DataFrame, promotions: DataFrame, amount: str = "line_sales",
                        point: str = "sales_date") -> DataFrame:
    """Give each line only its single best promotion: the one with the
    largest capped discount on ``amount``, ties to the highest id.

    The day's promotions arrive as one array per day, and the choice is made
    per line with higher-order functions, so lines are never fanned out and
    regrouped.  Adds ``promotion_id``, ``disc_value``,
    ``max_disc`` and ``line_discount`` (NULL without a promotion).
    """
    terms = active_promotions(lines, promotions, point).groupBy("day").agg(
        F.collect_list(F.struct("promotion_id", "disc_value", "max_disc")).alias("promotions"))
    joined = lines.join(terms, lines[point] == terms["day"], "left").drop("day")
    scored = F.transform(
        "promotions",
        lambda p: F.struct(
            F.least(F.col(amount) * p["disc_value"], p["max_disc"]).alias("discount"),
            p["promotion_id"].alias("promotion_id"),
            p["disc_value"].alias("disc_value"),
            p["max_disc"].alias("max_disc")))
    best = F.array_max(scored)
    return (joined.withColumn("_best", best)
            .select(*[c for c in joined.columns if c != "promotions"],
                    F.col("_best.promotion_id").alias("promotion_id"),
                    F.col("_best.disc_value").alias("disc_value"),
                    F.col("_best.max_disc").alias("max_disc"),
                    F.col("_best.discount").alias("line_discount")))
