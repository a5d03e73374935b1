"""Order-level, item-level and calendar analyses over the cleaned tables,
and profiles of the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.dates import (ORDER_DATE_FORMS, iso_day_of_week, monday_week_number, parse_date_forms,
                                      require_date, sunday_week_number, week_start)
from tillroll.functions.text import is_missing_token, parse_whole_number
from tillroll.operators.joins import active_promotions, by_year, join_latest_price, promotion_days
from tillroll.plans.cleaning import drop_index_column, typed_order_rows
from tillroll.session import write_through

MONEY = "decimal(38,2)"


def first_last_sale_per_item(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Each sold item's first and last sale, active days, units, first price
    date and whether it sold before it had a price."""
    per_day = order_clean.groupBy("menu_id", "sales_date").agg(F.sum("quantity").alias("q"))
    items = per_day.groupBy("menu_id").agg(
        F.min("sales_date").alias("first_sale"), F.max("sales_date").alias("last_sale"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.sum("q").cast("bigint").alias("total_quantity"))
    first_price = menu_clean.groupBy("menu_id").agg(F.min("effective_date").alias("first_price_date"))
    out = items.join(first_price, "menu_id", "left")
    return out.withColumn("sold_unpriced", F.col("first_price_date").isNull()
                          | (F.col("first_sale") < F.col("first_price_date")))


def order_basket_stats(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Per order: first date, lines, distinct items, units, value at the price
    in force, and lines that had no price."""
    priced = join_latest_price(order_clean, menu_clean)
    value = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast(MONEY)
    return priced.groupBy("order_id").agg(
        F.min("sales_date").alias("first_date"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("menu_id").cast("bigint").alias("distinct_items"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(value).cast(MONEY).alias("order_value"),
        F.sum(F.col("price").isNull().cast("bigint")).cast("bigint").alias("unpriced_lines"))


def _order_values_by_year(baskets: DataFrame) -> DataFrame:
    return baskets.where(F.col("order_value").isNotNull()).select(
        F.year("first_date").cast("int").alias("year"), "order_value")


def order_value_percentiles(baskets: DataFrame, percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of order value per year, and the mean.

    Orders are first reduced to (year, value, count): money values repeat, so
    this table is bounded by the distinct amounts, not by the orders.  The
    cumulative count per year then locates each percentile's rank exactly
    without ranking individual orders.
    """
    values = _order_values_by_year(baskets)
    per_value = values.groupBy("year", "order_value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year").orderBy("order_value").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    cum = per_value.withColumns({"cum": F.sum("n").over(w),
                                 "total": F.sum("n").over(Window.partitionBy("year"))})
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(p)), F.col("order_value")))
             .cast(MONEY).alias(f"p{int(round(p * 100))}") for p in percentiles]
    stats = values.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                                       F.avg(F.col("order_value").cast("double")).alias("mean_value"))
    pct = cum.groupBy("year").agg(*picks)
    return stats.join(pct, "year").select("year", "orders", *[f"p{int(round(p * 100))}" for p in percentiles],
                                          "mean_value")


def approx_order_value_quantiles(baskets: DataFrame, percentiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of order value per year from a mergeable
    quantile sketch (rank error about 1/accuracy), plus the exact count."""
    values = _order_values_by_year(baskets)
    q = F.percentile_approx(F.col("order_value").cast("double"), list(percentiles), accuracy)
    out = values.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
    return out.select("year", "orders", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                          for i, p in enumerate(percentiles)])


def approx_distinct_orders_per_day(order_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per day (HyperLogLog++) and exact lines."""
    return order_clean.groupBy("sales_date").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def heavy_hitter_items(order_clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items on at least ``min_share`` of clean order lines.

    Counting per item is a map-side combined aggregation: each task sends at
    most one partial count per item, so even an item on a third of all lines
    costs no more than any other.
    """
    per_item = order_clean.groupBy("menu_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = F.sum("approx_lines").over(Window.partitionBy())
    shared = per_item.withColumn("_n", total)
    return shared.where(F.col("approx_lines") >= F.col("_n") * min_share).select(
        "menu_id", F.col("approx_lines").cast("bigint"),
        (F.col("approx_lines") / F.col("_n")).cast("double").alias("share"))


def stratified_order_sample(order_clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sample whole orders, each independently with probability ``fraction``.

    The draw is a hash of the order id and the seed, so every line of an
    order gets the same decision without grouping, the same seed gives the
    same sample, and the 99% of rows not drawn are dropped before any
    shuffle.  The stratum (year and month of the order's first date) is
    attached to the drawn rows only, from a grouped minimum joined back (a
    very large order is split across tasks by adaptive execution rather
    than sorted in one window).
    """
    draw = (F.abs(F.xxhash64(F.col("order_id"), F.lit(seed))) % 1_000_000) < int(fraction * 1_000_000)
    picked = order_clean.where(draw)
    firsts = picked.groupBy("order_id").agg(F.min("sales_date").alias("_first"))
    return picked.join(firsts, "order_id").select(
        F.year("_first").cast("int").alias("year"), F.month("_first").cast("int").alias("month"),
        "order_id", "menu_id", "sales_date", "quantity")


def calendar_range(order_clean: DataFrame) -> DataFrame:
    """Every date from the first to the last sales date (column ``day``)."""
    bounds = order_clean.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))


def weekday_seasonality_index(order_clean: DataFrame) -> DataFrame:
    """Per item and weekday: mean units on that weekday over every date of
    the sales range (0 on dates without sales), and its ratio to the item's
    mean over all dates."""
    days = calendar_range(order_clean).withColumn("day_of_week", iso_day_of_week("day"))
    dow_days = days.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("dow_days")) \
        .withColumn("range_days", F.sum("dow_days").over(Window.partitionBy()))
    units = order_clean.groupBy("menu_id", iso_day_of_week("sales_date").alias("day_of_week")).agg(
        F.sum("quantity").alias("units"))
    item_dow = order_clean.select("menu_id").distinct() \
        .select("menu_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_of_week"))
    full = item_dow.join(units, ["menu_id", "day_of_week"], "left") \
        .join(F.broadcast(dow_days), "day_of_week", "inner")  # seven rows, one per weekday
    avg_units = F.coalesce(F.col("units"), F.lit(0)).cast("double") / F.col("dow_days")
    total = F.sum(F.coalesce(F.col("units"), F.lit(0))).over(Window.partitionBy("menu_id"))
    mean_all = total.cast("double") / F.col("range_days")
    out = full.select("menu_id", "day_of_week", avg_units.alias("avg_units"), mean_all.alias("_mean"))
    return out.select("menu_id", "day_of_week", "avg_units",
                      F.when(F.col("_mean") != 0, F.col("avg_units") / F.col("_mean")).alias("index"))


def full_calendar_dimension(order_clean: DataFrame) -> DataFrame:
    """Gap-free calendar of the sales range with week numbers, week start,
    weekend and sales flags."""
    days = calendar_range(order_clean)
    sold = order_clean.select(F.col("sales_date").alias("day")).distinct().withColumn("has_sales", F.lit(True))
    out = days.join(sold, "day", "left")
    return out.select(
        "day", F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month"),
        iso_day_of_week("day").alias("day_of_week"),
        monday_week_number("day").alias("monday_week"),
        sunday_week_number(week_start("day")).alias("sunday_week"),
        week_start("day").alias("week_start"),
        (F.weekday("day") >= 5).alias("is_weekend"),
        F.coalesce(F.col("has_sales"), F.lit(False)).alias("has_sales"))


def late_order_lines(raw: DataFrame, max_days: int = 7, block_size: int = 1_000_000) -> DataFrame:
    """Raw rows that arrived more than ``max_days`` after a later-dated row.

    The high-water date of a row is the greatest date among rows with a
    smaller row_index.  Instead of one window over all rows (a single task),
    rows are cut into blocks of ``block_size`` consecutive indexes: each
    block's maximum feeds a running maximum over the block table, and within
    a block a window per block finishes the job in parallel.
    """
    rows = raw.select("row_index", "order_id", "menu_id",
                      require_date("sales_date", ORDER_DATE_FORMS, "sales_date").alias("sales_date"))
    rows = rows.where(F.col("sales_date").isNotNull()).withColumn("_block", F.floor(F.col("row_index") / block_size))
    block_max = rows.groupBy("_block").agg(F.max("sales_date").alias("_bmax"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_block", F.max("_bmax").over(before).alias("_prefix"))
    inner = Window.partitionBy("_block").orderBy("row_index").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_inner", F.max("sales_date").over(inner))
    joined = within.join(prefix, "_block", "left")
    high = F.greatest("_prefix", "_inner")
    out = joined.withColumn("high_water_date", high)
    late = out.where(F.datediff("high_water_date", "sales_date") > max_days)
    return late.select("row_index", "order_id", "menu_id", "sales_date", "high_water_date",
                       F.datediff("high_water_date", "sales_date").cast("int").alias("days_late"))


DATE_FORM_PATTERNS = (
    # (form, full-match regular expression, Spark pattern used to validate)
    ("iso", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("iso_time", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    ("month_first", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    ("year_slash", r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
)


def sales_date_forms(raw: DataFrame) -> DataFrame:
    """Count the text forms of non-NULL sales dates, the invalid dates of
    each form and the valid date range per form."""
    text = F.trim(F.col("sales_date"))
    form = F.lit("other")
    for name, regex, _ in reversed(DATE_FORM_PATTERNS):
        form = F.when(text.rlike(regex), F.lit(name)).otherwise(form)
    parsed = F.lit(None).cast("date")
    for name, _, pattern in reversed(DATE_FORM_PATTERNS):
        p = parse_date_forms(text, [pattern])
        parsed = F.when(F.col("form") == name, p).otherwise(parsed)
    d = raw.where(F.col("sales_date").isNotNull()).select(form.alias("form"), "sales_date")
    d = d.withColumn("_date", parsed)
    return d.groupBy("form").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when((F.col("form") != "other") & F.col("_date").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("invalid"),
        F.min("_date").alias("min_date"), F.max("_date").alias("max_date"))


def _column_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row for ``column`` of ``df``: rows, NULLs, missing-value tokens,
    exact distinct values and min/max as text.

    Equal values are counted first, one column at a time, so a task holds
    values of one column and no row is copied for each column.
    """
    value = F.col("value")
    counted = df.select(F.col(column).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    is_text = df.schema[column].dataType.simpleString() == "string"

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return counted.agg(
        rows_where(F.lit(True)).alias("rows"), rows_where(value.isNull()).alias("nulls"),
        (rows_where(is_missing_token("value")) if is_text else F.lit(0).cast("bigint")).alias("tokens"),
        F.count(value).cast("bigint").alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "*")


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of every raw table."""
    parts = [_column_profile(df, name, column) for name, df in tables.items() for column in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_bad_order_rows(raw: DataFrame) -> DataFrame:
    """Every raw order row with ``reason``: NULL when cleaning keeps it,
    'duplicate' for a later repeat of a kept row (quantity tokens mapped,
    row_index ignored, the smallest row_index stays), or 'missing_<column>'
    for the first NULL among order_id, menu_id, quantity, sales_date.

    Copies are told apart by a tag given to each raw row once (the rows are
    written with it, so it never changes).  The kept copy of a repeat
    group is a grouped minimum, reduced in every map task first, so even a
    group of copies holding a large share of all rows costs one small
    partial result per task; rows then meet the kept tags by a join on the
    tag, which is unique and so has no hot key.
    """
    key = ["order_id", "menu_id", "_q", "sales_date"]
    tagged = (raw.withColumn("_q", parse_whole_number("quantity"))
              .withColumn("_tag", F.monotonically_increasing_id()))
    tagged = write_through(tagged, "tagged-order-rows")
    kept = tagged.groupBy(*key).agg(F.min(F.struct("row_index", "_tag")).alias("_first")) \
        .select(F.col("_first._tag").alias("_tag"), F.lit(True).alias("_kept"))
    d = tagged.join(kept, "_tag", "left")
    reason = (F.when(F.col("_kept").isNull(), F.lit("duplicate"))
              .when(F.col("order_id").isNull(), F.lit("missing_order_id"))
              .when(F.col("menu_id").isNull(), F.lit("missing_menu_id"))
              .when(F.col("_q").isNull(), F.lit("missing_quantity"))
              .when(F.col("sales_date").isNull(), F.lit("missing_sales_date")))
    return d.select(*raw.columns, reason.alias("reason"))


def menu_price_history(menu_clean: DataFrame) -> DataFrame:
    """Start-dated versions as validity ranges: ``valid_to`` is the day before
    the item's next later effective date (NULL on its latest date)."""
    dates = menu_clean.select("menu_id", "effective_date").distinct()
    nxt = F.lead("effective_date").over(Window.partitionBy("menu_id").orderBy("effective_date"))
    ranges = dates.withColumn("valid_to", F.date_sub(nxt, 1))
    out = menu_clean.join(ranges, ["menu_id", "effective_date"], "inner")
    return out.select("menu_id", "name", "price", "cogs", F.col("effective_date").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


def price_change_impact(menu_clean: DataFrame, order_clean: DataFrame, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` days before and from each price change."""
    per_date = menu_clean.groupBy("menu_id", "effective_date").agg(F.max("price").alias("new_price"))
    prev = F.lag(F.struct("effective_date", "new_price")).over(
        Window.partitionBy("menu_id").orderBy("effective_date"))
    changes = per_date.withColumn("_prev", prev).where(F.col("_prev").isNotNull()).select(
        "menu_id", "effective_date", F.col("_prev.new_price").alias("old_price"), "new_price")
    units = order_clean.groupBy("menu_id", "sales_date").agg(F.sum("quantity").alias("units"))
    c = changes.select(F.col("menu_id").alias("_item"), F.col("effective_date").alias("_changed"))
    cond = ((units["menu_id"] == c["_item"])
            & (units["sales_date"] >= F.date_sub(c["_changed"], days))
            & (units["sales_date"] <= F.date_add(c["_changed"], days - 1)))
    hits = units.join(c, cond, "inner").select(
        "menu_id", F.col("_changed").alias("effective_date"),
        F.when(units["sales_date"] < c["_changed"], units["units"]).alias("_before"),
        F.when(units["sales_date"] >= c["_changed"], units["units"]).alias("_after"))
    sums = hits.groupBy("menu_id", "effective_date").agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
    out = changes.join(sums, ["menu_id", "effective_date"], "left")
    return out.select("menu_id", "effective_date", "old_price", "new_price",
                      F.coalesce("b", F.lit(0)).cast("bigint").alias("units_before"),
                      F.coalesce("a", F.lit(0)).cast("bigint").alias("units_after"))


def promotion_calendar(promotion_clean: DataFrame) -> DataFrame:
    """Per covered day: sorted distinct active ids, active rows, highest rate
    and highest cap."""
    days = promotion_days(promotion_clean)
    return days.groupBy("day").agg(
        F.array_sort(F.collect_set("id")).alias("promotion_ids"),
        F.count(F.lit(1)).cast("bigint").alias("active_promotions"),
        F.max("disc_value").alias("max_rate"), F.max("max_disc").alias("max_cap"))


def promotion_overlap_report(promotion_clean: DataFrame) -> DataFrame:
    """Every unordered pair of distinct promotion rows whose ranges share a
    day, with the shared span and the larger rate.

    Ranges meet in the years they touch; a pair counts in the year its shared
    span begins.  Rows are told apart by a tag, so equal rows pair up too.
    """
    tagged = write_through(promotion_clean.withColumn("_tag", F.monotonically_increasing_id()), "tagged-promotions")
    rows = by_year(tagged)
    a = rows.select("_year", F.struct(*tagged.columns).alias("a"))
    b = rows.select("_year", F.struct(*tagged.columns).alias("b"))
    start, end = F.greatest("a.start_date", "b.start_date"), F.least("a.end_date", "b.end_date")
    ordered = F.struct("a.id", "a._tag") < F.struct("b.id", "b._tag")
    out = a.join(b, "_year").where(ordered & (start <= end) & (F.col("_year") == F.year(start))) \
        .select("a", "b", start.alias("overlap_start"), end.alias("overlap_end"))
    return out.select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "overlap_start", "overlap_end",
        (F.datediff("overlap_end", "overlap_start") + 1).cast("int").alias("overlap_days"),
        F.greatest("a.disc_value", "b.disc_value").alias("combined_max_rate"))


def promotion_effectiveness(order_clean: DataFrame, menu_clean: DataFrame, promotion_clean: DataFrame,
                            base_days: int = 28) -> DataFrame:
    """Mean day sales during each promotion against the ``base_days`` before
    it on days with sales and no promotion."""
    priced = join_latest_price(order_clean, menu_clean).where(F.col("price").isNotNull())
    day_sales = priced.groupBy("sales_date").agg(
        F.sum((F.col("quantity").cast("decimal(20,0)") * F.col("price"))).alias("day_sales"))
    covered = active_promotions(order_clean, promotion_clean).select("day").distinct().withColumn("_promo", F.lit(True))
    days = day_sales.join(covered, day_sales["sales_date"] == covered["day"], "left") \
        .select("sales_date", "day_sales", F.coalesce("_promo", F.lit(False)).alias("_promo"))
    rows = promotion_clean.where(F.col("start_date") <= F.col("end_date")).select("id", "start_date", "end_date")
    keys = ["id", "start_date", "end_date"]
    p = rows.distinct().select(
        F.col("id").alias("_id"), F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    pkeys = ["_id", "_start", "_end"]
    renamed = dict(zip(pkeys, keys))
    during = days.join(p, F.col("sales_date").between(F.col("_start"), F.col("_end")), "inner") \
        .groupBy(*pkeys).agg(F.count(F.lit(1)).alias("promo_days"),
                             F.avg(F.col("day_sales").cast("double")).alias("promo_avg")) \
        .withColumnsRenamed(renamed)
    base_cond = ((F.col("sales_date") >= F.date_sub(F.col("_start"), base_days))
                 & (F.col("sales_date") < F.col("_start")) & ~F.col("_promo"))
    base = days.join(p, base_cond, "inner").groupBy(*pkeys).agg(
        F.count(F.lit(1)).alias("base_days"), F.avg(F.col("day_sales").cast("double")).alias("base_avg")) \
        .withColumnsRenamed(renamed)
    out = rows.join(during, keys, "left").join(base, keys, "left")
    lift = F.when(F.col("base_avg") != 0, F.col("promo_avg") / F.col("base_avg") - 1)
    return out.select("id", "start_date", "end_date",
                      F.coalesce("promo_days", F.lit(0)).cast("int").alias("promo_days"), "promo_avg",
                      F.coalesce("base_days", F.lit(0)).cast("int").alias("base_days"), "base_avg",
                      lift.alias("lift"))


def order_line_audit(raw: DataFrame, order_clean: DataFrame, menu_clean: DataFrame,
                     promotion_clean: DataFrame) -> DataFrame:
    """Order lines lost or multiplied at each cleaning and joining step.

    Price and promotion matches are counted per (item, date) group of clean
    rows, so the fact table is never fanned out to be audited.
    """
    typed = typed_order_rows(drop_index_column(raw))
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    complete = F.col("order_id").isNotNull() & F.col("menu_id").isNotNull() \
        & F.col("quantity").isNotNull() & F.col("sales_date").isNotNull()
    distinct = typed.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"),
                                    F.sum(complete.cast("bigint")).alias("complete_rows"))
    groups = order_clean.groupBy("menu_id", "sales_date").agg(F.count(F.lit(1)).alias("n"))
    versions = menu_clean.select(F.col("menu_id").alias("_m"), "effective_date")
    matched = groups.join(versions, (groups["menu_id"] == versions["_m"])
                          & (groups["sales_date"] >= versions["effective_date"]), "left") \
        .groupBy("menu_id", "sales_date", "n").agg(F.count("effective_date").alias("v"))
    active = active_promotions(order_clean, promotion_clean).groupBy("day").agg(F.count(F.lit(1)).alias("p"))
    g = matched.join(active, matched["sales_date"] == active["day"], "left") \
        .withColumn("p", F.coalesce("p", F.lit(0)))
    n = F.col("n")
    lines = g.agg(
        F.sum(n).alias("clean_rows"),
        F.sum(F.when(F.col("v") == 0, n).otherwise(0)).alias("unpriced_lines"),
        F.sum(F.when(F.col("v") >= 2, n).otherwise(0)).alias("multi_priced_lines"),
        F.sum(F.when((F.col("v") > 0) & (F.col("p") == 0), n).otherwise(0)).alias("unpromoted_lines"),
        F.sum(F.when((F.col("v") > 0) & (F.col("p") >= 2), n).otherwise(0)).alias("multi_promoted_lines"))
    one = raw_rows.withColumn("_k", F.lit(1)).join(distinct.withColumn("_k", F.lit(1)), "_k") \
        .join(lines.withColumn("_k", F.lit(1)), "_k")
    metrics = [
        ("raw_rows", F.col("raw_rows")),
        ("duplicate_rows", F.col("raw_rows") - F.col("distinct_rows")),
        ("incomplete_rows", F.col("distinct_rows") - F.col("complete_rows")),
        ("clean_rows", F.col("clean_rows")),
        ("unpriced_lines", F.col("unpriced_lines")),
        ("multi_priced_lines", F.col("multi_priced_lines")),
        ("unpromoted_lines", F.col("unpromoted_lines")),
        ("multi_promoted_lines", F.col("multi_promoted_lines")),
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("metric"),
                                 F.coalesce(value, F.lit(0)).cast("bigint").alias("value"))
                        for name, value in metrics])
    return one.select(F.explode(entries).alias("e")).select("e.metric", "e.value")
