"""Cleaning jobs for the three raw sources and the calendar of sales dates.

Each job turns one raw table into its staged form:

* ``clean_orders``: the order-line export becomes one row per order, item and
  sales date with the summed quantity;
* ``clean_menu``: the price list keeps each distinct complete version;
* ``clean_promotions``: the promotion sheet gets typed, inclusive date ranges;
* ``period_dimension``: every observed sales date with its week and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import (ORDER_DATE_FORMS, PROMOTION_DATE_FORMS, monday_week_number,
                                      require_date)
from tillroll.functions.text import parse_whole_number
from tillroll.operators.cleaning import (drop_duplicate_rows, drop_incomplete_rows, normalize_headers,
                                         rename_columns)

ORDER_KEY = ("order_id", "menu_id", "sales_date")
ORDER_COLUMNS = ("order_id", "menu_id", "quantity", "sales_date")


def drop_index_column(raw: DataFrame, name: str = "row_index") -> DataFrame:
    """Remove the export's leading index column (by name, else the first one)."""
    if name in raw.columns:
        return raw.drop(name)
    return raw.drop(raw.columns[0])


def typed_order_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw order rows with normalised headers, ids as bigint and quantity
    parsed (missing-value tokens become NULL); sales_date stays raw text.
    Columns in ``keep`` are taken over."""
    df = normalize_headers(raw)
    return df.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("menu_id").cast("bigint").alias("menu_id"),
        parse_whole_number(F.col("quantity").cast("string")).alias("quantity"),
        F.col("sales_date").cast("string").alias("sales_date"), *keep)


def merge_order_lines(rows: DataFrame) -> DataFrame:
    """Sum quantity per order, item and parsed sales date."""
    return rows.groupBy(*ORDER_KEY).agg(F.sum("quantity").cast("bigint").alias("quantity"))


def clean_order_rows(rows: DataFrame) -> DataFrame:
    """Clean typed order rows (see :func:`typed_order_rows`) into order_clean.

    Rows with a NULL are removed before exact repeats: a row holding a NULL
    never survives either way, and filtering first keeps the NULL keys out
    of the shuffle.  Repeats are then compared with the date still as raw
    text, so lines differing only in date form or time of day both count.

    Both the repeat removal and the sum run as partial aggregations before
    their exchanges, so a row repeated many times (or a hot order) is
    collapsed inside each map task instead of landing whole on one reducer.
    """
    complete = drop_incomplete_rows(rows.select(*ORDER_COLUMNS))
    distinct = drop_duplicate_rows(complete)
    dated = distinct.withColumn("sales_date", require_date("sales_date", ORDER_DATE_FORMS, "sales_date"))
    return merge_order_lines(dated).select(*ORDER_KEY, "quantity")


def clean_orders(raw: DataFrame, sort: bool = True) -> DataFrame:
    """Raw order-line export (index column included) to order_clean."""
    out = clean_order_rows(typed_order_rows(drop_index_column(raw)))
    return out.orderBy(*ORDER_KEY) if sort else out


def clean_menu(raw: DataFrame) -> DataFrame:
    """Price list to menu_clean: distinct complete versions, ``_name`` renamed
    to ``name``; texts are kept as given and extra columns pass through."""
    df = rename_columns(normalize_headers(raw), {"_name": "name"})
    df = drop_incomplete_rows(drop_duplicate_rows(df))
    typed = {
        "menu_id": F.col("menu_id").cast("bigint"),
        "price": F.col("price").cast("decimal(12,2)"),
        "cogs": F.col("cogs").cast("decimal(12,2)"),
        "effective_date": F.col("effective_date").cast("date"),
    }
    df = df.withColumns(typed)
    first = ["menu_id", "name", "price", "cogs", "effective_date"]
    return df.select(*first, *[c for c in df.columns if c not in first])


def clean_promotions(raw: DataFrame) -> DataFrame:
    """Promotion sheet to promotion_clean with inclusive date ranges.

    Rates and caps keep their values (a rate typed as 15 stays 15) and
    reversed ranges are kept; they simply cover no day downstream.
    """
    df = drop_incomplete_rows(drop_duplicate_rows(normalize_headers(raw)))
    typed = {
        "id": F.col("id").cast("bigint"),
        "start_date": require_date(F.col("start_date").cast("string"), PROMOTION_DATE_FORMS, "start_date"),
        "end_date": require_date(F.col("end_date").cast("string"), PROMOTION_DATE_FORMS, "end_date"),
        "disc_value": F.col("disc_value").cast("decimal(12,4)"),
        "max_disc": F.col("max_disc").cast("decimal(12,2)"),
    }
    df = df.withColumns(typed)
    first = ["id", "promo_name", "start_date", "end_date", "disc_value", "max_disc"]
    return df.select(*[c for c in first if c in df.columns], *[c for c in df.columns if c not in first])


def period_dimension(order_clean: DataFrame) -> DataFrame:
    """One row per observed sales date with Monday-first week and month."""
    dates = order_clean.select("sales_date").distinct()
    return dates.select("sales_date",
                        monday_week_number("sales_date").alias("week"),
                        F.month("sales_date").cast("int").alias("month"))
