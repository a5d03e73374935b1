"""A tiny hand-worked example of the three raw sources and the tables the
jobs must build from it.

Orders: row 4 repeats row 3, and row 5 merges with them; row 9 predates its
item's first price, row 10 names an unknown item and row 11 has no quantity.
Menu: item 1 has two prices; the repeated row and the unnamed row go.
Promotions: 1 and 2 overlap on Monday 29 January; 3 covers no Monday; 4 has
no cap and is dropped.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType)

ORDER_LINES_SCHEMA = StructType([
    StructField("row_index", LongType(), False),
    StructField("order_id", LongType()),
    StructField("menu_id", LongType()),
    StructField("quantity", StringType()),
    StructField("sales_date", StringType()),
])

MENU_PRICES_SCHEMA = StructType([
    StructField("menu_id", LongType(), False),
    StructField("_name", StringType()),
    StructField("price", DecimalType(12, 2)),
    StructField("cogs", DecimalType(12, 2)),
    StructField("effective_date", DateType()),
])

PROMOTION_SHEET_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("promo_name", StringType()),
    StructField("start_date", StringType()),
    StructField("end_date", StringType()),
    StructField("disc_value", DoubleType()),
    StructField("max_disc", DoubleType()),
])

ORDER_ROWS = [
    (0, 1, 2, "1", "2023-12-31"),
    (1, 2, 2, "2", "2024-01-01"),
    (2, 3, 1, "1", "2024-01-29"),
    (3, 4, 1, "1", "2024-01-30"),
    (4, 4, 1, "1", "2024-01-30"),
    (5, 4, 1, "2", "2024-01-30"),
    (6, 5, 1, "1", "2024-02-01"),
    (7, 5, 2, "2", "2024-02-01"),
    (8, 6, 2, "1", "2024-02-07"),
    (9, 7, 3, "1", "2024-02-07"),
    (10, 8, 9, "1", "2024-02-08"),
    (11, 9, 1, None, "2024-02-09"),
]


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


MENU_ROWS = [
    (1, "Latte", Decimal("100"), Decimal("40"), _d("2023-12-01")),
    (1, "Latte", Decimal("120"), Decimal("50"), _d("2024-02-01")),
    (2, "Tea", Decimal("50"), Decimal("20"), _d("2023-12-01")),
    (3, "Cake", Decimal("80"), Decimal("30"), _d("2024-03-01")),
    (2, "Tea", Decimal("50"), Decimal("20"), _d("2023-12-01")),
    (4, None, Decimal("60"), Decimal("25"), _d("2023-12-01")),
]

PROMOTION_ROWS = [
    (1, "Winter A", "2024-01-29", "2024-01-30", 0.10, 25.0),
    (2, "Winter B", "2024-01-28", "2024-01-29", 0.20, 15.0),
    (3, "Winter C", "2024-02-07", "2024-02-08", 0.50, 100.0),
    (4, "New year", "2024-01-01", "2024-01-02", 0.30, None),
]

ORDER_CLEAN = [
    (1, 2, "2023-12-31", 1), (2, 2, "2024-01-01", 2), (3, 1, "2024-01-29", 1), (4, 1, "2024-01-30", 3),
    (5, 1, "2024-02-01", 1), (5, 2, "2024-02-01", 2), (6, 2, "2024-02-07", 1), (7, 3, "2024-02-07", 1),
    (8, 9, "2024-02-08", 1),
]

PERIOD_CLEAN = [
    ("2023-12-31", "52", 12), ("2024-01-01", "01", 1), ("2024-01-29", "05", 1), ("2024-01-30", "05", 1),
    ("2024-02-01", "05", 2), ("2024-02-07", "06", 2), ("2024-02-08", "06", 2),
]

DAILY_SALES = [
    (1, "2023-12-31", 2, 1, "50", "20", "0", "30"),
    (2, "2024-01-01", 2, 2, "100", "40", "0", "60"),
    (3, "2024-01-29", 1, 2, "200", "80", "25", "95"),
    (4, "2024-01-30", 1, 3, "300", "120", "25", "155"),
    (5, "2024-02-01", 1, 2, "220", "90", "0", "130"),
    (6, "2024-02-01", 2, 2, "100", "40", "0", "60"),
    (7, "2024-02-07", 2, 1, "50", "20", "25", "5"),
]

WEEKLY_SALES = [
    (1, 52, 2, 0, 1, "50", "20", None, None),
    (2, 0, 2, 0, 2, "100", "40", None, None),
    (3, 4, 1, 2, 7, "720", "290", "25", "405"),
    (4, 4, 2, 0, 2, "100", "40", "20", "40"),
    (5, 5, 2, 3, 1, "50", "20", None, None),
]

MTD_SALES = [
    (1, 2023, 12, "2023-12-31", 2, 0, 1, "50", "20", "0", "30"),
    (2, 2024, 1, "2024-01-01", 2, 0, 2, "100", "40", "0", "60"),
    (3, 2024, 1, "2024-01-29", 1, 2, 2, "200", "80", "25", "95"),
    (4, 2024, 1, "2024-01-30", 1, 1, 5, "500", "200", "50", "250"),
    (5, 2024, 2, "2024-02-01", 1, 0, 2, "220", "90", "0", "130"),
    (6, 2024, 2, "2024-02-01", 2, 0, 2, "100", "40", "0", "60"),
    (7, 2024, 2, "2024-02-07", 2, 3, 3, "150", "60", "25", "65"),
]


def raw_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw sources of the example as DataFrames."""
    return (spark.createDataFrame(ORDER_ROWS, ORDER_LINES_SCHEMA),
            spark.createDataFrame(MENU_ROWS, MENU_PRICES_SCHEMA),
            spark.createDataFrame(PROMOTION_ROWS, PROMOTION_SHEET_SCHEMA))


def as_text(rows) -> list[tuple]:
    """Rows with dates as ISO text and decimals normalised, for comparison."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.date):
                vals.append(v.isoformat())
            elif isinstance(v, Decimal):
                vals.append(format(v.normalize(), "f"))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out
