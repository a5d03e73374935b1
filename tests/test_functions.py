"""Column functions: date forms, week numbers, tokens and capped discounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.functions.dates import (ORDER_DATE_FORMS, PROMOTION_DATE_FORMS, monday_week_number,
                                      require_date, sunday_week_number, week_start)
from tillroll.functions.money import capped_discount, capped_discount_or_cap
from tillroll.functions.text import parse_whole_number

# (date, Monday-first week, its Monday, Sunday-first week of that Monday)
WEEK_CASES = [
    ("2021-01-01", "00", "2020-12-28", 52),
    ("2023-01-01", "00", "2022-12-26", 52),
    ("2024-01-01", "01", "2024-01-01", 0),
    ("2024-02-29", "09", "2024-02-26", 8),
    ("2024-12-30", "53", "2024-12-30", 52),
]


def test_week_numbers(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in WEEK_CASES], "d date")
    monday = week_start("d")
    rows = df.select(monday_week_number("d").alias("w"), monday.alias("m"),
                     sunday_week_number(monday).alias("u")).collect()
    got = [(r["w"], r["m"].isoformat(), r["u"]) for r in rows]
    assert got == [tuple(c[1:]) for c in WEEK_CASES]


def test_week_numbers_match_strftime_over_many_years(spark):
    days = spark.range(0, 366 * 12).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int"))
                                           .alias("d"))
    rows = days.select("d", monday_week_number("d").alias("w"),
                       sunday_week_number("d").alias("u")).collect()
    for r in rows:
        assert r["w"] == r["d"].strftime("%W")
        assert r["u"] == int(r["d"].strftime("%U"))


def test_order_date_forms(spark):
    texts = ["2024-01-02", "2024-01-02 13:45:00", "01/02/2024", "01/02/2024", "2024/01/02", " 2024-01-02 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(require_date("t", ORDER_DATE_FORMS, "date")).collect()]
    assert got == [dt.date(2024, 1, 2)] * len(texts)


def test_promotion_date_forms(spark):
    df = spark.createDataFrame([("2024-03-05",), ("3/5/2024",), ("2024-03-05 00:00:00",), (None,)], "t string")
    got = [r[0] for r in df.select(require_date("t", PROMOTION_DATE_FORMS, "date")).collect()]
    assert got == [dt.date(2024, 3, 5)] * 3 + [None]


@pytest.mark.parametrize("bad", ["junk", "2024-02-30", "2024"])
def test_bad_date_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(PySparkException):
        df.select(require_date("t", ORDER_DATE_FORMS, "sales_date")).collect()


def test_whole_numbers(spark):
    texts = ["3", " 2", "2.0", "NA", "n/a", "null", "NaN", "", "  ", "-1", "0", "2.5", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_whole_number("t")).collect()]
    assert got == [3, 2, 2, None, None, None, None, None, None, -1, 0, None, None, None]


def test_capped_discount_null_rules(spark):
    rows = [(Decimal("100"), Decimal("0.1"), Decimal("25")),
            (Decimal("500"), Decimal("0.1"), Decimal("25")),
            (Decimal("100"), None, Decimal("25")),
            (Decimal("-50"), Decimal("0.2"), Decimal("5"))]
    df = spark.createDataFrame(rows, "a decimal(12,2), r decimal(12,4), c decimal(12,2)")
    out = df.select(capped_discount(F.col("a"), F.col("r"), F.col("c")).alias("least"),
                    capped_discount_or_cap(F.col("a"), F.col("r"), F.col("c")).alias("case")).collect()
    assert [(r[0], r[1]) for r in out] == [
        (Decimal("10.000000"), Decimal("10.000000")), (Decimal("25.000000"), Decimal("25.000000")),
        (None, Decimal("25.000000")), (Decimal("-10.000000"), Decimal("-10.000000"))]


def test_date_forms_of_each_source(spark):
    from tillroll.functions.dates import ORDER_DATE_FORMS, PROMOTION_DATE_FORMS, parse_date_forms

    texts = ["2024-03-05", "2024-03-05 00:00:00", "2024-03-05 13:45:00", "03/05/2024", "3/5/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    accepted = {forms: {r["t"] for r in df.where(parse_date_forms("t", forms).isNotNull()).collect()}
                for forms in (ORDER_DATE_FORMS, PROMOTION_DATE_FORMS)}
    assert set(texts) - accepted[ORDER_DATE_FORMS] == {"3/5/2024"}
    assert set(texts) - accepted[PROMOTION_DATE_FORMS] == {"2024-03-05 13:45:00"}
