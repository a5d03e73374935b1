"""Reports and streams whose work must grow in step with their input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.operators.checks import same_rows
from tillroll.operators.joins import join_active_promotions
from tillroll.plans import orders, reports
from tillroll.streaming.orders import first_rows_table, run_first_rows_stream

D = dt.date
RAW = "row_index bigint, order_id bigint, menu_id bigint, quantity string, sales_date string"
#: Made-up order rows: a repeat, a missing quantity and another form of "2".
ROWS = [(0, 1, 7, "2", "2023-01-01"), (1, 1, 7, "2.0", "2023-01-01"), (2, 2, 7, "NA", "2023-01-02"), (3, 2, 8, "1", None)]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_promotion_totals_match_copied_lines(spark):
    terms = [(1, "0.1", "3"), (1, "0.2", "1"), (2, "-0.1", "-2"), (3, "0", "-1"), (4, "0.5", "0"), (5, "0", "4")]
    promotions = spark.createDataFrame(
        [(i, D(2023, 3, 1), D(2023, 3, 1 + n), Decimal(rate), Decimal(cap)) for n, (i, rate, cap) in enumerate(terms)],
        "id bigint, start_date date, end_date date, disc_value decimal(12,4), max_disc decimal(12,2)")
    priced = spark.range(400).selectExpr(
        "id % 9 AS menu_id", "date_add(DATE'2023-02-28', int(id % 8)) AS sales_date", "1 + id % 3 AS lines",
        "CAST((id * 37 % 900) / 10 - 20 AS decimal(38,2)) AS line_sales")
    copies = join_active_promotions(priced, promotions).where("promotion_id IS NOT NULL") \
        .withColumn("d", F.expr("least(line_sales * disc_value, max_disc) * lines"))
    by_day = copies.groupBy("sales_date", "promotion_id").agg(
        F.sum("lines"), F.sum(F.expr("line_sales * lines")), F.sum("d"), F.countDistinct("menu_id"))
    got = reports.promotion_discount_by_day(priced, promotions).select(
        "sales_date", "promotion_id", "line_copies", "discounted_sales", "discount", "items")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, by_day.collect()))
    hits = copies.groupBy("promotion_id").agg(
        F.sum("lines"), F.sum(F.expr("IF(line_sales * disc_value > max_disc, lines, 0)")), F.sum("d"))
    got = reports.discount_cap_hits(priced, promotions).select("promotion_id", "lines", "capped_lines", "total_discount")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, hits.collect()))


def test_profile_copies_no_row_for_each_column(spark):
    profile = orders.data_quality_profile({"t": spark.createDataFrame(ROWS, RAW)})
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    got = {r.column_name: tuple(r)[2:] for r in profile.collect()}
    assert got["quantity"] == (4, 0, 1, 4, "1", "NA")
    assert got["sales_date"] == (4, 1, 0, 2, "2023-01-01", "2023-01-02")


def test_flagged_rows_come_from_written_rows(spark):
    flagged = orders.flag_bad_order_rows(spark.createDataFrame(ROWS, RAW))
    assert flagged.inputFiles()
    assert {r.row_index: r.reason for r in flagged.collect()} == {
        0: None, 1: "duplicate", 2: "missing_quantity", 3: "missing_sales_date"}


def test_same_rows_reads_each_table_once(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, t string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "n int, t string")
    assert _plan(same_rows(a, b)).count("LogicalRDD") == 2
    assert [same_rows(x, y).first()[0] for x, y in ((a, b), (a, a), (a, a.limit(0)))] == [False, True, False]


def test_first_rows_are_remembered_on_disk(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before, source = spark.conf.get(key), f"{scratch}/rows"
    for part in (ROWS[1:], ROWS[:1]):
        spark.createDataFrame(part, RAW).coalesce(1).write.mode("append").parquet(source)
        run_first_rows_stream(spark, source, f"{scratch}/table", f"{scratch}/checkpoint")
    assert sorted(r.row_index for r in first_rows_table(spark, f"{scratch}/table").collect()) == [0, 2, 3]
    kept = {f.suffix for f in Path(f"{scratch}/checkpoint/state").rglob("*") if f.is_file()}
    assert ".changelog" in kept and ".delta" not in kept
    assert spark.conf.get(key) == before
