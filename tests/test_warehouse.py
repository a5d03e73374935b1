"""Warehouse tables under fixed names, the audited publication and menu
corrections.  All rows are made up for the tests."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.jobs.common import clean_inputs, raw_menu, raw_orders, raw_promotions
from tillroll.jobs.warehouse import run_refresh_idempotence, run_refresh_warehouse
from tillroll.plans import corrections, refresh
from tillroll.plans.corrections import corrected_menu, latest_edits, restated_months
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_source
from tillroll.sources.warehouse import Warehouse


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, prefix=f"test_{uuid.uuid4().hex[:8]}_")


def values(df):
    return sorted(r[0] for r in df.collect())


def test_a_stopped_write_leaves_the_old_version(spark, warehouse):
    warehouse.replace("marts", {"m": spark.range(3), "n": spark.range(1)})
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error("stopped").cast("bigint")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace("marts", {"m": spark.range(5), "n": failing})
    assert (values(warehouse.table("marts", "m")), values(warehouse.table("marts", "n"))) == ([0, 1, 2], [0])
    warehouse.replace("marts", {"m": spark.range(5), "n": spark.range(2)})
    assert (values(warehouse.table("marts", "m")), values(warehouse.table("marts", "n"))) == ([0, 1, 2, 3, 4], [0, 1])


def test_two_versions_at_most_and_readers_can_finish(spark, warehouse, scratch):
    warehouse = Warehouse(spark, warehouse.prefix, scratch)
    old = warehouse.replace("staging", {"t": spark.range(2)})["t"]
    new = warehouse.replace("staging", {"t": warehouse.table("staging", "t").union(spark.range(7, 8))})["t"]
    assert values(old) == [0, 1] and values(new) == [0, 1, 7]
    warehouse.replace("staging", {"t": spark.range(4)})
    assert sorted(os.listdir(f"{scratch}/{warehouse.prefix}staging_tables/t")) == ["slot=a", "slot=b"]


def test_bad_marts_are_not_published(spark, warehouse, small_dir):
    i = clean_inputs(spark, small_dir)
    inputs = [(i.order_clean, i.menu_clean, i.promotion_clean), (i.order_clean, i.menu_clean.limit(0), i.promotion_clean)]
    got = refresh.audited_refreshes(inputs, warehouse).collect()
    assert [r["accepted"] for r in got] == [True] * 3 + [False] * 3
    assert {r["mart"]: r["row_count"] for r in got[:3]} == {r["mart"]: r["row_count"] for r in got[3:]}
    assert all(r["row_count"] > 0 for r in got)
    built = refresh.mart_tables(*inputs[0])
    wrong = built | {"weekly_sales": built["weekly_sales"].withColumn("weekly_quantity", F.col("weekly_quantity") + 1)}
    assert not refresh.publish_if_sound(wrong, warehouse)
    published = warehouse.table("published", "weekly_sales")
    assert published.exceptAll(built["weekly_sales"]).isEmpty() and built["weekly_sales"].exceptAll(published).isEmpty()


def test_latest_edits_replace_their_date(spark):
    menu = spark.sql("""SELECT 1L menu_id, 'a' name, 1.00BD price, 1.00BD cogs, date'2024-01-01' effective_date
                        UNION ALL SELECT 1, 'a', 2.00BD, 1.00BD, date'2024-01-01' UNION ALL SELECT 1, 'a', 3.00BD, 1.00BD, date'2024-02-01'""")
    edits = spark.sql("""SELECT * FROM VALUES
        (1L, 1L, 'b', 5.00BD, 1.00BD, date'2024-01-01', timestamp_ntz'2024-03-01 10:00:00'),
        (2L, 1L, 'c', 6.00BD, 1.00BD, date'2024-01-01', timestamp_ntz'2024-03-01 10:00:00'),
        (3L, 1L, NULL, 9.00BD, 1.00BD, date'2024-01-01', timestamp_ntz'2024-04-01 10:00:00'),
        (4L, 2L, 'd', 7.00BD, 1.00BD, date'2024-05-01', timestamp_ntz'2024-03-01 10:00:00')
        AS t(edit_id, menu_id, _name, price, cogs, effective_date, edited_at)""")
    got = corrected_menu(menu, latest_edits(edits)).select("menu_id", "name", F.col("price").cast("int")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 3), (1, "c", 6), (2, "d", 7)]


def test_corrected_marts_equal_a_full_build(spark, warehouse, small_dir):
    refresh.stage_tables(raw_orders(spark, small_dir), raw_menu(spark, small_dir), raw_promotions(spark, small_dir), warehouse)
    corrections.build_marts(warehouse)
    edits = read_source(spark, small_dir, "menu_edits")
    changes = corrections.apply_menu_corrections(warehouse, edits)
    full = refresh.mart_tables(*(warehouse.table("staging", t) for t in ("order_clean", "menu_clean", "promotion_clean")))
    for name, mart in full.items():
        kept = warehouse.table("marts", name)
        assert kept.count() == mart.count() and kept.exceptAll(mart).isEmpty()
    assert not changes.isEmpty()
    agg = warehouse.table("marts", corrections.AGGREGATE)
    assert not agg.isEmpty() and restated_months(agg, agg).isEmpty()
    assert corrections.apply_menu_corrections(warehouse, edits).isEmpty()


def test_comparison_of_two_refreshes_outlives_later_refreshes(spark, small_dir):
    compared = run_refresh_idempotence(spark, small_dir)
    for _ in range(2):
        run_refresh_warehouse(spark, small_dir)
    rows = compared.collect()
    assert len(rows) == 10 and all(r["identical"] and r["rows_first"] == r["rows_second"] > 0 for r in rows)


def sold_line_tables(spark) -> set:
    return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("tillroll/sold-lines-*"))


def test_refreshes_of_the_same_orders_count_them_once(spark, warehouse, small_dir):
    i = clean_inputs(spark, small_dir)
    before = sold_line_tables(spark)
    refresh.audited_refreshes([(i.order_clean, i.menu_clean.limit(0), i.promotion_clean)] * 2, warehouse)
    assert len(sold_line_tables(spark) - before) == 1


def test_corrections_count_order_lines_once(spark, warehouse, small_dir):
    refresh.stage_tables(raw_orders(spark, small_dir), raw_menu(spark, small_dir), raw_promotions(spark, small_dir), warehouse)
    corrections.build_marts(warehouse)
    before = sold_line_tables(spark)
    corrections.apply_menu_corrections(warehouse, read_source(spark, small_dir, "menu_edits"))
    assert sold_line_tables(spark) == before
