"""Month-partitioned merges and the stream that feeds them, on the
hand-worked example."""

from __future__ import annotations

import os
from pathlib import Path

from fixtures import DAILY_SALES, MTD_SALES, ORDER_CLEAN, WEEKLY_SALES, as_text, raw_tables
from pyspark.sql import functions as F

from tillroll.plans import cleaning
from tillroll.plans.incremental import MonthlyStore
from tillroll.plans.running import RunningMarts
from tillroll.session import checkpoint_root
from tillroll.streaming.orders import run_mart_stream, run_order_stream


def test_merge_equals_full_clean_and_is_idempotent(spark, scratch):
    orders, menu, promotions = raw_tables(spark)
    store = MonthlyStore(os.path.join(scratch, "store"))
    store.load(orders.where(F.col("row_index") < 6))
    batch = orders.where(F.col("row_index") >= 3)
    store.merge(batch)
    first = sorted(as_text(store.order_clean(spark).collect()))
    store.merge(batch)
    assert sorted(as_text(store.order_clean(spark).collect())) == first == sorted(ORDER_CLEAN)


def test_merging_known_rows_rewrites_nothing(spark, scratch):
    orders, _, _ = raw_tables(spark)
    store = MonthlyStore(os.path.join(scratch, "store"))
    store.merge(orders)
    files = set(Path(store.root).rglob("*.parquet"))
    store.merge(orders)
    assert set(Path(store.root).rglob("*.parquet")) == files


def test_month_rebuild_renumbers_ids(spark, scratch):
    orders, menu, promotions = raw_tables(spark)
    menu_clean, promotion_clean = cleaning.clean_menu(menu), cleaning.clean_promotions(promotions)
    store = MonthlyStore(os.path.join(scratch, "store"))
    store.load(orders.where(F.col("row_index") != 1))
    store.build_marts(spark, menu_clean, promotion_clean)
    months = store.merge(orders.where(F.col("row_index") == 1))
    assert [r[0].isoformat() for r in months.collect()] == ["2024-01-01"]
    store.build_marts(spark, menu_clean, promotion_clean, months)
    built = store.numbered_marts(spark)
    for name, expected in (("daily_sales", DAILY_SALES), ("weekly_sales", WEEKLY_SALES), ("mtd_sales", MTD_SALES)):
        assert as_text(built[name].orderBy(built[name].columns[0]).collect()) == expected


def test_marts_price_order_lines_once(spark, scratch):
    orders, menu, promotions = raw_tables(spark)
    menu_clean, promotion_clean = cleaning.clean_menu(menu), cleaning.clean_promotions(promotions)
    store = MonthlyStore(os.path.join(scratch, "store"))
    store.load(orders)
    written = Path(checkpoint_root(spark).removeprefix("file:")) / "tillroll"
    before = set(written.glob("sold-lines-*"))
    store.build_marts(spark, menu_clean, promotion_clean)
    assert len(set(written.glob("sold-lines-*")) - before) == 1


def test_stream_stop_and_restart(spark, scratch):
    orders, _, _ = raw_tables(spark)
    source, checkpoint = os.path.join(scratch, "source"), os.path.join(scratch, "checkpoint")
    store = MonthlyStore(os.path.join(scratch, "store"))
    orders.where(F.col("row_index") < 5).coalesce(1).write.parquet(source)
    run_order_stream(spark, source, store, checkpoint)
    orders.where(F.col("row_index") >= 5).coalesce(1).write.mode("append").parquet(source)
    run_order_stream(spark, source, store, checkpoint)
    run_order_stream(spark, source, store, checkpoint)
    assert sorted(as_text(store.order_clean(spark).collect())) == sorted(ORDER_CLEAN)


def test_running_marts_add_up_to_full_builds(spark, scratch):
    orders, menu, promotions = raw_tables(spark)
    menu_clean, promotion_clean = cleaning.clean_menu(menu), cleaning.clean_promotions(promotions)
    source, checkpoint = os.path.join(scratch, "source"), os.path.join(scratch, "checkpoint")
    running = RunningMarts(os.path.join(scratch, "marts"))
    for low, high in ((4, 99), (0, 4), (2, 99)):  # late rows, then repeats
        orders.where(F.col("row_index").between(low, high - 1)).coalesce(1).write.mode("append").parquet(source)
        run_mart_stream(spark, source, running, checkpoint, menu_clean, promotion_clean)
    running.absorb(orders.where("row_index >= 2"), 2, menu_clean, promotion_clean)  # the last batch runs again
    for rows, expected in ((running.daily_sales(spark), DAILY_SALES), (running.mtd_rows(spark), MTD_SALES),
                           (running.weekly_sales(spark, promotion_clean).drop("week_start"), WEEKLY_SALES)):
        assert sorted(as_text(rows.collect())) == sorted(row[1:] for row in expected)


def test_running_marts_write_only_what_a_batch_changes(spark, scratch):
    orders, menu, promotions = raw_tables(spark)
    menu_clean, promotion_clean = cleaning.clean_menu(menu), cleaning.clean_promotions(promotions)
    running = RunningMarts(os.path.join(scratch, "marts"))
    running.absorb(orders.where("row_index <> 1"), 0, menu_clean, promotion_clean)
    running.absorb(orders.where("row_index = 1"), 1, menu_clean, promotion_clean)
    changed = spark.read.parquet(os.path.join(running.root, "daily_changes", "batch_id=1"))
    assert changed.count() == 1
