"""Runnable jobs for staging, publishing and the full refresh.

Each job replaces the warehouse tables it names and returns what it wrote as
rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.common import clean_inputs, raw_menu, raw_orders, raw_promotions
from tillroll.operators.checks import check_outputs
from tillroll.plans import corrections, refresh
from tillroll.session import fresh_work_dir, write_through
from tillroll.sources.tables import preview_table, read_source, replace_named_table, row_counts
from tillroll.sources.warehouse import Warehouse


def _raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return raw_orders(spark, data_dir), raw_menu(spark, data_dir), raw_promotions(spark, data_dir)


def _marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    i = clean_inputs(spark, data_dir)
    return refresh.mart_tables(i.order_clean, i.menu_clean, i.promotion_clean)


def run_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four cleaned tables and count each one read back."""
    return row_counts(refresh.stage_tables(*_raw_tables(spark, data_dir), Warehouse(spark)))


def run_publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts and publish whole copies, keyed by name."""
    return row_counts(refresh.publish_marts(_marts(spark, data_dir), Warehouse(spark)))


def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh; one row per written table (layer.name, row_count)."""
    return row_counts(refresh.refresh_warehouse(*_raw_tables(spark, data_dir), Warehouse(spark)))


def run_refresh_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice on the same input and compare every table.

    Both versions are read again for the comparison, so they lie in databases
    of their own, where no other refresh replaces them meanwhile, and the
    comparison is written before it is returned.
    """
    own = Warehouse(spark, prefix=f"idempotence_{uuid.uuid4().hex[:8]}_")
    return write_through(refresh.refresh_idempotence(*_raw_tables(spark, data_dir), own), "idempotence")


def run_check_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then check the staged order and period tables and the marts."""
    tables = refresh.refresh_warehouse(*_raw_tables(spark, data_dir), Warehouse(spark))
    return check_outputs({
        "order_clean": (tables["staging.order_clean"], ["order_id", "menu_id", "sales_date"]),
        "period_clean": (tables["staging.period_clean"], ["sales_date"]),
        "daily_sales": (tables["marts.daily_sales"], ["sales_date", "menu_id"]),
        "weekly_sales": (tables["marts.weekly_sales"], ["weekly_sales_id"]),
        "mtd_sales": (tables["marts.mtd_sales"], ["sales_date", "menu_id"]),
    })


def run_preview_table(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Write the daily mart, then read back its first ``n`` rows by id."""
    warehouse = Warehouse(spark)
    warehouse.replace("marts", {"daily_sales": _marts(spark, data_dir)["daily_sales"]})
    return preview_table(warehouse.table("marts", "daily_sales"), n, "sales_id")


def run_replace_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order_lines twice under one catalog table name and read it back.

    The table lives in a database located under the shared checkpoint root.
    """
    root = fresh_work_dir(spark, "catalog")
    database = "tillroll_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    name = f"{database}.order_lines_copy"
    source = raw_orders(spark, data_dir)
    replace_named_table(spark, source, name)
    return replace_named_table(spark, source, name)


def run_apply_menu_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the tables and build the marts, then apply the menu edits: the
    months that they restate."""
    warehouse = Warehouse(spark)
    refresh.stage_tables(*_raw_tables(spark, data_dir), warehouse)
    corrections.build_marts(warehouse)
    return corrections.apply_menu_corrections(warehouse, read_source(spark, data_dir, "menu_edits"))
