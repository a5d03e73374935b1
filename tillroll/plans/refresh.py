"""Full refresh of the warehouse: clean, stage, build marts, publish.

One Spark application runs the whole chain of steps: the three
sources are cleaned and staged with the calendar, the marts are built from
the staged tables (never from in-memory leftovers), and whole copies of the
marts are published under their own names.  Tables are replaced layer by
layer, so a rerun, including one after a failed or stopped run, leaves the
same tables behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.checks import same_rows
from tillroll.plans import cleaning, marts
from tillroll.plans.reports import mart_consistency_check
from tillroll.session import write_through
from tillroll.sources.tables import row_counts
from tillroll.sources.warehouse import Warehouse


def stage_tables(raw_orders: DataFrame, raw_menu: DataFrame, raw_promotions: DataFrame,
                 warehouse: Warehouse) -> dict[str, DataFrame]:
    """Clean the sources and stage the four tables; the calendar is derived
    from the staged order table so cleaning runs once."""
    staged = warehouse.stage("staging", {
        "order_clean": cleaning.clean_orders(raw_orders, sort=False),
        "menu_clean": cleaning.clean_menu(raw_menu),
        "promotion_clean": cleaning.clean_promotions(raw_promotions),
    })
    staged |= warehouse.stage("staging", {"period_clean": cleaning.period_dimension(staged["order_clean"])})
    warehouse.switch("staging", staged)
    return staged


def mart_tables(order_clean: DataFrame, menu_clean: DataFrame, promotion_clean: DataFrame) -> dict[str, DataFrame]:
    """The three marts by name, not written yet.  The per-day aggregate that
    feeds them all is written once."""
    return marts_of_sold_lines(marts.sold_lines(order_clean), menu_clean, promotion_clean)


def marts_of_sold_lines(sold: DataFrame, menu_clean: DataFrame, promotion_clean: DataFrame) -> dict[str, DataFrame]:
    """The same from order lines that are counted already."""
    agg = write_through(marts.aggregate_sold_lines(sold, menu_clean, promotion_clean), "daily-aggregate")
    return {"daily_sales": marts.daily_sales(agg), "weekly_sales": marts.weekly_sales(agg, promotion_clean),
            "mtd_sales": marts.mtd_sales(agg)}


def publish_marts(built: Mapping[str, DataFrame], warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish whole copies of the marts, each under its own name (inputs are
    matched by name, never by position)."""
    return warehouse.replace("published", built)


def refresh_warehouse(raw_orders: DataFrame, raw_menu: DataFrame, raw_promotions: DataFrame,
                      warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run the whole refresh; returns every table, as ``layer.name``."""
    staged = stage_tables(raw_orders, raw_menu, raw_promotions, warehouse)
    built = warehouse.replace("marts", mart_tables(staged["order_clean"], staged["menu_clean"], staged["promotion_clean"]))
    published = publish_marts(built, warehouse)
    return {f"{layer}.{name}": df for layer, tables in (("staging", staged), ("marts", built), ("published", published))
            for name, df in tables.items()}


def refresh_idempotence(raw_orders: DataFrame, raw_menu: DataFrame, raw_promotions: DataFrame,
                        warehouse: Warehouse) -> DataFrame:
    """Run the refresh twice and compare every table with the version that
    the second run replaced: both row counts, and whether the two hold the
    same multiset of rows."""
    first = refresh_warehouse(raw_orders, raw_menu, raw_promotions, warehouse)
    second = refresh_warehouse(raw_orders, raw_menu, raw_promotions, warehouse)
    same = reduce(DataFrame.unionByName, [same_rows(first[name], df).select(F.lit(name).alias("table_name"), "identical")
                                          for name, df in second.items()])
    return row_counts(first).withColumnRenamed("row_count", "rows_first") \
        .join(row_counts(second).withColumnRenamed("row_count", "rows_second"), "table_name").join(same, "table_name") \
        .select("table_name", "rows_first", "rows_second", "identical")


def publish_if_sound(built: Mapping[str, DataFrame], warehouse: Warehouse) -> bool:
    """Publish the three marts if each has rows and together they pass every
    consistency check.  Readers see all three or none of them.  Otherwise the
    published marts stay as they were.  No other version is left behind."""
    staged = warehouse.stage("published", built)
    failed = mart_consistency_check(*(staged[m] for m in ("daily_sales", "weekly_sales", "mtd_sales"))).where("failures > 0")
    sound = all(df.head(1) for df in staged.values()) and not failed.head(1)
    if sound:
        warehouse.switch("published", staged)
    warehouse.clear_spare("published", staged)
    return sound


def audited_refreshes(inputs: Iterator[tuple[DataFrame, DataFrame, DataFrame]], warehouse: Warehouse) -> DataFrame:
    """Refresh the published marts once for each of ``inputs`` (clean orders,
    menu and promotions).  Where one has the same orders as the one before,
    their lines aren't counted again.  One row per refresh and mart: whether it was
    accepted, and how many rows readers then find."""
    rows, counted, sold = [], None, None
    for refresh, (orders, menu_clean, promotion_clean) in enumerate(inputs, 1):
        if orders is not counted:
            counted, sold = orders, marts.sold_lines(orders)
        built = marts_of_sold_lines(sold, menu_clean, promotion_clean)
        accepted = publish_if_sound(built, warehouse)
        for mart in built:
            rows.append((refresh, mart, accepted, warehouse.count("published", mart)))
    return warehouse.spark.createDataFrame(rows, "refresh int, mart string, accepted boolean, row_count bigint")
