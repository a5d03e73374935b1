"""Corrections to the price list, applied to the menu and the marts.

Marts derive from one row per day and item.  A corrected price only changes
rows of its item, so those are built again and all others are taken over.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import marts
from tillroll.session import write_through
from tillroll.sources.warehouse import Warehouse

PAIR = ["menu_id", "effective_date"]
AGGREGATE = "daily_item_aggregate"
SOLD = "sold_lines"


def latest_edits(menu_edits: DataFrame) -> DataFrame:
    """The last complete edit of each item and effective date, as a price
    version; of edits saved at once, the one with the highest id."""
    newest = F.max_by(F.struct("name", "price", "cogs"), F.struct("edited_at", "edit_id"))
    return menu_edits.dropna().withColumnRenamed("_name", "name").groupBy(PAIR).agg(newest.alias("v")) \
        .select("menu_id", "v.name", "v.price", "v.cogs", "effective_date")


def corrected_menu(menu_clean: DataFrame, edits: DataFrame) -> DataFrame:
    """``menu_clean`` with each edit in place of all versions of its item and
    date, or added."""
    return menu_clean.join(edits, PAIR, "left_anti").unionByName(edits, allowMissingColumns=True).select(menu_clean.columns)


def build_marts(warehouse: Warehouse) -> None:
    """Build the marts and the tables they derive from, the counted order
    lines and their aggregate, from the staged tables."""
    sold = warehouse.stage("marts", {SOLD: marts.count_lines(warehouse.table("staging", "order_clean"))})
    agg = marts.aggregate_sold_lines(sold[SOLD], *(warehouse.table("staging", t) for t in ("menu_clean", "promotion_clean")))
    _replace_marts(warehouse, agg, sold)


def _replace_marts(warehouse: Warehouse, agg: DataFrame, staged: Mapping[str, DataFrame] = MappingProxyType({})) -> None:
    """Replace the aggregate and the marts, together with tables ``staged`` before."""
    written = warehouse.stage("marts", {AGGREGATE: agg})
    agg = written[AGGREGATE]
    written |= warehouse.stage("marts", {
        "daily_sales": marts.daily_sales(agg), "mtd_sales": marts.mtd_sales(agg),
        "weekly_sales": marts.weekly_sales(agg, warehouse.table("staging", "promotion_clean"))})
    warehouse.switch("marts", [*staged, *written])


def apply_menu_corrections(warehouse: Warehouse, menu_edits: DataFrame) -> DataFrame:
    """Merge the edits into the staged menu and bring the marts up to date.

    Returns the months whose figures changed, by item: quantity, sales and
    profit before and after, 0 where an item has no rows.  Applying the same
    edits again changes nothing.  The menu is replaced before the marts, so a
    run that stops between them can be repeated and reports the same.
    """
    edits = write_through(latest_edits(menu_edits), "menu-edits")
    items = edits.select("menu_id").distinct()
    before = warehouse.table("marts", AGGREGATE)
    menu = warehouse.replace("staging", {"menu_clean": corrected_menu(warehouse.table("staging", "menu_clean"), edits)})["menu_clean"]
    rebuilt = write_through(marts.aggregate_sold_lines(
        warehouse.table("marts", SOLD).join(items, "menu_id", "left_semi"), menu,
        warehouse.table("staging", "promotion_clean")), "corrected-items")
    changes = write_through(restated_months(before.join(items, "menu_id", "left_semi"), rebuilt), "restated-months")
    _replace_marts(warehouse, before.join(items, "menu_id", "left_anti").unionByName(rebuilt))
    return changes


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items and months whose totals differ between two daily aggregates."""
    measures = {"quantity": ("bigint", F.col("quantity")), "sales": (marts.MONEY, F.col("sales")),
                "profit": (marts.DISCOUNT, (F.col("gross_profit") - F.col("discount")).cast(marts.DISCOUNT))}
    both = before.withColumn("is_after", F.lit(False)).unionByName(after.withColumn("is_after", F.lit(True)))
    totals = both.groupBy("menu_id", "year", "month").agg(*[
        F.coalesce(F.sum(F.when(F.col("is_after") == is_after, value)), F.lit(0)).cast(kind).alias(f"{name}_{when}")
        for name, (kind, value) in measures.items() for when, is_after in (("before", False), ("after", True))])
    return totals.where(" OR ".join(f"{m}_before <> {m}_after" for m in measures))
