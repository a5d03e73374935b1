"""Shared steps of the runnable jobs: load the raw sources, clean them and
build the per-day aggregate every mart derives from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.cleaning import clean_menu, clean_orders, clean_promotions
from tillroll.plans.marts import build_daily_item_aggregate
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_source


@dataclass(frozen=True)
class CleanInputs:
    """The three cleaned sources a mart is built from."""

    order_clean: DataFrame
    menu_clean: DataFrame
    promotion_clean: DataFrame


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line export.

    Jobs start here, so this also makes sure the session has the shared
    checkpoint folder their checkpoints need.
    """
    checkpoint_root(spark)
    return read_source(spark, data_dir, "order_lines")


def raw_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "menu_prices")


def raw_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "promotion_sheet")


def clean_inputs(spark: SparkSession, data_dir: str) -> CleanInputs:
    """Clean the three raw sources (lazily; nothing runs yet)."""
    return CleanInputs(
        order_clean=clean_orders(raw_orders(spark, data_dir), sort=False),
        menu_clean=clean_menu(raw_menu(spark, data_dir)),
        promotion_clean=clean_promotions(raw_promotions(spark, data_dir)))


def materialized_aggregate(inputs: CleanInputs) -> DataFrame:
    """The per-day, per-item aggregate, checkpointed to the shared checkpoint
    folder so that every mart built from it reuses one computation and a
    lost executor recomputes nothing upstream of it."""
    agg = build_daily_item_aggregate(inputs.order_clean, inputs.menu_clean, inputs.promotion_clean)
    return agg.checkpoint(eager=True)
