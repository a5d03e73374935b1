"""Runnable jobs over the order-export files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.exports import header_drift_report
from tillroll.sources.tables import read_source


def raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of exported files: ``file_name``, ``body``, ``exported_at``."""
    return read_source(spark, data_dir, "order_exports")


def run_header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each exported file's header differs from the expected layout."""
    return header_drift_report(raw_exports(spark, data_dir))
