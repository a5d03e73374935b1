"""Reading source tables, and replacing tables at a path or under a catalog
name.  The tables of the sales warehouse are in
:mod:`tillroll.sources.warehouse`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  format: str = "parquet", **options: str) -> str:
    """Write ``df`` to ``path``, replacing whatever was there.

    The input of ``df`` must not be the table being replaced: Spark would
    delete the files it is about to read.
    """
    # A replace is always whole: static overwrite drops partitions the new
    # data no longer has, whatever the session's partition overwrite mode.
    writer = df.write.format(format).mode("overwrite").option("partitionOverwriteMode", "static") \
        .options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a table written by :func:`replace_table`."""
    return spark.read.format(format).load(path)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``.  Counting runs on
    the executors; nothing is collected."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def replace_named_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as catalog table ``name``, replacing any older
    version, and return the table read back by name."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def preview_table(table: DataFrame, n: int, order_by: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``, in that order (a top-n
    read, not a sample)."""
    return table.orderBy(order_by).limit(n)
