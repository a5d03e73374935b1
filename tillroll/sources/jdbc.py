"""Reading a table from a relational database over JDBC in parallel ranges.

Spark splits the table into ``num_partitions`` ranges of a numeric column,
each read by one task with its own connection.  The range bounds come from
one ``min``/``max`` query the database answers, so every row is read exactly
once whatever the number of ranges; rows whose column is NULL go to the
first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, **options: str) -> tuple[int, int]:
    """The smallest and largest value of ``column`` in ``table``."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(options)).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, **options: str) -> DataFrame:
    """The whole of ``table``; with ``partition_column``, read in
    ``num_partitions`` parallel ranges of it.  ``options`` are passed to the
    JDBC source (user, password, driver, fetchsize, ...)."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=dict(options))
    lo, hi = column_bounds(spark, url, table, partition_column, **options)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=dict(options))


def read_menu(spark: SparkSession, url: str, table: str = "menu", num_partitions: int = 8,
              **options: str) -> DataFrame:
    """The menu price list, split into ranges of ``menu_id``."""
    return read_jdbc(spark, url, table, "menu_id", num_partitions, **options)
