"""Checks on built tables, reported as rows rather than assertions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_output(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """One summary row: row count, NULL cells over the key columns, repeated
    keys (rows minus distinct keys, NULL counting as a value) and whether the
    table passed (non-empty, no NULL key cell, no repeated key).

    Rows are first grouped by key, so the check is one distributed
    aggregation however large the table is.
    """
    key = list(key)
    nulls = sum((F.col(k).isNull().cast("bigint") for k in key), F.lit(0).cast("bigint"))
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(nulls).alias("_nulls"))
    summary = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.count(F.lit(1)).cast("bigint").alias("_keys"))
    return summary.select(
        F.lit(table_name).alias("table_name"), "row_count", "null_cells",
        (F.col("row_count") - F.col("_keys")).alias("duplicate_keys"),
        ((F.col("row_count") > 0) & (F.col("null_cells") == 0)
         & (F.col("row_count") == F.col("_keys"))).alias("passed"))


def check_outputs(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """:func:`check_output` for several ``{name: (table, key)}`` at once."""
    parts = [check_output(df, name, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with ``identical``: true when ``a`` and ``b`` hold the same
    multiset of rows: equal rows are counted, those of ``b`` negatively."""
    both = a.withColumn("_n", F.lit(1)).union(b.withColumn("_n", F.lit(-1)))
    diff = both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return diff.agg((F.count(F.lit(1)) == 0).alias("identical"))


def sequential_id_failures(df: DataFrame, id_col: str) -> DataFrame:
    """Number of values of ``1..row count`` that are missing from ``id_col``
    or appear in it more than once (one row, column ``failures``)."""
    n = df.count()
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    in_range = per_id.where((F.col(id_col) >= 1) & (F.col(id_col) <= n))
    return in_range.agg(
        (F.lit(n) - F.count(F.lit(1))
         + F.coalesce(F.sum((F.col("_n") > 1).cast("bigint")), F.lit(0))).cast("bigint").alias("failures"))
