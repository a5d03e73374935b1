"""Window operators: gap-free sequential ids and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def add_sequential_id(df: DataFrame, name: str, period: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number rows 1..N in the order of ``period`` then ``order``.

    A global ``row_number()`` would pull every row into one task.  Instead
    rows are counted per period (a table with one row per period), offsets
    are a running sum over those counts, and each row gets its rank within
    its period plus the period's offset.  The ids equal the global numbering
    while the heavy window stays partitioned by period.
    """
    period, order = list(period), list(order)
    counts = df.groupBy(*period).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *period,
        (F.sum("_n").over(Window.orderBy(*period)
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    w = Window.partitionBy(*period).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    # One row per period, however many rows are numbered.
    out = ranked.join(F.broadcast(offsets), on=period, how="inner")
    return (out.withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_offset", "_rank"))


def running_totals(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                   measures: dict[str, str]) -> DataFrame:
    """Add running sums ``{new_name: measure}`` over rows of the same
    partition up to and including the current row."""
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({new: F.sum(src).over(w) for new, src in measures.items()})


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the given keys (a range-partitioned total order)."""
    return df.orderBy(*keys)
