"""Marts kept current by adding up what each batch of order lines changes.

Every batch has a folder of its own in two tables:

* ``order_rows``: its distinct, complete rows that no earlier batch held,
  and with them (``known``) the earlier rows of the same order lines;
* ``daily_changes``: what it adds to the figures of each day and item.

An order line that a batch enlarges counts as one line of the new quantity
more and one of the old quantity less.  So the work of a batch follows its own
lines, apart from one read of the earlier rows of its months, however many
days and items it touches.  The marts are sums over all changes.  A batch that
runs again replaces its own folders and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.plans import marts
from tillroll.plans.incremental import MONTH, ROW_KEY, dated_order_rows
from tillroll.session import write_through

LINE_KEY = ("order_id", "menu_id", "day")
SUMS = {"quantity": "bigint", "sales": marts.MONEY, "cogs": marts.MONEY, "gross_profit": marts.MONEY, "discount": marts.DISCOUNT}


def sold_changes(rows: DataFrame) -> DataFrame:
    """How many order lines of each date, item and quantity there are more
    (or fewer, below 0) for the rows that aren't ``known``, as a written
    table."""
    total, before = F.sum("quantity"), F.sum(F.when(F.col("known"), F.col("quantity")))
    lines = rows.groupBy(*LINE_KEY).agg(total.alias("total"), before.alias("before"), F.bool_and("known").alias("same"))
    sizes = lines.where("NOT same").select("menu_id", F.col("day").alias("sales_date"), F.inline(F.array(
        F.struct(F.col("total").alias("quantity"), F.lit(1).alias("lines")),
        F.struct(F.col("before").alias("quantity"), F.lit(-1).alias("lines")))))
    counted = sizes.where("quantity IS NOT NULL").groupBy("menu_id", "sales_date", "quantity").agg(F.sum("lines").alias("lines"))
    return write_through(counted.where("lines <> 0"), "sold-changes")


@dataclass(frozen=True)
class RunningMarts:
    """The tables of one folder and the marts they add up to."""

    root: str

    def _batch(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def _new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's part of ``order_rows`` and read it back."""
        spark, path = batch.sparkSession, self._batch("order_rows", batch_id)
        incoming = write_through(dated_order_rows(batch), "incoming-rows")
        rows = incoming.withColumn("known", F.lit(False))
        if batch_id:
            # The months are few, and as literals they let the reader skip others.
            months = [r[0] for r in incoming.select(MONTH).distinct().collect()]
            earlier = spark.read.parquet(f"{self.root}/order_rows").where(
                (F.col("batch_id") < batch_id) & ~F.col("known") & F.col(MONTH).isin(months))
            # Hashing the batch's lines saves sorting all earlier rows.
            lines = incoming.select(*LINE_KEY).distinct().hint("shuffle_hash")
            rows = rows.unionByName(earlier.join(lines, [*LINE_KEY], "left_semi").select(*incoming.columns, F.lit(True).alias("known")))
        distinct = rows.groupBy(*ROW_KEY, "day", MONTH).agg(F.bool_or("known").alias("known"))
        distinct.sortWithinPartitions(MONTH).write.mode("overwrite").parquet(path)
        return spark.read.schema(distinct.schema).parquet(path)

    def absorb(self, batch: DataFrame, batch_id: int, menu_clean: DataFrame, promotion_clean: DataFrame) -> None:
        """Take in raw order lines.  Batches are numbered from 0 and come in
        order; only the last one may come again."""
        sold = sold_changes(self._new_rows(batch, batch_id))
        changes = marts.aggregate_sold_lines(sold, menu_clean, promotion_clean)
        changes.write.mode("overwrite").parquet(self._batch("daily_changes", batch_id))

    def _changes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/daily_changes").drop("batch_id")

    def daily_items(self, spark: SparkSession) -> DataFrame:
        """The per-day, per-item aggregate of all batches."""
        days = self._changes(spark).groupBy("sales_date", "menu_id").agg(
            *[F.sum(m).cast(kind).alias(m) for m, kind in SUMS.items()], F.max("promotion_id").alias("promotion_id"))
        return days.withColumns({"year": F.year("sales_date"), "month": F.month("sales_date"), "week_start": week_start("sales_date")})

    def daily_sales(self, spark: SparkSession) -> DataFrame:
        """Daily rows, without the sequential id."""
        return marts.daily_sales_rows(self.daily_items(spark))

    def weekly_sales(self, spark: SparkSession, promotion_clean: DataFrame) -> DataFrame:
        """Weekly rows keyed by week_start, without the sequential id."""
        return marts.weekly_sales_rows(self._changes(spark), promotion_clean)

    def mtd_rows(self, spark: SparkSession) -> DataFrame:
        """Month-to-date rows, without the sequential id."""
        return marts.mtd_rows(self.daily_items(spark))
