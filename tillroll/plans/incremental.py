"""Month-partitioned tables that absorb new order batches by rewriting only
the months a batch touches.

Layout under one root folder:

* ``order_rows``: typed, complete, distinct raw order rows (date as text and
  parsed), the memory of what has been seen, partitioned by sales month;
* ``order_clean``: the cleaned order table, partitioned by sales month;
* ``daily_items``: one row per date and item, from which all marts derive,
  partitioned by sales month; the daily mart only picks its columns;
* ``weekly_sales``: weekly rows, partitioned by the month of their Monday;
* ``mtd_sales``: month-to-date rows without the sequential id, with their
  rank inside the month, partitioned by sales month.

A batch's new distinct rows (those not seen before) are appended to their
months, and only those months of ``order_clean`` and the marts are rebuilt
and replaced with dynamic partition overwrite; files of other months are
not touched.  Each derived table is rebuilt from the table before it, so a
write never reads the files it replaces.  Appended row files accumulate
per batch; rewriting a month of ``order_rows`` compacts it.  The sequential mart id is the month's
offset (a running sum over per-month row counts) plus the row's rank inside
its month, so months after a changed month are renumbered without being
rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tillroll.functions.dates import ORDER_DATE_FORMS, require_date
from tillroll.operators.cleaning import drop_duplicate_rows, drop_incomplete_rows
from tillroll.operators.windows import add_sequential_id
from tillroll.plans import marts
from tillroll.plans.cleaning import ORDER_COLUMNS, ORDER_KEY, drop_index_column, merge_order_lines, typed_order_rows
from tillroll.session import write_through

MONTH = "sales_month"
ROW_KEY = ("order_id", "menu_id", "quantity", "sales_date")

#: Schemas of the staged tables, so an empty store reads as empty tables.
ROWS_SCHEMA = "order_id bigint, menu_id bigint, quantity bigint, sales_date string, day date, sales_month date"
ORDER_CLEAN_SCHEMA = "order_id bigint, menu_id bigint, sales_date date, quantity bigint, sales_month date"


def _complete_rows(raw: DataFrame) -> DataFrame:
    return drop_incomplete_rows(typed_order_rows(drop_index_column(raw)).select(*ORDER_COLUMNS))


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", require_date("sales_date", ORDER_DATE_FORMS, "sales_date")) \
        .withColumn(MONTH, F.trunc("day", "month"))


def dated_order_rows(raw: DataFrame) -> DataFrame:
    """Raw order rows as typed, complete rows with their parsed ``day`` and
    its month (the text date is kept for comparing repeats)."""
    return _with_day(_complete_rows(raw))


def distinct_order_rows(raw: DataFrame) -> DataFrame:
    """The distinct rows of :func:`dated_order_rows`."""
    return _with_day(drop_duplicate_rows(_complete_rows(raw)))


def order_clean_from_rows(rows: DataFrame) -> DataFrame:
    """order_clean (plus the sales month) from distinct typed rows."""
    dated = rows.select("order_id", "menu_id", "quantity", F.col("day").alias("sales_date"))
    return merge_order_lines(dated).withColumn(MONTH, F.trunc("sales_date", "month"))


def mtd_rows_ranked(agg: DataFrame) -> DataFrame:
    """Month-to-date rows with ``_rank``, their position inside the month in
    (sales_date, menu_id) order, and the sales month."""
    rows = marts.mtd_rows(agg).withColumn(MONTH, F.trunc("sales_date", "month"))
    rank = F.row_number().over(Window.partitionBy(MONTH).orderBy("sales_date", "menu_id"))
    return rows.withColumn("_rank", rank.cast("bigint"))


def _replace_months(df: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the month partitions present in ``df`` and only those, or the
    ``whole`` table.  ``df`` must not read ``path`` itself."""
    mode = "static" if whole else "dynamic"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(MONTH).parquet(path)


def with_month_offsets(rows: DataFrame, id_name: str) -> DataFrame:
    """Number month-partitioned rows 1..N across months: the month's offset
    (rows of all earlier months, from a per-month count) plus ``_rank``."""
    counts = rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(MONTH, (F.sum("_n").over(
        Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n"))
        .alias("_offset"))
    out = rows.join(F.broadcast(offsets), MONTH, "inner")  # one row per month
    return out.withColumn(id_name, (F.col("_offset") + F.col("_rank")).cast("bigint")).drop("_offset", "_rank")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


@dataclass(frozen=True)
class MonthlyStore:
    """The month-partitioned tables of one warehouse folder."""

    root: str

    @property
    def rows_path(self) -> str:
        return f"{self.root}/order_rows"

    @property
    def order_clean_path(self) -> str:
        return f"{self.root}/order_clean"

    @property
    def mtd_path(self) -> str:
        return f"{self.root}/mtd_sales"

    @property
    def items_path(self) -> str:
        return f"{self.root}/daily_items"

    @property
    def weekly_path(self) -> str:
        return f"{self.root}/weekly_sales"

    def _read(self, spark: SparkSession, path: str, months: DataFrame | None = None,
              schema: str | StructType | None = None) -> DataFrame:
        if schema is not None and not _exists(spark, path):
            df = spark.createDataFrame([], schema)
        else:
            df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
        if months is not None:
            # As literals, the months prune the partitions that are read.
            df = df.where(F.col(MONTH).isin([r[0] for r in months.select(MONTH).distinct().collect()]))
        return df

    def load(self, raw: DataFrame) -> None:
        """Initial load: stage the distinct rows and order_clean of ``raw``."""
        distinct_order_rows(raw).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(MONTH).parquet(self.rows_path)
        spark = raw.sparkSession
        order_clean_from_rows(self._read(spark, self.rows_path)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(self.order_clean_path)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a raw batch into the staged rows and order_clean, in place.

        Rows already seen (equal in all four columns) are ignored, so merging
        the same batch again changes nothing.  Returns the months touched.
        """
        return self.merge_rows(distinct_order_rows(batch))

    def merge_rows(self, rows: DataFrame) -> DataFrame:
        """Merge distinct typed rows (see :func:`distinct_order_rows`) into
        the staged rows and order_clean; returns the months touched."""
        spark = rows.sparkSession
        incoming = write_through(rows, "incoming-rows")
        # The touched months are few (bounded by the calendar), so they come
        # to the driver and go back as a small table to prune partitions.
        touched = [r[0] for r in incoming.select(MONTH).distinct().collect()]
        months = spark.createDataFrame([(m,) for m in touched], f"{MONTH} date")
        if not touched:
            return months
        seen = self._read(spark, self.rows_path, months, ROWS_SCHEMA)
        # Hashing the batch finds its repeats without sorting all seen rows.
        repeats = seen.select(*ROW_KEY).join(incoming.select(*ROW_KEY).hint("shuffle_hash"), [*ROW_KEY], "left_semi")
        new_rows = incoming.join(repeats, [*ROW_KEY], "left_anti").select(*seen.columns)  # complete rows have no NULL
        new_rows = write_through(new_rows, "new-rows")
        if new_rows.head(1):
            # The rows come last: a merge that stopped before still finds them new.
            _replace_months(order_clean_from_rows(seen.unionByName(new_rows)), self.order_clean_path)
            new_rows.write.mode("append").partitionBy(MONTH).parquet(self.rows_path)
        return months

    def order_clean(self, spark: SparkSession) -> DataFrame:
        """The staged order_clean table, all months."""
        return self._read(spark, self.order_clean_path, schema=ORDER_CLEAN_SCHEMA).select(*ORDER_KEY, "quantity")

    def build_marts(self, spark: SparkSession, menu_clean: DataFrame, promotion_clean: DataFrame,
                    months: DataFrame | None = None) -> None:
        """Rebuild the marts for ``months``, or for all when None.

        Order lines are priced and discounted once, for the daily rows of
        ``months``.  The other marts derive from daily rows, those of other
        months as they were built before.
        """
        oc = self._read(spark, self.order_clean_path, months, ORDER_CLEAN_SCHEMA)
        agg = marts.build_daily_item_aggregate(oc.select(*ORDER_KEY, "quantity"), menu_clean, promotion_clean) \
            .withColumn(MONTH, F.trunc("sales_date", "month"))
        _replace_months(agg, self.items_path, months is None)
        self._build_weekly(spark, promotion_clean, months, agg.schema)
        items = self._read(spark, self.items_path, months, agg.schema)
        _replace_months(mtd_rows_ranked(items.drop(MONTH)), self.mtd_path, months is None)

    def _build_weekly(self, spark: SparkSession, promotion_clean: DataFrame, months: DataFrame | None,
                      schema: StructType) -> None:
        """Rebuild the weekly rows of every week overlapping ``months``.

        Weekly rows are stored by the month of their Monday.  A touched
        month changes weeks starting in it or in the month before, and the
        weeks of a stored month reach at most six days into the next one.
        """
        week_months = needed = months
        if months is not None:
            week_months = months.select(MONTH).union(months.select(F.add_months(MONTH, -1).alias(MONTH))).distinct()
            needed = week_months.union(week_months.select(F.add_months(MONTH, 1).alias(MONTH))).distinct()
        items = self._read(spark, self.items_path, needed, schema).drop(MONTH)
        rows = marts.weekly_sales_rows(items, promotion_clean).withColumn(MONTH, F.trunc("week_start", "month"))
        if week_months is not None:
            rows = rows.join(F.broadcast(week_months), MONTH, "left_semi")
        _replace_months(rows, self.weekly_path, months is None)

    def daily_sales(self, spark: SparkSession) -> DataFrame:
        """Daily rows of all months, without the sequential id."""
        return marts.daily_sales_rows(spark.read.parquet(self.items_path))

    def weekly_sales(self, spark: SparkSession) -> DataFrame:
        """Weekly rows keyed by week_start, without the sequential id."""
        return spark.read.parquet(self.weekly_path).drop(MONTH)

    def numbered_marts(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The marts by name, with their sequential ids over all months."""
        daily = add_sequential_id(self.daily_sales(spark), "sales_id", ["sales_date"], ["menu_id"])
        weekly = add_sequential_id(self.weekly_sales(spark), "weekly_sales_id", ["week_start"], ["menu_id"])
        return {"daily_sales": daily.select(marts.DAILY_COLUMNS), "weekly_sales": weekly.select(marts.WEEKLY_COLUMNS),
                "mtd_sales": self.mtd_sales(spark)}

    def mtd_sales(self, spark: SparkSession) -> DataFrame:
        """The month-to-date mart with ids renumbered across all months."""
        rows = with_month_offsets(spark.read.parquet(self.mtd_path), "month_to_date_sales_id")
        return rows.select("month_to_date_sales_id", "year", "month", "sales_date", "menu_id", "promotion_id",
                           *marts.MTD_MEASURES)
