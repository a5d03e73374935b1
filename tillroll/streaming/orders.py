"""Structured Streaming over raw order lines: repeat removal and marts kept
current as lines arrive.

Raw lines are read from a folder of Parquet files as they land.  Repeats of
stored rows (equal order, item, parsed quantity and date text) are dropped.
The staged order table is a :class:`~tillroll.plans.incremental.MonthlyStore`,
which rebuilds the months that a micro-batch touches.  Marts are
:class:`~tillroll.plans.running.RunningMarts`, to which it adds its changes,
so late lines update their old dates, weeks and month-to-date runs.  The stream itself
keeps no state, however many orders it has seen.  A batch that is re-run after a failure
changes nothing, so a stopped and restarted stream neither loses nor double counts lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import parse_whole_number
from tillroll.plans.incremental import MonthlyStore
from tillroll.plans.running import RunningMarts
from tillroll.session import write_through

#: Schema of a raw order-line file.
ORDER_LINES_SCHEMA = "row_index bigint, order_id bigint, menu_id bigint, quantity string, sales_date string"

#: Keeps a stream's state on disk, so that it may outgrow the executors'
#: memory, and adds only a batch's changes to the checkpoint.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a query that starts inside the block; it keeps
    them, the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw order lines from Parquet files landing under ``source``."""
    return (spark.readStream.schema(ORDER_LINES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def _run_batches(lines: DataFrame, absorb: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    query = (lines.writeStream.foreachBatch(absorb)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_order_stream(spark: SparkSession, source: str, store: MonthlyStore, checkpoint: str,
                     max_files_per_trigger: int = 1) -> None:
    """Process every file present under ``source`` (an available-now run)
    into the staged rows and order_clean of ``store``.  Calling it again later
    resumes from ``checkpoint``."""
    lines = order_line_stream(spark, source, max_files_per_trigger)
    _run_batches(lines, lambda batch, batch_id: store.merge(batch), checkpoint)


def run_mart_stream(spark: SparkSession, source: str, running: RunningMarts, checkpoint: str, menu_clean: DataFrame,
                    promotion_clean: DataFrame, max_files_per_trigger: int = 1) -> None:
    """The same into ``running`` marts.  These belong to ``checkpoint``, whose
    batch numbers name their folders."""
    # The static dimensions are cleaned once per run, not once per batch.
    menu_clean, promotion_clean = write_through(menu_clean, "menu-clean"), write_through(promotion_clean, "promotion-clean")
    lines = order_line_stream(spark, source, max_files_per_trigger)
    _run_batches(lines, lambda batch, batch_id: running.absorb(batch, batch_id, menu_clean, promotion_clean), checkpoint)


def first_order_rows(stream: DataFrame) -> DataFrame:
    """Per distinct raw row (order, item, parsed quantity, date text; NULL
    equal to NULL), its first copy: the smallest ``row_index`` and that row's
    raw quantity text.

    A streaming aggregation: the first copy of every row seen so far is the
    state, kept in the checkpoint, and a batch emits the rows whose first
    copy it created or changed.
    """
    rows = stream.withColumn("_quantity", parse_whole_number("quantity"))
    first = F.min_by(F.struct("row_index", "quantity"), "row_index")
    return rows.groupBy("order_id", "menu_id", "_quantity", "sales_date").agg(first.alias("_first")).select(
        F.col("_first.row_index").alias("row_index"), "order_id", "menu_id",
        F.col("_first.quantity").alias("quantity"), "sales_date")


def run_first_rows_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int = 1) -> None:
    """Process every file present under ``source`` (available now) into the
    table of first copies at ``table``, resuming from ``checkpoint``.

    Each batch's changed rows are written to the table's partition for that
    batch id, replacing it, so a re-run batch rewrites its own output.
    """
    changes = first_order_rows(order_line_stream(spark, source, max_files_per_trigger))

    def record(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))

    with _settings(spark, DISK_STATE):
        query = (changes.writeStream.outputMode("update").foreachBatch(record)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()


def first_rows_table(spark: SparkSession, table: str) -> DataFrame:
    """The current first copy of every distinct row recorded in ``table``:
    the earliest row over all batches' changes (NULL keys grouped)."""
    changes = spark.read.parquet(table)
    first = F.min_by(F.struct("row_index", "quantity"), "row_index")
    keyed = changes.withColumn("_quantity", parse_whole_number("quantity"))
    return keyed.groupBy("order_id", "menu_id", "_quantity", "sales_date").agg(first.alias("_first")).select(
        F.col("_first.row_index").alias("row_index"), "order_id", "menu_id",
        F.col("_first.quantity").alias("quantity"), "sales_date")
