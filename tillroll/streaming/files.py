"""Streaming ingest of landed order export files.

The stream only carries the names of new files and tracks in its checkpoint
which it has handed out.  Each batch then reads its files as a batch job, in
splits, so one large file doesn't fill a task.  A batch's rows have a folder
of their own in the table, which a batch that runs again replaces.  So a
stopped and restarted ingest holds every file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.exports import read_order_csv, relative_file_names

#: Schema of Spark's ``binaryFile`` source, which a streaming read must name.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_order_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int = 64, wait: bool = True) -> StreamingQuery:
    """Add the rows of every file under ``landing`` that wasn't processed yet
    to the table at ``table`` (see :func:`ingested_order_rows`); with ``wait``
    the call returns once the files present at start are done."""
    names = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files_per_trigger)
             .load(landing).select("path"))

    def append(batch: DataFrame, batch_id: int) -> None:
        files = [r["path"] for r in batch.collect()]  # at most max_files_per_trigger
        if files:
            rows = relative_file_names(read_order_csv(spark, files), landing)
            rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = names.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def ingested_order_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows that :func:`ingest_order_files` has added to ``table``."""
    return spark.read.parquet(table).drop("batch_id")
