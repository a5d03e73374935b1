"""Order exports landed as CSV files.

Each file holds one export: a header whose first field is the (unnamed)
index column, then order id, menu id, quantity and sales date in any order
and spelling, then one line per order line.  Files may start with a
byte-order mark, use CRLF line ends and carry empty lines.

Files may be of any size: Spark reads them in splits, so a large one is parsed
by many tasks.  Lines are counted for each split first, and a line's number is
its place in the split plus the lines of the splits before it.  Each file's
own header says which column is which, so files with different column orders
are read in one job.  Cells may be quoted; a line end always ends the row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_missing_token, parse_whole_number
from tillroll.session import write_through

#: Column names an order export must provide, after header normalisation.
EXPECTED_ORDER_COLUMNS = ("order_id", "menu_id", "quantity", "sales_date")

BYTE_ORDER_MARK = "\ufeff"


def _without_mark(body: Column) -> Column:
    return F.when(F.startswith(body, F.lit(BYTE_ORDER_MARK)), F.substring(body, 2, 2**31 - 1)).otherwise(body)


def _lines(body: Column) -> Column:
    """The body's lines without line ends or the byte-order mark."""
    return F.transform(F.split(_without_mark(body), "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


#: A line whose quotes each enclose a whole cell without commas or quotes.
PLAIN_QUOTES = r'^(?:[^",]*+|"[^",]*+")(?:,(?:[^",]*+|"[^",]*+"))*+$'


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line, without the quotes around them."""
    cells = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')  # commas before an even number of quotes
    quoted = r'^\s*"(.*)"\s*$'
    bare = F.transform(cells, lambda c: F.when(c.rlike(quoted), F.replace(F.regexp_extract(c, quoted, 1), F.lit('""'), F.lit('"')))
                       .otherwise(c))
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ",")) \
        .when(line.rlike(PLAIN_QUOTES), F.split(F.replace(line, F.lit('"'), F.lit("")), ",")).otherwise(bare)


def normalized_header_names(header: Column) -> Column:
    """Header fields after the first (index) field: trimmed, inner spaces to
    underscores, lower case, in file order."""
    fields = csv_cells(header)
    rest = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    return F.transform(rest, lambda f: F.lower(F.regexp_replace(F.trim(f), " ", "_")))


def header_drift_report(files: DataFrame) -> DataFrame:
    """One row per file: byte-order mark, line end, raw header, normalised
    column names, whether they are exactly the expected layout, and the
    number of non-empty data lines."""
    lines = _lines(F.col("body"))
    first = F.regexp_extract(_without_mark(F.col("body")), "^[^\n]*", 0)
    header = F.element_at(lines, 1)
    names = normalized_header_names(header)
    after = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return files.select(
        "file_name",
        F.startswith(F.col("body"), F.lit(BYTE_ORDER_MARK)).alias("has_bom"),
        F.when(F.endswith(first, F.lit("\r")), "CRLF").otherwise("LF").alias("line_end"),
        header.alias("raw_header"),
        names.alias("columns"),
        (names == F.array(*[F.lit(c) for c in EXPECTED_ORDER_COLUMNS])).alias("expected_layout"),
        F.size(F.filter(after, lambda line: F.trim(line) != "")).cast("bigint").alias("data_lines"))


def file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(file, split, at, line)`` for every line that isn't empty, in files
    under ``path`` (folder, file, glob or a list of them).  Within a split,
    ``at`` goes up by one from line to line."""
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        _without_mark(F.col("value")).alias("line"))
    return lines.where(F.trim("line") != "").withColumn("at", F.monotonically_increasing_id())


def _layouts(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """For each file, the cell that holds each expected column."""
    first = splits.groupBy("file").agg(F.min_by("first", "split").alias("at"))
    names = normalized_header_names(F.col("line"))
    # Cell 1 is the index column, so the name at place p heads cell p + 1.
    cells = {c: F.array_position(names, c).cast("int") + 1 for c in EXPECTED_ORDER_COLUMNS}
    missing = F.array_compact(F.array(*[F.when(cell == 1, F.lit(c)) for c, cell in cells.items()]))
    failure = F.raise_error(F.concat(F.lit("order export "), F.col("file"), F.lit(" lacks columns "),
                                     F.array_join(missing, ", "), F.lit(" in header '"), F.col("line"), F.lit("'")))
    checked = F.when(F.size(missing) == 0, F.struct(*[cell.alias(c) for c, cell in cells.items()])).otherwise(failure)
    return lines.join(first, ["file", "at"]).select("file", checked.alias("cells"))


def read_order_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed raw order rows of every export file under ``path``: ``file``,
    ``line_no`` (1 for the first data line), ``order_id``, ``menu_id``,
    ``quantity`` and ``sales_date`` (trimmed text).

    Empty lines are skipped; missing-value tokens become NULL.  A file whose
    header lacks one of the expected columns fails the job with its name.
    """
    lines = file_lines(spark, path)
    counts = lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split, used twice below.
    splits = write_through(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "export-splits")
    # Written, it has a known size, so that lines needn't be shuffled to meet it.
    known = write_through(splits.join(_layouts(lines, splits), "file").select("file", "split", "first", "before", "cells"),
                          "export-layouts")
    rows = lines.join(known, ["file", "split"]) \
        .withColumns({"line_no": F.col("before") + F.col("at") - F.col("first"), "found": csv_cells(F.col("line"))}) \
        .where("line_no > 0") \
        .select("file", "line_no", *[F.try_element_at("found", F.col(f"cells.{c}")).alias(c) for c in EXPECTED_ORDER_COLUMNS])
    return rows.select(
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file"), "line_no",
        *[parse_whole_number(c).alias(c) for c in ("order_id", "menu_id", "quantity")],
        F.trim(null_if_missing_token("sales_date")).alias("sales_date"))


def relative_file_names(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with column ``file`` replaced by ``file_name``, its path below
    ``folder``."""
    base = re.escape(folder.rstrip("/").split(":", 1)[-1].lstrip("/"))
    relative = F.regexp_extract("file", f"{base}/(.*)$", 1)
    return rows.select(F.when(relative != "", relative).otherwise(F.col("file")).alias("file_name"),
                       *[c for c in rows.columns if c != "file"])


def load_order_file(spark: SparkSession, path: str) -> DataFrame:
    """One export file of any size as typed raw order rows, numbered by their
    place in the file."""
    return read_order_csv(spark, path).drop("file")
