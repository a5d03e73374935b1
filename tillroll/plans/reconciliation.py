"""Loads of the order table against the rows that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import ORDER_DATE_FORMS, parse_date_forms
from tillroll.plans.cleaning import typed_order_rows
from tillroll.plans.late_lines import with_loads


def load_reconciliation(order_lines: DataFrame, order_loads: DataFrame) -> DataFrame:
    """Per load, how many of the row numbers it claims arrived, are missing,
    arrived more than once, arrived with different contents, or are claimed
    by another load too.  Rows of no load are counted in a row without id.

    Contents are compared as order cleaning reads them, so a date written in
    two forms is no contradiction.
    """
    typed = typed_order_rows(order_lines, "row_index")
    day = F.coalesce(parse_date_forms("sales_date", ORDER_DATE_FORMS).cast("string"), "sales_date")
    contents = F.struct("order_id", "menu_id", "quantity", day)
    arrived = typed.groupBy("row_index").agg(
        F.count(F.lit(1)).alias("copies"), (~F.min(contents).eqNullSafe(F.max(contents))).alias("conflicts"))
    claims = with_loads(arrived, order_loads, "left") \
        .withColumn("shared", F.count("load_id").over(Window.partitionBy("row_index")) > 1)
    counted = claims.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("arrived_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if("conflicts").alias("conflicting_rows"), F.count_if("shared").alias("shared_rows"))
    loads = order_loads.select("load_id", "loaded_at", F.greatest(F.col("last_row") - F.col("first_row") + 1, F.lit(0)).alias("expected_rows"))
    unclaimed = counted.where("load_id IS NULL").withColumns({
        "loaded_at": F.lit(None).cast("timestamp_ntz"), "expected_rows": F.col("arrived_rows")})
    rows = loads.join(counted, "load_id", "left").unionByName(unclaimed) \
        .fillna(0, ["arrived_rows", "repeated_rows", "conflicting_rows", "shared_rows"])
    return rows.select(
        "load_id", "loaded_at", F.when(F.col("load_id").isNull(), 0).otherwise(F.col("expected_rows")).cast("bigint").alias("expected_rows"),
        "arrived_rows", (F.col("expected_rows") - F.col("arrived_rows")).alias("missing_rows"), "repeated_rows",
        "conflicting_rows", "shared_rows")
