"""How the names of menu items are spelled."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.text import WHITE_SPACE, trim_white_space
from tillroll.operators.components import connected_components

VERSION = ("menu_id", "_name", "price", "cogs", "effective_date")


def menu_name_drift(menu_prices: DataFrame, menu_edits: DataFrame) -> DataFrame:
    """One row per item and spelling of its name, over all complete price
    versions of the price list and its edits.

    ``case_twin`` marks spellings that another one equals in lower case.
    ``colliding_versions`` counts versions that would equal another one of
    the item if names were trimmed, and ``colliding_dates`` are their dates.
    """
    versions = menu_prices.select(*VERSION).unionByName(menu_edits.select(*VERSION)).dropna().distinct() \
        .withColumnRenamed("_name", "name").withColumn("trimmed", trim_white_space("name"))
    alike = Window.partitionBy("menu_id", "price", "cogs", "effective_date", "trimmed")
    spellings = versions.withColumn("collides", F.count(F.lit(1)).over(alike) > 1).groupBy("menu_id", "name", "trimmed").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if("collides").alias("colliding_versions"),
        F.array_sort(F.collect_set(F.when(F.col("collides"), F.col("effective_date")))).alias("colliding_dates"))
    twins = F.count(F.lit(1)).over(Window.partitionBy("menu_id", F.lower("name"))) > 1
    return spellings.select(
        "menu_id", "name", F.count(F.lit(1)).over(Window.partitionBy("menu_id")).alias("spellings"), "versions",
        (F.col("name") != F.col("trimmed")).alias("outer_space"), F.col("name").rlike("[^\\x00-\\x7F]").alias("non_ascii"),
        twins.alias("case_twin"), "colliding_versions", "colliding_dates")


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Each letter and its accents as one character where there is one."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def duplicate_menu_items(order_clean: DataFrame, menu_clean: DataFrame) -> DataFrame:
    """Items kept under several ids, with what each id sold and when.

    Items belong together if they ever had the same name, directly or through
    others; case, white space and the way accents are written don't matter.
    """
    plain = F.regexp_replace(trim_white_space(composed(F.lower("name"))), f"{WHITE_SPACE}+", " ")
    # Only one row per distinct name goes through Python.
    named = menu_clean.select("menu_id", "name").distinct().select("menu_id", plain.alias("name")).where("name != ''")
    firsts = named.groupBy("name").agg(F.min("menu_id").alias("first_id"))
    groups = connected_components(named.join(firsts, "name"), "menu_id", "first_id")
    several = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_items")).where("group_items > 1")
    sold = order_clean.groupBy("menu_id").agg(
        F.sum("quantity").alias("units"), F.min("sales_date").alias("first_sale"), F.max("sales_date").alias("last_sale"))
    return groups.join(several, "component").withColumnsRenamed({"node": "menu_id", "component": "group_id"}) \
        .join(sold, "menu_id", "left") \
        .select("menu_id", "group_id", "group_items", F.coalesce("units", F.lit(0)).alias("units"), "first_sale", "last_sale")
