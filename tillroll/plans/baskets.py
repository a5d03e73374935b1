"""Market-basket analyses: which items are bought in the same order.

A basket is the set of items on an order's lines with positive quantity.
Baskets are bounded by the menu, however many lines an order has.

Pair counts are never produced by emitting one row per pair.  Each task
counts the pairs of its own baskets into an item-by-item matrix with
vectorised numpy, and only that matrix's non-zero cells (at most items
squared per task) are shuffled and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components

PAIR_SCHEMA = "item_a bigint, item_b bigint, together bigint"


def baskets(order_clean: DataFrame) -> DataFrame:
    """One row per order with at least one positive line: ``order_id`` and
    ``items``, its distinct menu ids in ascending order."""
    lines = order_clean.where(F.col("quantity") > 0)
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("menu_id")).alias("items"))


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair counts of each Arrow batch of baskets, as (item_a, item_b, together).

    Items are renumbered densely within the batch; baskets of the same size
    are stacked so every pair position is one vectorised column pick.  Only
    pairs that occur take memory, however many items there are.
    """
    for frame in frames:
        sets = [np.asarray(items, dtype=np.int64) for items in frame["items"] if len(items) > 1]
        if not sets:
            continue
        universe, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        n = len(universe)
        pairs = []
        by_size: dict[int, list[np.ndarray]] = {}
        start = 0
        for s in sets:
            by_size.setdefault(len(s), []).append(inverse[start:start + len(s)])
            start += len(s)
        for size, members in by_size.items():
            block = np.vstack(members)
            first, second = np.triu_indices(size, 1)
            pairs.append((block[:, first] * n + block[:, second]).ravel())
        hit, together = np.unique(np.concatenate(pairs), return_counts=True)
        yield pd.DataFrame({"item_a": universe[hit // n], "item_b": universe[hit % n], "together": together})


def pair_counts(basket_table: DataFrame) -> DataFrame:
    """Baskets containing each pair of items ``item_a < item_b`` (pairs that
    never meet are absent)."""
    partial = basket_table.select("items").mapInPandas(_count_pairs, PAIR_SCHEMA)
    return partial.groupBy("item_a", "item_b").agg(F.sum("together").cast("bigint").alias("together"))


def basket_count(basket_table: DataFrame) -> int:
    """N, the number of baskets (one number brought to the driver)."""
    return basket_table.count()


def item_basket_counts(basket_table: DataFrame) -> DataFrame:
    """Baskets containing each item."""
    return basket_table.select(F.explode("items").alias("menu_id")).groupBy("menu_id") \
        .agg(F.count(F.lit(1)).alias("baskets"))


def item_pair_cooccurrence(order_clean: DataFrame) -> DataFrame:
    """Per pair of items bought together: baskets with both, support,
    confidence (share of item_a's baskets that also hold item_b) and lift."""
    b = baskets(order_clean).checkpoint(eager=True)
    n = F.lit(basket_count(b)).cast("double")
    items = item_basket_counts(b)
    pairs = pair_counts(b)
    a_counts = items.select(F.col("menu_id").alias("item_a"), F.col("baskets").alias("_na"))
    b_counts = items.select(F.col("menu_id").alias("item_b"), F.col("baskets").alias("_nb"))
    out = pairs.join(a_counts, "item_a").join(b_counts, "item_b")
    together = F.col("together").cast("double")
    return out.select(
        "item_a", "item_b", "together",
        (together / n).alias("support"),
        (together / F.col("_na")).alias("confidence_a_b"),
        (together * n / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))


def frequent_itemsets(order_clean: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every item set contained in at least ``min_support`` of baskets, found
    with Spark ML's parallel FP-growth (exact counts)."""
    from pyspark.ml.fpm import FPGrowth

    b = baskets(order_clean).checkpoint(eager=True)
    n = basket_count(b)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(b)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"))


def item_families(edges: DataFrame) -> DataFrame:
    """``(menu_id, component_id)`` for every item of the undirected edge list
    ``(item_a, item_b)``: the smallest item id reachable from it."""
    return connected_components(edges, "item_a", "item_b") \
        .withColumnsRenamed({"node": "menu_id", "component": "component_id"})


def co_purchase_components(order_clean: DataFrame, min_together: int = 20, min_lift: float = 1.5) -> DataFrame:
    """Families of items linked by strong co-purchase (together at least
    ``min_together`` and lift at least ``min_lift``), with their sizes."""
    pairs = item_pair_cooccurrence(order_clean)
    edges = pairs.where((F.col("together") >= min_together) & (F.col("lift") >= min_lift))
    comps = item_families(edges)
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comps.join(sizes, "component_id").select("menu_id", "component_id", "component_size")
