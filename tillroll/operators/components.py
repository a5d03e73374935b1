"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every vertex of the edges ``(a, b)``:
    ``component`` is the smallest vertex reachable from ``node``.

    Two star steps alternate until the edges no longer change.  The large
    step ties each vertex's larger neighbours to the smallest vertex it
    knows, the small step does the same for its smaller neighbours.  Paths
    shrink geometrically, so a long chain settles in a logarithmic number of
    rounds and no round limit is needed.  Edges never outnumber the input's.
    Rows with a NULL end are ignored; a self-loop gives a component of one.
    """
    pairs = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    pairs = pairs.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct() \
        .checkpoint(eager=True)
    links, seen = pairs.where("u > v"), None
    while (state := _fingerprint(links)) != seen:
        seen = state
        links = _small_star(_large_star(links)).distinct().checkpoint(eager=True)
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct() \
        .join(labels.select("node"), "node", "left_anti")
    return labels.unionByName(roots.withColumn("component", F.col("node")))


def _fingerprint(links: DataFrame) -> tuple:
    """Edge count and an order-free checksum of the edges."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(smallest, "u").where("v > u") \
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    rewired = links.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rewired.unionByName(smallest.select("u", F.col("m").alias("v")))
