"""Exact top-k search by inner product over quantised vectors.

Vectors are cut into segments, and each segment keeps its mean and its
deviation.  For segments of ``L`` components with means ``m`` and deviations
``s`` (root of the summed squares around the mean), the squared distance of
two vectors is at least

    sum over segments of  L * (m_q - m_x) ** 2 + (s_q - s_x) ** 2

and their inner product therefore at most the sum of ``L * m_q * m_x +
s_q * s_x``.  Candidates are tested with one segment first, then with finer
ones, and only those that could still enter a query's best ``k`` are compared
component by component.  No candidate is lost, so results are exact.

Components are ``floor(scale * x)``.  Vectors that are NULL or hold NULL or
non-finite components take no part, and vectors are only compared with others
of their length.  A query never meets rows with its own id.  Ids that repeat
among the queries are searched once, with the smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_through

#: Queries compared in one pass over the candidates, which bounds what is
#: sent to each task.
QUERY_BLOCK = 4096
#: Queries pruned together, and candidates compared at once.
TILE = 32
CHUNK = 8192
SEGMENTS = (1, 4, 16)

HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(id, v)`` of the usable vectors, in whole numbers."""
    kept = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return kept.where(F.col("x").isNotNull() & finite) \
        .select("id", F.transform("x", lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("v"))


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row the segments' means and deviations, scaled so that the inner
    product of two rows' statistics bounds that of the rows."""
    columns = []
    for part in np.array_split(x, min(segments, max(1, x.shape[1])), axis=1):
        mean = part.mean(1) if part.shape[1] else np.zeros(len(x))
        columns += [mean * np.sqrt(part.shape[1]), np.sqrt(((part - mean[:, None]) ** 2).sum(1))]
    return np.stack(columns, axis=1)


def exact_scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers."""
    largest = (np.abs(q).max(initial=0) * np.abs(x).max(initial=0)) * max(1, q.shape[1])
    if largest < 2 ** 53:
        return (q @ x.T).astype(np.int64)
    # Too large for exact floating point: whole numbers of any size, held to 64 bits.
    products = np.vectorize(int, otypes=[object])(q) @ np.vectorize(int, otypes=[object])(x).T
    return np.clip(products, -(2 ** 63), 2 ** 63 - 1).astype(np.int64)


@dataclass
class BestMatches:
    """Running best ``k`` candidates of queries of one length."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int

    def __post_init__(self):
        self.statistics = [segment_statistics(self.vectors, s) for s in SEGMENTS]
        n = len(self.ids)
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * n
        self.found: list[np.ndarray] = [np.zeros(0, np.int64)] * n
        self.least = np.full(n, -np.inf)

    def raise_least(self) -> None:
        """Start from what the queries score among themselves: they are
        candidates too, so a worse score can't enter the best ``k``."""
        for start in range(0, len(self.ids), TILE):
            scores = exact_scores(self.vectors[start:start + TILE], self.vectors)
            scores[self.ids[start:start + TILE, None] == self.ids[None, :]] = np.iinfo(np.int64).min
            if scores.shape[1] > self.k:
                self.least[start:start + TILE] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        statistics = [segment_statistics(x, s) for s in SEGMENTS]
        for start in range(0, len(self.ids), TILE):
            tile = slice(start, min(start + TILE, len(self.ids)))
            alive = np.arange(len(ids))
            for ours, theirs in zip(self.statistics, statistics, strict=True):
                bound = ours[tile] @ theirs[alive].T
                # The slack covers rounding in the bound.
                alive = alive[(bound * (1 + 1e-9 * np.sign(bound)) + 1 >= self.least[tile, None]).any(0)]
            scores = exact_scores(self.vectors[tile], x[alive])
            open_pairs = (scores >= self.least[tile, None]) & (self.ids[tile, None] != ids[alive][None, :])
            for i in np.flatnonzero(open_pairs.any(1)):
                self._merge(start + i, scores[i, open_pairs[i]], ids[alive[open_pairs[i]]])

    def _merge(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[i], scores), np.append(self.found[i], ids)
        best = np.lexsort((ids, -scores.astype(np.float64) if abs(scores).max() < 2 ** 53 else ~scores))[:self.k]
        self.scores[i], self.found[i] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[i] = max(self.least[i], float(scores[best[-1]]))


def _search(queries: list[tuple[int, list[float]]], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length: dict[int, list[tuple[int, list[float]]]] = {}
        for query_id, vector in queries:
            by_length.setdefault(len(vector), []).append((query_id, vector))
        best = {}
        for length, own in by_length.items():
            best[length] = BestMatches(np.array([q for q, _ in own], np.int64),
                                       np.array([v for _, v in own], float).reshape(len(own), length), k)
            best[length].raise_least()
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1))
            for length, matches in best.items():
                rows = batch.filter(pc.equal(lengths, length))
                for start in range(0, rows.num_rows, CHUNK):
                    part = rows.slice(start, CHUNK)
                    x = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, length)
                    matches.add(part.column(0).to_numpy(zero_copy_only=False), x)
        for matches in best.values():
            for query_id, ids, scores in zip(matches.ids, matches.found, matches.scores, strict=True):
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)],
                                                     ["query_id", "vec_id", "score"])
    return run


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` candidates with the
    highest inner product for each query, ties to the smaller id.

    Both inputs are :func:`quantised`, and the queries must be among the
    candidates.  Queries go in blocks of about ``QUERY_BLOCK``.  Each block
    meets all candidates in one parallel pass that keeps ``k`` rows for each
    query and task.
    """
    spark = queries.sparkSession
    unique = queries.where("id IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))
    blocks = -(-max(1, unique.count()) // QUERY_BLOCK)
    numbered = write_through(unique.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "queries")
    found = []
    for block in range(blocks):
        own = [(r["id"], r["v"]) for r in numbered.where(F.col("block") == block).collect()]
        shared = spark.sparkContext.broadcast(own)
        part = candidates.where("id IS NOT NULL").select("id", "v") \
            .mapInArrow(lambda batches, shared=shared: _search(shared.value, k)(batches), HIT_SCHEMA)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found.append(write_through(part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "matches"))
        shared.unpersist()
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("query_id", "rank", "vec_id", "score")
