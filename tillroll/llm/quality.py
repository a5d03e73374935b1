"""Document quality by ordinal regression on graded ratings.

Ratings are grades in order, such as 0 to 4.  A cumulative-link model has one
score for a text and a threshold between each grade and the next:

    P(grade <= k) = sigmoid(threshold_k - weights . features)

All grades share the weights, so scarce grades learn from the others.  A text
gets its expected grade and the probability of reaching a chosen grade, which
is what documents are selected by.

Features are hashed: words, word shapes, pairs of neighbouring shapes, and
words said twice in a row, each as a share of the text's words.  NULL and
empty texts have no features and are judged by the thresholds alone.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed features; the first half holds words, the second half shapes.
BUCKETS = 2048
#: Most rated documents that a model is fitted on.
MAX_RATED = 8000

_SHAPE_BYTES = bytes(
    ord("x") if 97 <= b <= 122 or b >= 128 else ord("X") if 65 <= b <= 90 else ord("9") if 48 <= b <= 57 else b
    for b in range(256))
_REPEATS = re.compile(rb"([^ \n\t\r])\1+")


def _bucket(name: bytes, half: int) -> int:
    return half * (BUCKETS // 2) + zlib.crc32(name) % (BUCKETS // 2)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the text, as bucket numbers and values."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, shapes = data.lower().split(), _REPEATS.sub(rb"\1", data.translate(_SHAPE_BYTES)).split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    found: Counter[int] = Counter()
    for word, n in Counter(words).items():
        found[_bucket(word, 0)] += n
    for shape, n in Counter(shapes).items():
        found[_bucket(shape, 1)] += n
    for (a, b), n in Counter(zip(shapes, shapes[1:])).items():
        found[_bucket(a + b" " + b, 1)] += n
    found[_bucket(b"said twice", 1)] += sum(map(eq, words, words[1:]))
    values = np.sqrt(np.fromiter(found.values(), float, len(found)) / len(words))
    return np.fromiter(found.keys(), np.int64, len(found)), values


@dataclass(frozen=True)
class QualityModel:
    """Grades in order, the thresholds between them and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the grade is higher than each but the last one."""
        where, values = text_features(text)
        return 1 / (1 + np.exp(self.thresholds - self.weights[where] @ values))


def fit_model(texts: list[str | None], ratings: list[float], steps: int = 300, rate: float = 0.05,
              decay: float = 1e-5) -> QualityModel:
    """Maximise the likelihood of the ratings (Adam, full batch).

    With a single grade, or no ratings at all, every text gets that grade (or 0).
    """
    grades, y = np.unique(np.array(ratings, float), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades if len(grades) else np.zeros(1), np.zeros(0), np.zeros(BUCKETS))
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(x, texts, strict=True):
        where, values = text_features(text)
        row[where] = values
    # Thresholds start at the grades' shares and stay in order, being a first
    # value plus positive steps.
    share = np.clip(np.cumsum(np.bincount(y))[:-1] / len(y), 1e-4, 1 - 1e-4)
    start = np.log(share / (1 - share))
    p = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[BUCKETS + 1:])
        limits = np.concatenate([[-np.inf], p[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        z = x @ p[:BUCKETS].astype(np.float32)
        upper, lower = (1 / (1 + np.exp(np.clip(z - limits[y + k], -50, 50))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-9) * len(y)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_limit = np.bincount(y, -up, len(grades))[:-1] + np.bincount(y, low, len(grades))[1:]
        later = np.cumsum(by_limit[::-1])[::-1]
        gradient = np.concatenate([x.T @ (up - low).astype(np.float32) + decay * p[:BUCKETS], later[:1], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    limits = p[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(p[BUCKETS + 1:]))])
    return QualityModel(grades, limits, p[:BUCKETS])


def train(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text",
          rating: str = "quality") -> QualityModel:
    """Fit a model on up to ``MAX_RATED`` rated documents, picked by a hash of
    their ids.  A document rated more than once gets its mean rating, rounded."""
    rated = ratings.where(F.col(rating).isNotNull() & F.col(doc_id).isNotNull()) \
        .groupBy(F.col(doc_id).alias("id")).agg(F.round(F.avg(rating)).alias("rating"))
    picked = rated.orderBy(F.xxhash64("id"), "id").limit(MAX_RATED)
    # The limit bounds what is broadcast and collected.
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id") \
        .select("id", "text", "rating").collect()
    rows.sort(key=lambda r: (r[0], r[1] or ""))
    return fit_model([r[1] for r in rows], [r[2] for r in rows])


def grade_texts(docs: DataFrame, model: QualityModel, least_grade: float | None = None, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``(doc_id, expected_grade, tail_probability)`` per row, from the whole
    text.  The tail is the chance of ``least_grade`` or higher, by default of
    the highest grade."""
    wanted = model.grades[-1] if least_grade is None else least_grade
    below = int((model.grades < wanted).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, tail = [], []
            for value in batch.column(1):
                above = model.above(value.as_py())
                expected.append(float(model.grades[0] + above @ np.diff(model.grades)))
                reached = np.concatenate([[1.0], above, [0.0]])
                tail.append(float(reached[below]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(expected, pa.float64()), pa.array(tail, pa.float64())],
                                             ["doc_id", "expected_grade", "tail_probability"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)) \
        .mapInArrow(run, "doc_id bigint, expected_grade double, tail_probability double")
