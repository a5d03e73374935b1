"""Toxic documents by positive-unlabelled learning.

The classifier learns from documents confirmed as toxic and from unlabelled
text, of which an unknown part is toxic too.  Treating all of the latter as
clean would punish toxic words.  The risk is therefore corrected by the class
prior ``p``, the toxic share of unlabelled text:

    risk = p * loss(toxic as toxic)
         + max(0, loss(unlabelled as clean) - p * loss(toxic as clean))

The second part estimates the loss on clean text and can't truly be negative;
holding it at zero keeps the model from overfitting.

Features are words and word beginnings, so that inflected forms share their
stem.  Only those clearly more frequent in toxic documents are kept.  Other
words add nothing to a score, however long the text.  NULL and empty texts
have no features and get the score of a text without toxic words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings used beside whole words.
STEMS = (4, 5, 6)
#: Most toxic and most unlabelled documents that a model is fitted on.
MAX_TOXIC = 4000
MAX_UNLABELLED = 8000
MAX_FEATURES = 512
#: Least documents with a feature, and its least log-likelihood ratio.
MIN_DOCUMENTS = 3
MIN_EVIDENCE = 8.0


def text_features(text: str | None, known: dict[str, int] | None = None) -> set[str]:
    """Words (with a closing blank) and word beginnings of the text; only
    those in ``known``, if given."""
    words = set(LETTERS.findall((text or "").lower()))
    found = {w + " " for w in words}
    if known is not None:
        found &= known.keys()
    for n in STEMS:
        stems = {w[:n] for w in words if len(w) >= n}
        found |= stems if known is None else stems & known.keys()
    return found


def _toxic_features(toxic: list[str], unlabelled: list[str]) -> dict[str, int]:
    """Features significantly more frequent in the toxic texts, numbered."""
    in_toxic: Counter[str] = Counter()
    for text in toxic:
        in_toxic.update(text_features(text))
    known = {f: 0 for f, n in in_toxic.items() if n >= MIN_DOCUMENTS}
    in_rest: Counter[str] = Counter()
    for text in unlabelled:
        in_rest.update(text_features(text, known))
    names = sorted(known)
    a = np.array([in_toxic[f] for f in names], float)
    b = np.array([in_rest[f] for f in names], float)
    share = (a + b) / (len(toxic) + len(unlabelled))
    evidence = a * np.log(np.maximum(a, 1e-9) / (share * len(toxic))) \
        + b * np.log(np.maximum(b, 1e-9) / (share * max(1, len(unlabelled))))
    clear = (evidence >= MIN_EVIDENCE) & (a / len(toxic) > 3 * b / max(1, len(unlabelled)))
    best = sorted(np.flatnonzero(clear), key=lambda i: (-evidence[i], names[i]))[:MAX_FEATURES]
    return {names[i]: k for k, i in enumerate(best)}


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the presence of features."""

    features: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        z = self.bias + sum(self.weights[self.features[f]] for f in sorted(text_features(text, self.features)))
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def _presence(texts: Iterable[str], features: dict[str, int]) -> np.ndarray:
    rows = [[features[f] for f in text_features(t, features)] for t in texts]
    out = np.zeros((len(rows), len(features)))
    for i, found in enumerate(rows):
        out[i, found] = 1
    return out


def fit_model(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 400, rate: float = 0.1,
              decay: float = 1e-4) -> ToxicityModel:
    """Minimise the corrected risk with the sigmoid loss (Adam, full batch).
    Without toxic examples the model scores every text 0."""
    if not toxic:
        return ToxicityModel({}, np.zeros(0), -50.0)
    features = _toxic_features(toxic, unlabelled)
    known, rest = _presence(toxic, features), _presence(unlabelled, features)
    w = np.zeros(len(features) + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_known = 1 / (1 + np.exp(-(known @ w[:-1] + w[-1])))
        p_rest = 1 / (1 + np.exp(-(rest @ w[:-1] + w[-1])))
        # The loss is 1 - p for a text taken as toxic and p for one taken as
        # clean.  Being bounded, it can't let a few texts outweigh the rest.
        slope_known, slope_rest = p_known * (1 - p_known) / len(toxic), p_rest * (1 - p_rest) / max(1, len(unlabelled))
        by_known, by_rest = -prior * slope_known, np.zeros(len(unlabelled))
        if len(unlabelled) and p_rest.mean() > prior * p_known.mean():
            by_known, by_rest = by_known - prior * slope_known, slope_rest
        gradient = np.append(known.T @ by_known + rest.T @ by_rest, by_known.sum() + by_rest.sum())
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(features, w[:-1], float(w[-1]))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """True for the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """Fit a model on up to ``MAX_TOXIC`` documents labelled toxic and up to
    ``MAX_UNLABELLED`` without a label, picked by a hash of their ids.

    Held-out documents take no part.  The class prior is the toxic share of
    the remaining labels.  Where fewer documents lack a label than have one,
    labelled ones of both kinds make up the difference, without their labels:
    if each document has a label, they are all there is to learn from.
    """
    seen = labels.where(~held_out(doc_id)).select(F.col(doc_id).alias("id"), F.col(label).alias("toxic"))
    prior, n_labels = seen.agg(F.avg(F.col("toxic").cast("double")), F.count("toxic")).first()
    ids = docs.where(~held_out(doc_id)).select(F.col(doc_id).alias("id"))
    order = F.xxhash64("id"), F.col("id")
    toxic = seen.where("toxic = 1").select("id").distinct().join(ids, "id", "left_semi") \
        .orderBy(*order).limit(MAX_TOXIC)
    plain = ids.distinct().join(labels.select(F.col(doc_id).alias("id")), "id", "left_anti") \
        .orderBy(*order).limit(MAX_UNLABELLED)
    lacking = min(n_labels, MAX_UNLABELLED) - plain.count()
    if lacking > 0:
        labelled = seen.where("toxic IS NOT NULL").select("id").distinct()
        plain = plain.unionByName(labelled.join(ids, "id", "left_semi").orderBy(*order).limit(lacking))
    picked = toxic.withColumn("known", F.lit(True)).unionByName(plain.withColumn("known", F.lit(False)))
    # The two limits bound what is broadcast and collected.
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")) \
        .join(F.broadcast(picked), "id").select("known", F.coalesce("text", F.lit("")), "id").collect()
    rows.sort(key=lambda r: (r[2], r[1]))
    return fit_model([r[1] for r in rows if r[0]], [r[1] for r in rows if not r[0]], min(max(prior or 0.0, 1e-3), 0.9))


def score_texts(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` per row, from the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows scored 0.5 or higher, all columns kept.  Rows
    are filtered where they are read, without a shuffle."""
    model = train(docs, labels, doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            yield batch.filter(pa.array([model.score(t.as_py()) < 0.5 for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
