"""Ordinal quality grades on made-up texts of four graded kinds."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import quality

SYLLABLES = ["an", "to", "re", "mi", "sel", "dor", "ka", "lu", "fen", "ost"]


def _text(rng, grade):
    """The lower the grade, the more words are shouted or repeated."""
    words = []
    for _ in range(rng.randrange(20, 150)):
        word = "".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4)))
        words += [word.upper() + "!!", word, word] if rng.random() < (3 - grade) * 0.12 else [word]
    return " ".join(words)


def _corpus(n):
    rng = random.Random(3)
    return [(i, _text(rng, i % 4), i % 4) for i in range(n)]


def test_held_out_grades(spark):
    rows = _corpus(1600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string").withColumn("quality", F.lit("x"))
    model = quality.train(docs, spark.createDataFrame([(i, g) for i, _, g in rows if i < 1200], "doc_id bigint, quality int"))
    assert (np.diff(model.thresholds) > 0).all()
    out = {r["doc_id"]: r for r in quality.grade_texts(docs, model, least_grade=2).collect()}
    test = [(out[i], g) for i, _, g in rows if i >= 1200]
    assert np.mean([abs(r["expected_grade"] - g) for r, g in test]) < 0.5
    assert np.mean([(r["tail_probability"] >= 0.5) == (g >= 2) for r, g in test]) > 0.88


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a"), (3, "b b " * 50_000)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.grade_texts(docs, quality.train(docs, none)).count() == 5
    odd = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0), (3, 0), (1, 1)], "doc_id bigint, quality int")
    for r in quality.grade_texts(docs, quality.train(docs, odd)).collect():
        assert 0 <= r["expected_grade"] <= 1 and 0 <= r["tail_probability"] <= 1
    assert quality.grade_texts(docs.limit(0), quality.train(docs, odd)).count() == 0
