"""Toxicity on made-up texts: the insults are invented words, and most forms
in the held-out texts were never seen in training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm import toxicity

SYLLABLES = ["an", "to", "re", "mi", "sel", "dor", "ka", "lu", "fen", "ost", "vi", "gra"]
STEMS = ["zwurk", "blaxo", "qirmp"]


def _corpus(n=3000, share=0.12):
    rng = random.Random(8)
    docs, truth = [], {}
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 120))]
        truth[i] = int(rng.random() < share)
        for _ in range(rng.randrange(1, 4) if truth[i] else 0):
            words[rng.randrange(len(words))] = (rng.choice(STEMS) + "".join(rng.choices(SYLLABLES, k=2))).title() + "!"
        docs.append((i, " ".join(words)))
    return docs, truth


def test_held_out_accuracy(spark):
    docs, truth = _corpus()
    df = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("extra"))
    labels = spark.createDataFrame([(i, y) for i, y in truth.items() if i % 2], "doc_id bigint, toxic int")
    model = toxicity.train(df, labels)
    scored = toxicity.score_texts(df, model).withColumn("held_out", toxicity.held_out()).collect()
    assert len(scored) == len(docs) and all(0 <= r["score"] <= 1 for r in scored)
    test = [r for r in scored if r["held_out"]]
    right = sum((r["score"] >= 0.5) == truth[r["doc_id"]] for r in test)
    assert len(test) > 400 and right / len(test) > 0.97
    kept = {r["doc_id"] for r in toxicity.drop_toxic(df, labels).collect()}
    assert len(kept & {i for i, y in truth.items() if not y}) > 0.98 * (len(truth) - sum(truth.values()))


def test_clean_documents_stay_if_all_are_labelled(spark):
    docs, truth = _corpus(1200)
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    for unlabelled in (0, 5):
        labels = spark.createDataFrame([(i, y) for i, y in truth.items() if i >= unlabelled], "doc_id bigint, toxic int")
        kept = {r["doc_id"] for r in toxicity.drop_toxic(df, labels).collect()}
        clean = {i for i, y in truth.items() if not y}
        assert len(kept & clean) > 0.98 * len(clean)
        assert len(kept - clean) < 0.1 * (len(truth) - len(clean))


def test_one_toxic_word_counts_in_a_very_long_text():
    docs, truth = _corpus()
    model = toxicity.fit_model([t for i, t in docs if truth[i]][:200], [t for _, t in docs[1000:]], 0.12)
    clean = " ".join(t for i, t in docs[:1000] if not truth[i])
    assert model.score(clean) < 0.5 < model.score(clean + " zwurkanto " + clean)
    assert model.score(None) == model.score("") < 0.5


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    odd = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 1)], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, none).count() == 4
    assert toxicity.score_texts(docs, toxicity.train(docs, odd)).count() == 4
    assert toxicity.drop_toxic(docs.limit(0), odd).count() == 0
