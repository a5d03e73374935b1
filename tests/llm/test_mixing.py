"""Source mixing on small made-up tables: weights, passes and blocks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing
from tillroll.llm.mixing import mix_sources, mixing_exponent


def _docs(spark):
    sizes = {"big": 600, "mid": 120, "small": 40, None: 30}
    rows = [(1000 * k + i, " ".join(["w"] * (i % 7)) if i % 11 else None, s, "a", 5)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, weight string, mix_pass int")


def _tokens(text):
    return len((text or "").split()) + 1


def test_exponent_meets_its_target(spark):
    sources = spark.createDataFrame([(9000,), (900,), (300,), (50,)], "tokens bigint")

    def weights(x):
        q = [t ** x for t in (9000, 900, 300, 50)]
        return [v / sum(q) for v in q]

    w = weights(mixing_exponent(sources, target_entropy=0.8))
    assert -sum(v * math.log(v) for v in w) / math.log(4) == pytest.approx(0.8, abs=1e-5)
    w = weights(mixing_exponent(sources, max_repetition=3.0))
    repeats = [v / t for v, t in zip(w, (9000, 900, 300, 50))]
    assert max(repeats) / min(repeats) == pytest.approx(3.0, abs=1e-5)
    with pytest.raises(ValueError, match="either"):
        mixing_exponent(sources)


@pytest.mark.parametrize("slice_rows", [5000, 20])
def test_every_document_comes_and_weights_hold_in_each_block(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    docs = _docs(spark)
    mixed = mix_sources(docs, max_repetition=2.5, block_tokens=600)
    assert set(mixed.columns) == {*docs.columns, "mix_block", "mix_order"}
    rows = mixed.collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    assert max(Counter((r["doc_id"], r["mix_pass"]) for r in rows).values()) == 1
    passes = Counter(r["doc_id"] for r in rows)
    assert set(passes.values()) == {1, 2, 3} and all(passes[i] == 1 for i in range(600))
    total, blocks = Counter(), defaultdict(Counter)
    for r in rows:
        total[r["source"]] += _tokens(r["text"])
        blocks[r["mix_block"]][r["source"]] += _tokens(r["text"])
    for b in sorted(blocks)[:-1]:
        for s, n in total.items():
            assert abs(blocks[b][s] - 600 * n / sum(total.values())) <= 9


def test_budget_odd_rows_and_empty_table(spark):
    docs = _docs(spark)
    small = mix_sources(docs, target_entropy=1.0, budget_tokens=200)
    by_source = {r[0]: r[1] for r in small.groupBy("source").agg(F.sum(mixing.token_count())).collect()}
    assert len(by_source) == 4 and all(50 <= n <= 57 for n in by_source.values())
    assert mix_sources(docs.limit(0), max_repetition=2.0).count() == 0
    twice = spark.createDataFrame([(None, None, None)] * 2 + [(1, "a", "s")], "doc_id bigint, text string, source string")
    assert mix_sources(twice, max_repetition=1.0).count() == 3
