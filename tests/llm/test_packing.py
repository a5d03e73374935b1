"""Packing: every id in exactly one piece, sequences without gaps or padding.
The texts are made up for the tests."""

from __future__ import annotations

import functools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.packing import WordEncoder, combinations, pack_documents, packed_sequences, plan_packing, repeat_counts

END = 1


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def load(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def encode(tokenizer_file, text):
    return load(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_words_encode_like_whole_texts(tokenizer_file):
    texts = ["It's 12,5 o'clock NOW  -- été ́x", "a<|endoftext|>b  c", "tab\there\x1cand \x1f there",
             "ΟΔΟΣ ΣΑΣ.", "中文 没有空格。" * 20, "", " \n ", "x" * 500, "a\x85b c　d​e"]
    got = [np.frombuffer(i, "<u4").tolist() for i in WordEncoder(tokenizer_file).encode(texts)]
    assert got == [encode(tokenizer_file, t) for t in texts]


def test_combinations_are_complete():
    found = {tuple(c) for c in combinations(16).tolist()}
    assert found == {(a, b, 16 - a - b) for a in range(17) for b in range(max(a, 1), 17) if 16 - a - b >= b}


def test_repeat_counts_solve_the_least_squares_problem():
    combos = combinations(16)
    uses = np.zeros((17, len(combos)))
    for i, lengths in enumerate(combos):
        np.add.at(uses[:, i], lengths[lengths > 0], 1)
    planned = np.random.default_rng(3).integers(0, 4000, len(combos)) * (np.arange(len(combos)) % 5 == 0)
    histogram = uses @ planned
    counts = repeat_counts(combos, histogram)
    assert (counts >= 0).all()
    assert np.abs(uses @ counts - histogram).sum() < 0.01 * histogram.sum()


def check_pieces(pieces, lengths, window):
    """``pieces``: (doc, start, length, sequence, offset)."""
    by_doc, by_sequence = {}, {}
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        by_doc.setdefault(doc, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for spans, sizes in ((by_doc, lengths), (by_sequence, None)):
        for key, found in spans.items():
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
            assert at == sizes[key] if sizes else at <= window and at & (at - 1) == 0
    assert by_doc.keys() == lengths.keys()


@pytest.mark.parametrize("documents", [0, 1, 50, 5000])
def test_plan_places_every_document_once(documents):
    random.seed(documents)
    lengths = {i: min(63, int(random.expovariate(0.05)) + 1) for i in range(documents)}
    plan = plan_packing(np.bincount(list(lengths.values()), minlength=64), window=64)
    ranks, pieces = dict.fromkeys(range(64), 0), []
    for doc, length in lengths.items():
        start = 0
        for sequence, offset, size in plan.place(length, ranks[length]):
            pieces.append((doc, start, size, sequence, offset))
            start += size
        ranks[length] += 1
    check_pieces(pieces, lengths, 64)
    if documents > 100:
        assert plan.planned > 0 and len(pieces) < 1.3 * documents


def test_pack_documents(spark, tokenizer_file):
    random.seed(1)
    texts = [" ".join(random.choices(["one", "two", "Three?", "unbelievably"], k=random.randint(0, 40))) for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(300, None, 0), (301, "word " * 3000, 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(5)
    packed = pack_documents(docs, tokenizer_file, END, window=64).cache()
    got = packed.collect()
    ids = {i: encode(tokenizer_file, t or "") + [END] for i, t, _ in rows}
    check_pieces([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in got], {i: len(v) for i, v in ids.items()}, 64)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id])
    whole = {r.sequence_id: (len(r.ids) // 4, sum(r.lengths)) for r in packed_sequences(packed).collect()}
    assert len(whole) == len({r.sequence_id for r in got}) and all(a == b for a, b in whole.values())


def test_ids_are_handled_a_few_documents_at_a_time(spark, tokenizer_file):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(600))})
    slices = list(packing._slices(batch))
    assert [r.num_rows for r in slices] == [256, 256, 88] and pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id bigint, text string")
    plan = pack_documents(docs, tokenizer_file, END, window=16)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_rows_and_an_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "same text")] * 7, "doc_id bigint, text string")
    got = pack_documents(docs, tokenizer_file, END, window=16).collect()
    assert sum(r.length for r in got) == 7 * 3
    assert pack_documents(docs.limit(0), tokenizer_file, END).count() == 0
