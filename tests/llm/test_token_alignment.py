"""Token alignment against a plain version over whole texts.  The texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.token_alignment import align_documents, byte_values, pair_counts, score_alignment

TEXTS = ["The quick brown fox jumps over the lazy dog.", "", None, " leading and trailing ", "two  spaces\n\nand lines \n x",
         "<|endoftext|> and <s> are text", "a ▁ sign is lost", "Größe 12,5 % – naïve 中文字符没有空格 🎉🎉", "tab\tand\x00nul\x1c x",
         "    def f(x):\n        return x", "unbelievably antidisestablishmentarianism " * 30, " nbsp   x　y", " ",
         "The quick brown fox jumps over the lazy dog.", "x" * 3000]


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    values, groups = byte_values(), {}
    for doc, text in enumerate(TEXTS):
        groups[doc] = []
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [bytes(values[c] for c in a.id_to_token(i)) for i in encoded.ids]
        ids = b.encode(text or "")
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            continue
        ends = [{sum(map(len, t[:i + 1])): i for i in range(len(t))} for t in (a_bytes, b_bytes)]
        i = j = 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups[doc].append((encoded.ids[i:k], ids[j:m]))
            i, j = k, m
    counts = Counter((x[-1], y[-1]) for g in groups.values() for x, y in g)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for doc, g in groups.items():
        links = [(x[-1], y[-1]) for x, y in g]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        yield (doc, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g),
               sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
               hashlib.sha256(text.encode()).hexdigest() if g else "")


@pytest.mark.parametrize("frequent_pairs", [1, 20, 200_000])
def test_equals_whole_text_alignment(spark, files, frequent_pairs):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row int").repartition(3)
    aligned = align_documents(docs, *files)
    got = score_alignment(aligned, pair_counts(aligned, *files), *files, frequent_pairs=frequent_pairs).collect()
    assert sorted(map(tuple, got)) == list(expected(files))


def test_an_empty_table(spark, files):
    aligned = align_documents(spark.createDataFrame([], "doc_id bigint, text string"), *files)
    assert score_alignment(aligned, pair_counts(aligned, *files), *files).count() == 0
