"""Token records: exact round trips, damage detection and the piece cache."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_records import TextEncoder, frame, read_record, read_token_records, write_token_records

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n", "  a  b   c ", "a\n \n b\t c\t\n d \t ", "x  y  \nz", "it's we'll 12 34,5",
             "<|endoftext|> and <|endoftext|>", "Größe ñandú 漢字 🙂 🙂", "\r\n\r\nend\r", "word " * 3000]


def _ids(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_as_whole_texts():
    rng = random.Random(4)
    alphabet = ["a", "The", "ß", "9", ".", ",", "'s", " ", " ", " ", "\n", "\t", " ", "🙂", "-", "  ", "\r"]
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(1500)]
    encoder = TextEncoder(TOKENIZER)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, encoder.encode(texts), whole, strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == expected.ids, repr(text)


def test_files_round_trip(spark, scratch):
    docs = [(1000 - 7 * i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(5, "twice", "x"), (5, "twice", "x"), (None, "no id", "x")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, file string").repartition(4)
    index = write_token_records(df, f"file://{scratch}/records", TOKENIZER)
    assert index.count() == len(docs)
    rows = sorted(read_token_records(spark, f"file://{scratch}/records").collect(), key=lambda r: r["start"])
    at = 0
    ordered = sorted(docs, key=lambda d: -1 if d[0] is None else d[0])
    for r, (doc_id, text, _) in zip(rows, ordered, strict=True):
        expected = [*_ids(text), 0]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, at, len(expected))
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        at += len(expected)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert write_token_records(df, f"file://{scratch}/records", TOKENIZER).count() == 0
    assert read_token_records(spark, f"file://{scratch}/records").count() == 0


def test_damaged_records_are_noticed():
    # The bytes are corrupted on purpose.
    good = frame(b"\x01\x00\x02\x00")
    assert read_record(io.BytesIO(good)) == b"\x01\x00\x02\x00"
    assert read_record(io.BytesIO(b"")) is None
    for i in range(len(good)):
        bad = bytearray(good)
        bad[i] ^= 4
        with pytest.raises(ValueError, match="damaged"):
            read_record(io.BytesIO(bytes(bad)))
    with pytest.raises(ValueError, match="damaged"):
        read_record(io.BytesIO(good[:-1]))
