"""Aligning two tokenizers over the same texts.

Both tokenizers read a text as bytes, so the places where a token of each
ends cut it into groups.  The last tokens of a group are linked, and the
links of all texts say which token of one vocabulary stands for which of the
other.

Most groups hold one token of each side with the same bytes.  Those need no
pairs: an array gives each A id the B id with its bytes, and the links are
counted in a vector as long as A's vocabulary.  Only the pairs of other
groups are shuffled.  The most frequent of them are looked up in a table of
bounded size when documents are scored; the others are joined, and none of
those is frequent enough to make a join uneven.

A is a byte-level tokenizer file and reads a space and the text.  B is a
piece model that adds this space itself.  Both treat special tokens in texts
as plain text and never join words across a space, so words are aligned once
and remembered.  A text that is NULL or empty, or that a tokenizer doesn't
give back byte for byte, has no tokens.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import PieceMemory
from tillroll.session import write_through

#: Texts aligned at a time.
ALIGN_ROWS = 256
#: Pairs looked up without a join.
FREQUENT_PAIRS = 200_000

#: Where words part: at a space after anything but white space.
WORD_START = re.compile(r"(?<=\S)(?= )")
SPACE_RUN = re.compile(r"\s ")

ALIGNED_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, same binary, "
                  "other binary")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable characters stand for themselves, others are shifted."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class Aligner:
    """Aligns texts under a tokenizer file (A) and a piece model (B)."""

    def __init__(self, tokenizer_file: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(tokenizer_file), SentencePieceProcessor(model_file=piece_model)
        self.a.encode_special_tokens = True
        values = byte_values()
        words = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(values.get(c, 63) for c in w or "") for w in words]
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, ids))]
        # A byte's own piece comes before the piece that spells it out.
        by_bytes = {self.b_bytes[i]: i for i in sorted(ids, key=lambda i: (not self.b.is_byte(i), -i))}
        self.same_bytes = [by_bytes.get(t, -1) for t in self.a_bytes]
        self.space = self.b.piece_to_id("▁")
        self.memory = PieceMemory(self._align)

    def _groups(self, a: list[int], b: list[int]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each group, for ids of the same bytes."""
        i = j = a_end = b_end = 0
        while i < len(a):
            first_a, first_b = i, j
            while i == first_a or a_end != b_end:
                if a_end <= b_end:
                    a_end += len(self.a_bytes[a[i]])
                    i += 1
                else:
                    b_end += len(self.b_bytes[b[j]])
                    j += 1
            yield a[first_a:i], b[first_b:j]

    def _align(self, words: list[str]) -> Iterator[tuple | None]:
        """For each word, with a space before it: its groups as text, the
        number of tokens and groups, the A ids of links between equal tokens,
        and the codes of other links.  None if bytes were lost."""
        encoded = self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        for word, a, b in zip(words, encoded, self.b.encode(words, num_threads=1), strict=True):
            a, b = a.ids, b if word else [self.space]
            whole = f" {word}".encode()
            if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
                yield None
                continue
            pairs = list(self._groups(a, b))
            groups = ";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in pairs])
            links = [(x[-1], y[-1]) for x, y in pairs]
            equal = [x for x, y in links if self.same_bytes[x] == y]
            other = [x << 32 | y for x, y in links if self.same_bytes[x] != y]
            yield (groups, len(a), len(b), len(links), np.array(equal, "<u4").tobytes(), np.array(other, "<i8").tobytes())

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """The same for whole texts; lost and empty texts have nothing."""
        words = []
        for text in texts:
            spaced = " " + text
            words.append([w[1:] for w in WORD_START.split(spaced)] if SPACE_RUN.search(spaced) else text.split(" "))
        known = self.memory.recall(words)
        for text, found in zip(texts, words):
            parts = [known[w] for w in found] if text else [None]
            if None in parts:
                yield "", 0, 0, 0, b"", b""
                continue
            groups, n_a, n_b, n_groups, same, other = zip(*parts)
            yield ";".join(groups), sum(n_a), sum(n_b), sum(n_groups), b"".join(same), b"".join(other)


@functools.cache
def _aligner(tokenizer_file: str, piece_model: str) -> Aligner:
    return Aligner(tokenizer_file, piece_model)


def align_documents(docs: DataFrame, tokenizer_file: str, piece_model: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each document's numbers of tokens and groups, the SHA-256 of its groups
    (``a1,a2|b1;a3|b2``; empty without tokens) and its links, as a written
    table.  ``same`` holds the A ids of links between tokens with equal bytes
    (32 bits each), ``other`` the A and B ids of all others (64 bits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_file, piece_model)
        for batch in batches:
            for at in range(0, batch.num_rows, ALIGN_ROWS):
                rows = batch.slice(at, ALIGN_ROWS)
                groups, *counts, same, other = zip(*aligner.align([t or "" for t in rows.column(1).to_pylist()]))
                digests = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                     pa.array(same, pa.binary()), pa.array(other, pa.binary())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "other"])

    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return write_through(texts.mapInArrow(run, ALIGNED_SCHEMA), "token-alignment")


def _joined(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def pair_counts(aligned: DataFrame, tokenizer_file: str, piece_model: str) -> DataFrame:
    """``(a, b, same, n)``: how many links of all documents join the ids a and
    b, and whether these have the same bytes, as a written table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_bytes = np.array(_aligner(tokenizer_file, piece_model).same_bytes)
        equal = np.zeros(len(same_bytes), np.int64)
        for batch in batches:
            equal += np.bincount(_joined(batch.column(0), "<u4"), minlength=len(equal))
            codes, n = np.unique(_joined(batch.column(1), "<i8"), return_counts=True)
            yield _pairs(codes >> 32, codes & 0xFFFFFFFF, False, n)
        a = np.flatnonzero(equal)
        yield _pairs(a, same_bytes[a], True, equal[a])

    counts = aligned.select("same", "other").mapInArrow(run, "a int, b int, same boolean, n bigint")
    return write_through(counts.groupBy("a", "b", "same").agg(F.sum("n").alias("n")), "token-pairs")


def _pairs(a: np.ndarray, b: np.ndarray, same: bool, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(np.full(len(a), same)),
         pa.array(n.astype(np.int64))], ["a", "b", "same", "n"])


def score_alignment(aligned: DataFrame, pairs: DataFrame, tokenizer_file: str, piece_model: str,
                    frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How each document's links agree with those of all documents:
    ``n_links``, the sum of their pairs' counts (``count_sum``), and how many
    join a B id to an A id that it is linked to most often (``n_best``)."""
    aligner = _aligner(tokenizer_file, piece_model)
    same_bytes = np.array(aligner.same_bytes)
    # One number for each id of a vocabulary, however many documents there are.
    tops = pairs.groupBy("b").agg(F.max("n").alias("top"))
    best, equal = np.zeros(len(aligner.b_bytes), np.int64), np.zeros(len(same_bytes), np.int64)
    for ids, counts in ((best, tops), (equal, pairs.where("same").select("a", "n"))):
        rows = counts.toArrow()
        ids[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    # At most ``frequent_pairs`` pairs can have a share this large of the links.
    others = pairs.where("NOT same").select(
        (F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b")).alias("code"), "b", "n")
    share = (others.agg(F.sum("n")).first()[0] or 0) // frequent_pairs
    frequent = others.where(F.col("n") > share).select("code", "n").orderBy("code").toArrow()
    codes, numbers = (np.append(frequent.column(c).to_numpy(), end) for c, end in (("code", np.int64(-1)), ("n", np.int64(0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, sums, bests = [], [], []
            for same, other in zip(batch.column("same").to_pylist(), batch.column("other").to_pylist(), strict=True):
                ids, links = np.frombuffer(same, "<u4"), np.frombuffer(other, "<i8")
                at = np.searchsorted(codes[:-1], links)
                known = codes[at] == links
                counts, tops = numbers[at[known]], best[links[known] & 0xFFFFFFFF]
                sums.append(int(equal[ids].sum() + counts.sum()))
                bests.append(int((equal[ids] == best[same_bytes[ids]]).sum() + (counts == tops).sum()))
                rare.append(links[~known])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sums, pa.int64()), pa.array(bests, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64()))], [*kept, "count_sum", "n_best", "rare"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    scored = write_through(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, count_sum bigint, "
             "n_best bigint, rare array<bigint>"), "token-alignment-scores")
    rest = others.where(F.col("n") <= share).join(F.broadcast(tops), "b") \
        .select("code", "n", (F.col("n") == F.col("top")).alias("is_top"))
    found = scored.select("row", F.explode("rare").alias("code")).join(rest, "code").groupBy("row") \
        .agg(F.sum("n").alias("more"), F.count_if("is_top").alias("more_best"))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
