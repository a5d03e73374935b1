"""Packing token sequences into training windows of one length.

Whole documents go together where their lengths add up.  All combinations of
up to three lengths that fill a window exactly are enumerated, and
non-negative least squares over the histogram of lengths says how often to
repeat each.  What the rounded counts leave over is laid end to end and cut
where a window is full.  A document longer than a window first gives windows
of its own; its rest is packed like any other document.

Only the last few windows aren't full.  They take powers of two as their
lengths, which need no padding either.

The plan depends on the histogram alone, so it is small however many
documents there are.  A document finds its place from its length and its rank
among documents of that length.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.pieces import PieceMemory
from tillroll.session import write_through

WINDOW = 2048
#: Documents encoded or cut into pieces at a time.  Spark hands over far more
#: in one batch, and their ids would fill a worker's memory several times over.
ROWS_AT_A_TIME = 256
#: Characters that Python splits words at and the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")

ENCODED_SCHEMA = "doc_id bigint, part int, rest int, place bigint, windows bigint, n_tokens bigint, ids binary"
PIECES_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
                 "ids binary")


class WordEncoder:
    """Encodes texts with a tokenizer file that drops white space."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = PieceMemory(self._encode)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(e.ids, "<u4").tobytes() for e in encoded)

    def _words(self, text: str) -> list[str]:
        if SEPARATORS.search(text) or any(a in text for a in self.added):
            return [text]
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        words = [self._words(t) for t in texts]
        known = self.memory.recall(words)
        return [b"".join(map(known.__getitem__, w)) for w in words]


@functools.cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def combinations(window: int) -> np.ndarray:
    """All ascending triples of lengths that add up to ``window``, as rows
    sorted by the longest; a leading zero makes a pair."""
    first = np.arange(window // 3 + 1)
    counts = (window - first) // 2 - np.maximum(first, 1) + 1
    a = np.repeat(first, counts)
    b = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts) + np.maximum(a, 1)
    c = window - a - b
    return np.stack([a, b, c], axis=1)[np.argsort(c, kind="stable")]


def repeat_counts(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each combination, so that the lengths used come
    closest to ``histogram`` in the least-squares sense, without negative
    counts.

    Coordinate descent: among the combinations with the same longest part,
    the one that gains most is set to its best count, then the next.  Sweeps
    over all longest parts first make large changes only, then ever smaller
    ones down to half a repeat (or a millionth of the documents), so most
    counts stay zero.  ``combos`` are
    sorted by their last column.
    """
    counts, left = np.zeros(len(combos)), histogram.astype(float)
    left[0] = 0.0
    a, b, c = combos.T
    norms = np.where(a == c, 9.0, np.where((a == b) | (b == c), 5.0, 3.0))
    norms[a == 0] = np.where(b == c, 4.0, 2.0)[a == 0]
    bounds = np.flatnonzero(np.diff(c, prepend=-1, append=-1))
    smallest = left.max()
    while smallest >= max(0.5, histogram.sum() / 1e6):
        before = counts.copy()
        for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
            first, second, size = a[low:high], b[low:high], norms[low:high]
            for _ in range(len(size)):
                step = np.maximum((left[first] + left[second] + left[c[low]]) / size, -counts[low:high])
                best = int(np.argmax(step * step * size))
                by = step[best]
                if abs(by) < smallest:
                    break
                counts[low + best] += by
                np.subtract.at(left, combos[low + best], by)
                left[0] = 0.0
        if np.abs(counts - before).sum() <= 0.01 * counts.sum():
            smallest /= 2
    return counts


@dataclass(frozen=True)
class PackingPlan:
    """Where documents of each length go.

    ``used[n]`` documents of length n stand in planned combinations: slot i
    takes those from rank ``ranks[i]`` on, one for each sequence from
    ``sequences[i]`` on, at ``offsets[i]``.  The slots of length n are
    ``first_slot[n]`` to ``first_slot[n + 1]``.  The others lie end to end
    from token ``positions[n]`` on, and ``tail`` are the lengths of the last,
    shorter sequences.
    """

    window: int
    used: np.ndarray
    first_slot: np.ndarray
    ranks: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    positions: np.ndarray
    planned: int
    full: int
    tail: tuple[int, ...]

    @property
    def size(self) -> int:
        """The number of sequences."""
        return self.planned + self.full + len(self.tail)

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """``(sequence, offset, length)`` of each piece of a document."""
        if rank < self.used[length]:
            low, high = self.first_slot[length], self.first_slot[length + 1]
            slot = low + int(np.searchsorted(self.ranks[low:high], rank, side="right")) - 1
            yield int(self.sequences[slot] + rank - self.ranks[slot]), int(self.offsets[slot]), length
            return
        at = int(self.positions[length]) + (rank - int(self.used[length])) * length
        while length:
            sequence, offset = divmod(at, self.window)
            size = self.window
            if sequence >= self.full:
                sequence = self.full
                for size in self.tail:
                    if offset < size:
                        break
                    offset, sequence = offset - size, sequence + 1
            piece = min(length, size - offset)
            yield self.planned + sequence, offset, piece
            at, length = at + piece, length - piece


def plan_packing(histogram: np.ndarray, window: int = WINDOW) -> PackingPlan:
    """The plan for ``histogram[n]`` documents of each length n < ``window``."""
    combos = combinations(window)
    combos = combos[((histogram[combos] > 0) | (combos == 0)).all(axis=1)]
    left, slots, planned = histogram.astype(np.int64), [], 0
    left[0] = 0
    if len(combos):
        counts = np.floor(repeat_counts(combos, histogram) + 1e-9).astype(np.int64)
        for i in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
            lengths = [int(v) for v in combos[i] if v]
            repeats = min(int(counts[i]), *(int(left[v]) // lengths.count(v) for v in lengths))
            offset = 0
            for v in lengths if repeats else ():
                slots.append((v, int(histogram[v] - left[v]), planned, offset))
                left[v] -= repeats
                offset += v
            planned += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    tokens = left * np.arange(window)
    full, rest = divmod(int(tokens.sum()), window)
    return PackingPlan(
        window=window, used=histogram - left, first_slot=np.searchsorted(slots[:, 0], np.arange(window + 1)),
        ranks=slots[:, 1], sequences=slots[:, 2], offsets=slots[:, 3], positions=np.cumsum(tokens) - tokens,
        planned=planned, full=full, tail=tuple(1 << b for b in range(window.bit_length(), -1, -1) if rest >> b & 1))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS_AT_A_TIME) for at in range(0, batch.num_rows, ROWS_AT_A_TIME))


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Every document's ids with ``end_id`` at the end, as a written table.

    ``rest`` is its length beyond whole windows, ``place`` its rank among the
    documents of its ``part`` with that rest, and ``windows`` the number of
    whole windows in the part before it.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        seen, windows = [0] * window, 0
        for batch in batches:
            for rows in _slices(batch):
                ids = [i + end for i in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
                places, before = [], []
                for n in (len(i) // 4 for i in ids):
                    places.append(seen[n % window])
                    before.append(windows)
                    seen[n % window] += 1
                    windows += n // window
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array((sizes % window).astype(np.int32)), pa.array(places, pa.int64()),
                     pa.array(before, pa.int64()), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "rest", "place", "windows", "n_tokens", "ids"])

    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return write_through(texts.mapInArrow(run, ENCODED_SCHEMA), "packing-ids")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The pieces of all documents, each with its ids (little-endian 32-bit
    integers), its ``start`` in the document and its place in a sequence.

    ``window`` must be a power of two.  A NULL text counts as empty and gives
    just the end id.  Repeated rows are packed like any others; an empty
    table gives no pieces.
    """
    encoded = encode_documents(docs, tokenizer_file, end_id, window, doc_id, text)
    counts = encoded.groupBy("part", "rest").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(window, np.int64)
    for rest, n in counts.groupBy("rest").agg(F.sum("n")).collect():  # at most one row for each length
        histogram[rest] = n
    plan = plan_packing(histogram, window)
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "rest", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in _slices(batch)):
            columns = rows.to_pydict()
            out: list[list] = [[] for _ in range(7)]
            for doc, part, rest, rank, windows, n, ids in zip(*columns.values(), strict=True):
                whole = n // window
                # Whole windows are numbered within their part, beyond the plan's own sequences.
                pieces = [(plan.size + (part << 32) + windows + k, 0, window) for k in range(whole)]
                if rest:
                    pieces.extend(plan.place(rest, rank))
                start = 0
                for sequence, offset, length in pieces:
                    piece = (doc, start, length, n, sequence, offset, ids[4 * start:4 * (start + length)])
                    for values, value in zip(out, piece, strict=True):
                        values.append(value)
                    start += length
            yield pa.RecordBatch.from_arrays([*(pa.array(v, pa.int64()) for v in out[:6]), pa.array(out[6], pa.binary())],
                                             ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    # Hashing the few counts saves sorting all ids.
    ranked = encoded.join(before.hint("shuffle_hash"), ["part", "rest"])
    return ranked.select("doc_id", "part", "rest", (F.col("before") + F.col("place")).alias("rank"), "windows", "n_tokens",
                         "ids").mapInArrow(run, PIECES_SCHEMA)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row for each sequence: its ``ids`` and, for attention masks, the
    ``lengths`` of the pieces it consists of."""
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return parts.select("sequence_id", joined.alias("ids"), F.col("p.length").alias("lengths"))
