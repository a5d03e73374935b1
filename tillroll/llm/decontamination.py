"""Benchmark passages inside documents.

A benchmark item is cut into windows of ``window`` consecutive words; an item
of fewer words is one window.  One Aho-Corasick automaton over the normalised
windows scans each text once, and its hits are mapped back to places in the
original text.

An automaton takes some forty bytes for each letter, too much for millions of
windows.  So only windows that may occur get into it: each window has a 64-bit
code computed from its words, and those whose code is found nowhere in the
documents are left out first.  Two windows with one code cost a little memory,
never a wrong hit.  If the rest is still too large, several automata are used
in turn, and what they find in a text is put together before anything is
counted.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  NULL texts have no words: such a document has no hits and such
an item no windows.  Items that repeat count once; an item without an id
still finds passages but is not named.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Collection, Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import write_through

#: Window codes looked up at once.  Every Python worker holds them, at eight bytes each.
PART_CODES = 10_000_000
#: Bytes of window text in one automaton, which takes some forty times as much memory.
PART_BYTES = 4_000_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = re.compile(WORD_PATTERN)
#: Byte by byte: word characters stay, A-Z become a-z, the rest become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                   for b in range(256))
#: Makes a window's code depend on the order of its words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

HIT_SCHEMA = ("doc_id bigint, n_words bigint, n_hit bigint, items array<string>, "
              "spans array<struct<start: bigint, end: bigint>>")


def words_of(text: str | None) -> list[bytes]:
    """The text's normalised words, UTF-8 encoded."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def window_codes(words: list[bytes], sizes: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``sizes``, the codes of all runs of so many words, in order
    of their first word."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    codes = hashes
    for size in range(1, min(len(words), max(sizes, default=0)) + 1):
        if size > 1:
            codes = codes[:-1] * FACTOR + hashes[size - 1:]
        if size in sizes:
            yield size, codes


class PassageFinder:
    """Finds windows of benchmark items in texts, given as words joined by
    spaces with the item's id."""

    def __init__(self, windows: Iterable[tuple[bytes, str | None]]):
        named: dict[bytes, set[str]] = {}
        for words, item in windows:
            named.setdefault(words, set()).update(() if item is None else (item,))
        self.windows = [(words.count(b" ") + 1, items) for words, items in named.items()]
        self.automaton = ahocorasick.Automaton()
        for i, words in enumerate(named):
            self.automaton.add_word(_letters([words]), i)
        self.automaton.make_automaton()

    def find(self, text: str | None, before: dict | None = None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, the runs of hit words as ``(first, last + 1)``
        and the ids of the items found.  Hits found ``before`` are included."""
        words = words_of(text)
        letters = _letters(words)
        hits = list(self.automaton.iter(letters)) if self.windows and words else []
        found = set(before["items"]) if before else set()
        if not hits and not before:
            return len(words), [], found
        steps = np.zeros(len(words) + 1, np.int64)  # by how much the number of hits over a word changes
        if before:
            np.add.at(steps, before["starts"], 1)
            np.add.at(steps, before["ends"], -1)
        if hits:
            places, windows = np.array(hits).T
            # A hit ends at the space after its last word; the n-th space, from 0, stands before word n.
            ends = np.searchsorted(np.flatnonzero(np.frombuffer(letters.encode("latin-1"), np.uint8) == 32), places)
            np.add.at(steps, ends, -1)
            np.add.at(steps, ends - np.array([self.windows[i][0] for i in windows.tolist()]), 1)
            found.update(*(self.windows[i][1] for i in set(windows.tolist())))
        edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False)).tolist()
        return len(words), list(zip(edges[::2], edges[1::2], strict=True)), found


def _letters(words: list[bytes]) -> str:
    """The words between single spaces, a character for each byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words as character offsets ``start`` and ``end`` (exclusive)."""
    places = [m.span() for m in WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]


def benchmark_windows(benchmark: DataFrame, window: int, item_id: str | None = "item_id",
                      text: str = "text") -> DataFrame:
    """The distinct windows: ``code``, ``size``, ``words`` and ``item``;
    without ``item_id`` the items are not named."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(value.as_py())
                for size, codes in window_codes(words, {min(window, len(words))}):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.view(np.int64)), pa.array(np.full(len(codes), size, np.int32)),
                         pa.array([b" ".join(words[i:i + size]) for i in range(len(codes))], pa.binary()),
                         pa.array([item] * len(codes), pa.string())], ["code", "size", "words", "item"])

    named = F.col(item_id) if item_id else F.lit(None)
    return benchmark.select(named.cast("string").alias("item"), F.col(text).alias("text")) \
        .mapInArrow(run, "code bigint, size int, words binary, item string").distinct()


def occurring_windows(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """The ``windows`` whose codes occur in ``docs``: all that occur, and
    hardly any other."""
    def run(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
        known, sizes = shared.value
        for batch in batches:
            seen = [np.empty(0, np.uint64)]
            for value in batch.column(0):
                for _, codes in window_codes(words_of(value.as_py()), sizes):
                    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    seen.append(codes[known[place] == codes])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(seen)).view(np.int64))], ["code"])

    codes = write_through(windows.select("code", "size").distinct(), "window-codes")
    parts = -(-codes.count() // PART_CODES)
    found = []
    for part in range(parts):
        table = codes.where(F.pmod(F.xxhash64("code"), F.lit(parts)) == part).toArrow()
        known = np.sort(table["code"].to_numpy().view(np.uint64))
        if known.size:
            shared = docs.sparkSession.sparkContext.broadcast((known, frozenset(table["size"].unique().to_pylist())))
            found.append(docs.select(text).mapInArrow(functools.partial(run, shared=shared), "code bigint"))
    if not found:
        return windows.limit(0)
    return windows.join(functools.reduce(DataFrame.unionByName, found).distinct(), "code", "left_semi")


def shared_finders(docs: DataFrame, windows: DataFrame, text: str = "text") -> list[Broadcast]:
    """Finders that have all ``windows`` in ``docs`` between them, sent to
    every executor."""
    windows = write_through(windows, "benchmark-windows")
    windows = write_through(occurring_windows(docs, windows, text), "occurring-windows")
    size = windows.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    finders = []
    for part in range(parts):
        table = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(parts)) == part).toArrow()
        finders.append(docs.sparkSession.sparkContext.broadcast(
            PassageFinder(zip(table["words"].to_pylist(), table["item"].to_pylist(), strict=True))))
    return finders


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    while name.lower() in (c.lower() for c in table.columns):
        name = f"_{name}"
    return name


BEFORE = "struct<starts: array<bigint>, ends: array<bigint>, items: array<string>>"


def with_hits_before(docs: DataFrame, finders: Sequence[Broadcast], text: str) -> DataFrame:
    """``docs`` with one more column, the last: what ``finders`` find in each
    text.  Without finders it is NULL, and no row is moved."""
    before = spare_name(docs, "before")
    if not finders:
        return docs.withColumn(before, F.lit(None).cast(BEFORE))

    def run(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                _, runs, found = shared.value.find(value.as_py())
                if runs:
                    rows.append({"key": key, "starts": [a for a, _ in runs], "ends": [b for _, b in runs],
                                 "items": sorted(found)})
            yield pa.RecordBatch.from_pylist(rows, schema=_PART_ARROW)

    # Equal texts have equal hits, so these are kept once for each text.
    key = F.md5(F.col(text))
    hits = [docs.select(key.alias("key"), F.col(text)).mapInArrow(
        functools.partial(run, shared=shared), "key string, starts array<bigint>, ends array<bigint>, items array<string>")
        for shared in finders]
    merged = write_through(functools.reduce(DataFrame.unionByName, hits).distinct(), "passage-hits").groupBy("key").agg(
        F.struct(*[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")]).alias(before))
    text_key = spare_name(docs, "text_key")
    return docs.withColumn(text_key, key).join(merged.withColumnRenamed("key", text_key), text_key, "left") \
        .select(*docs.columns, before)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row of ``docs``: its word count, the words inside benchmark
    windows, the sorted ids of the items found and the hit passages as
    character spans of the original text."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    *others, shared = shared_finders(rows, benchmark_windows(benchmark, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, before in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                body = value.as_py()
                n_words, runs, found = shared.value.find(body, before.as_py())
                rows.append({"doc_id": key, "n_words": n_words, "n_hit": hit_words(runs), "items": sorted(found),
                             "spans": character_spans(body, runs) if runs else []})
            yield pa.RecordBatch.from_pylist(rows, schema=_HIT_ARROW)

    return with_hits_before(rows, others, "text").mapInArrow(run, HIT_SCHEMA)


_PART_ARROW = pa.schema([("key", pa.string()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                         ("items", pa.list_(pa.string()))])
_HIT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def hit_words(runs: list[tuple[int, int]]) -> int:
    return sum(b - a for a, b in runs)


def is_contaminated(n_hit, n_words):
    """True where at least one word in twenty lies in a benchmark window;
    for numbers and for columns."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text") -> DataFrame:
    """``docs`` without its contaminated rows, all columns kept.  Unless the
    benchmark has several parts, rows are filtered where they are read,
    without a shuffle."""
    *others, shared = shared_finders(docs, benchmark_windows(benchmark, window, item_id=None), text)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for value, before in zip(batch.column(columns.index(text)), batch.column(len(columns)), strict=True):
                n_words, runs, _ = shared.value.find(value.as_py(), before.as_py())
                keep.append(not is_contaminated(hit_words(runs), n_words))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    return with_hits_before(docs, others, text).mapInArrow(run, docs.schema)
