"""Token sequences as length-delimited binary records.

A data file is a run of records, each framed as

    length      8 bytes, little-endian
    checksum    4 bytes, masked CRC-32 of the length field
    payload     the sequence's ids, little-endian unsigned integers
    checksum    4 bytes, masked CRC-32 of the payload

Ids take two bytes when the vocabulary fits and four otherwise.  A separate
index table names each record's file, offset and length, so a trainer can
read records in any order.  The index is also what commits a data file: each
attempt of a task writes a file of its own, and only those of finished
attempts are named in the index.

Documents are in ascending id order across the files.  Repeated rows give a
record each.  A NULL text is encoded as an empty one, so its sequence holds
just the end id.  NULL ids come first.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INDEX_SCHEMA = "part int, row bigint, doc_id bigint, file string, offset bigint, n_tokens bigint, id_bytes int"
#: Texts handed to the tokenizer at a time.
ENCODE_ROWS = 256
#: Encoded pieces remembered by each Python worker.
CACHE_PIECES = 1_000_000

#: A piece of text from one space or line end to the next.  The byte-level
#: tokenizers split before white space that follows other characters.
PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Other white space next to a space or line end could belong to one token.
MIXED_SPACE = re.compile(r"[^\S \n][ \n]")


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and offset, so that checksums of data that itself
    holds checksums stay reliable."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The payload as one record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(stream, offset: int | None = None) -> bytes | None:
    """The payload of the record at ``offset`` (or next in line); None at the
    end of the file.  Raises ``ValueError`` if a checksum does not match."""
    if offset is not None:
        stream.seek(offset)
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError("damaged record payload")
    return body[:size]


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file, remembering pieces.

    Natural text repeats its words, so each piece between spaces is encoded
    once and then looked up.  A text in which a token could span two pieces
    is encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(e.ids, self.dtype).tobytes() for e in encoded)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers."""
        whole = [i for i, t in enumerate(texts) if MIXED_SPACE.search(t) or any(a in t for a in self.added)]
        out: list[bytes] = [b""] * len(texts)
        for i, ids in zip(whole, self._encode([texts[i] for i in whole]), strict=True):
            out[i] = ids
        skip = set(whole)
        pieces = {i: PIECE.findall(t) for i, t in enumerate(texts) if i not in skip}
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        new = list(set().union(*pieces.values()).difference(self.known))
        self.known.update(zip(new, self._encode(new), strict=True))
        for i, found in pieces.items():
            out[i] = b"".join(map(self.known.__getitem__, found))
        return out


@functools.cache
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the sequences to new
    files in ``folder``, in ascending document order.  Returns the index,
    which is written to ``folder``/index.

    ``folder`` is a URI that every executor reaches and pyarrow can write.
    ``tokenizer_file`` must exist on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = fs.FileSystem.from_uri(f"{folder}/data")
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.records"
        at = row = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, ENCODE_ROWS):
                    rows = batch.slice(start, ENCODE_ROWS)
                    offsets, counts = [], []
                    for ids in encoder.encode([t or "" for t in rows.column(1).to_pylist()]):
                        record = frame(ids + end)
                        out.write(record)
                        offsets.append(at)
                        counts.append(len(ids) // encoder.dtype.itemsize + 1)
                        at += len(record)
                    n = len(offsets)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n)), rows.column(0),
                        pa.array([name] * n, pa.string()), pa.array(offsets, pa.int64()), pa.array(counts, pa.int64()),
                        pa.array(np.full(n, encoder.dtype.itemsize, np.int32))],
                        ["part", "row", "doc_id", "file", "offset", "n_tokens", "id_bytes"])
                    row += n

    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back: ``doc_id``, ``start`` (ids in all records
    before it), ``n_tokens`` and ``ids`` (the payload as unsigned 32-bit
    little-endian integers).

    The files are read in parallel, each from its own start to end.
    """
    index = spark.read.parquet(f"{folder}/index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file, so this window is small however many records there are.
    before = sizes.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/data")
        name, stream, at = None, None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODE_ROWS):
                rows, starts, counts, ids = batch.slice(start, ENCODE_ROWS), [], [], []
                for r in rows.to_pylist():
                    if r["file"] != name:
                        if stream:
                            stream.close()
                        name, at = r["file"], r["before"]
                        stream = store.open_input_file(f"{root}/{name}")
                    payload = read_record(stream, r["offset"])
                    values = np.frombuffer(payload, f"<u{r['id_bytes']}").astype("<u4")
                    starts.append(at)
                    counts.append(len(values))
                    ids.append(values.tobytes())
                    at += len(values)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(rows.schema.get_field_index("doc_id")), pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
        if stream:
            stream.close()

    files = index.join(F.broadcast(before), "part").repartition("part").sortWithinPartitions("part", "row")
    return files.select("doc_id", "file", "offset", "id_bytes", "before") \
        .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
