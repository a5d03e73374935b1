"""Conversations as one training text each, with a loss mask.

A turn is written as ``<|im_start|>role``, a line end, its text,
``<|im_end|>`` and a line end.  Where a text itself holds ``<|``, a backslash
goes between the two characters (one more, if there are some already), so no
text can pose as a mark and reading restores it exactly.

The texts of a batch are assembled by column: segment lengths give offsets,
offsets give the place of every byte, and all bytes are copied into one
preallocated buffer.  The loss mask lists the assistant's texts as byte
ranges of the UTF-8 text.

Turns are ordered by number, then role, then text.  NULL texts and roles
count as empty, and rows without a conversation id form one conversation.
Repeated rows are turns of their own.  A conversation of over ``PART_TURNS``
turns is split into parts, so that memory stays bounded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Most turns assembled as one text.
PART_TURNS = 10_000

FORMATTED_SCHEMA = "conv_id bigint, part int, text string, loss array<struct<start: bigint, end: bigint>>"
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape_text(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    for raw, safe in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        roles = pc.replace_substring(roles, raw, safe)
    return roles


def _unescape_role(role: str) -> str:
    return role.replace("%3C", "<").replace("%0A", "\n").replace("%25", "%")


def _string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, and the length of each value."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, np.diff(ends)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one byte buffer, with the offset where each turn begins
    (and the last ends), and where its text begins and ends."""
    n = len(texts)
    columns = [np.frombuffer(START.encode(), np.uint8), _string_bytes(_escape_roles(roles).cast(pa.large_string())),
               np.frombuffer(b"\n", np.uint8), _string_bytes(escape_texts(texts).cast(pa.large_string())),
               np.frombuffer(END.encode() + b"\n", np.uint8)]
    lengths = np.stack([c[1] if isinstance(c, tuple) else np.full(n, len(c), np.int64) for c in columns], axis=1)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    starts = offsets[:-1].reshape(n, len(columns))
    out = np.empty(offsets[-1], np.uint8)
    for k, column in enumerate(columns):
        if isinstance(column, tuple):
            data, size = column
            shift = starts[:, k] - (np.cumsum(size) - size)
            out[np.arange(len(data)) + np.repeat(shift, size)] = data
        else:
            out[starts[:, k, None] + np.arange(len(column))] = column
    return out, offsets[::len(columns)], starts[:, 3], starts[:, 4]


def _format(rows: pa.Table, first_part: int) -> pa.RecordBatch:
    """One output row for each conversation in ``rows``."""
    rows = rows.combine_chunks()
    ids, roles, texts = (rows.column(c).combine_chunks() if rows.num_rows else pa.array([], rows.schema.field(c).type)
                         for c in ("conv_id", "role", "text"))
    out, turns, begin, end = assemble(roles, texts)
    firsts = np.flatnonzero(_changes(ids))
    bounds = np.append(firsts, len(ids))
    learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    base = turns[firsts][np.searchsorted(firsts, learned, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(begin[learned] - base), pa.array(end[learned] - base)], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, bounds).astype(np.int32)), spans)
    text = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(turns[bounds].astype(np.int32)), pa.py_buffer(out))
    parts = np.zeros(len(firsts), np.int32)
    parts[0] = first_part
    return pa.RecordBatch.from_arrays([ids.take(pa.array(firsts)), pa.array(parts), text, loss.cast(_LOSS)],
                                      ["conv_id", "part", "text", "loss"])


def _changes(ids: pa.Array) -> np.ndarray:
    """True where a row's conversation differs from the row before."""
    valid, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    return np.concatenate([[True], (valid[1:] != valid[:-1]) | (values[1:] != values[:-1])])


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``(conv_id, part, text, loss)``: the formatted conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last conversation waits for the next batch, which may go on with it.
        held, last, part = None, None, 0
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held else new
            if not held.num_rows:
                continue
            open_from = int(np.flatnonzero(_changes(held.column("conv_id").combine_chunks()))[-1])
            if not open_from and held.num_rows >= PART_TURNS:
                open_from = held.num_rows
            if open_from:
                first = held.column("conv_id")[0].as_py()
                part = part + 1 if last == (first,) else 0
                yield _format(held.slice(0, open_from), part)
                end = held.column("conv_id")[open_from - 1].as_py()
                part, last = part if end == first else 0, (end,)
                held = held.slice(open_from)
        if held and held.num_rows:
            yield _format(held, part + 1 if last == (held.column("conv_id")[0].as_py(),) else 0)

    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED_SCHEMA)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted text."""
    at = 0
    while at < len(text):
        line = text.index("\n", at)
        end = text.index(END, line)
        yield _unescape_role(text[at + len(START):line]), unescape_text(text[line + 1:end])
        at = end + len(END) + 1


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when read back: turns
    and their checksum, the characters and checksum under the loss mask, and
    the length of the formatted text.  Parts are read one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if state:
                        done.append(_digest_row(current[0], state))
                    current, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(row["text"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                data = row["text"].encode()
                for span in row["loss"]:
                    said = unescape_text(data[span["start"]:span["end"]].decode())
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(row["text"])
            yield pa.RecordBatch.from_pylist(done, schema=_DIGEST)
        if state:
            yield pa.RecordBatch.from_pylist([_digest_row(current[0], state)], schema=_DIGEST)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest_row(conv_id: int | None, state: list) -> dict:
    n_turns, turns, loss_chars, loss, length = state
    return {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(), "formatted_chars": length}
