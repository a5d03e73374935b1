"""Repairing the structure of conversations.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn, told apart by the first letter of the role.  Each turn is
kept, given the role that fits, or deleted; turns with no text can be
inserted.  Of the cheapest edits, the first in ASCII order of their letters
is taken.

Only what a turn's edit depends on, one byte, is kept for a whole
conversation.  The cost of repairing the rest from each state is worked out
backwards and stored at checkpoints, a square root of the turns apart.  The
walk forwards, which reads the texts, works it out again block by block.

A conversation's turns are in order of turn number (NULLs first), role and a
checksum of the text.  NULL roles and texts count as empty.  Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, after the system, user and assistant turn.  From each, the letter of the next turn.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = ("u", "u", "a", "u")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The cost of ending in each state: missing turns are inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: A turn's byte holds its role letter's place in ``LETTERS`` and, times four, its fault's place in ``FAULTS``.
LETTERS = "-sua"
FAULTS = (None, "truncated", "duplicate", "blank")
LEGAL_PAIRS = ("su", "ua", "au")

#: Rows read or written at a time.
BATCH_ROWS = 1024


def _choices(code: int, ahead: tuple[int, ...], state: int) -> Iterator[tuple[int, str, int]]:
    """``(cost to the end, edit, next state)`` of every edit but inserting."""
    fault = FAULTS[code >> 2]
    late = TRUNCATED if fault == "truncated" else 0
    yield DELETE + ahead[state], "D", state
    if fault in ("duplicate", "blank"):
        return
    letter, wanted = LETTERS[code & 3], EXPECTED[state]
    if letter == wanted or letter == "s" and state == START:
        yield late + ahead[AFTER[letter]], "K", AFTER[letter]
    yield REROLE + late + ahead[AFTER[wanted]], "R", AFTER[wanted]


@functools.cache
def _costs(code: int, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """The cost from each state before a turn, given those after it."""
    costs = [min(_choices(code, ahead, state))[0] for state in range(4)]
    for _ in range(3):  # turns inserted before this one
        costs = [min(c, INSERT + costs[AFTER[EXPECTED[state]]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _before(code: int, ahead: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The least of the costs before a turn, and all of them above it.  Few
    such vectors exist, so the cached functions soon know them all."""
    costs = _costs(code, ahead)
    return min(costs), tuple(c - min(costs) for c in costs)


@functools.cache
def _edits(code: int, ahead: tuple[int, ...], state: int) -> tuple[str, int]:
    """The letters of the edits up to and including this turn's, and the next
    state: at each step the first letter that keeps the cost least."""
    letters = ""
    while True:
        costs = _costs(code, ahead)
        tight = [(edit, after) for cost, edit, after in _choices(code, ahead, state) if cost == costs[state]]
        after = AFTER[EXPECTED[state]]
        if costs[state] == INSERT + costs[after]:
            tight.append(("I", after))
        edit, state = min(tight)
        letters += edit
        if edit != "I":
            return letters, state


class EditPlan:
    """The cheapest edits of a conversation, given its turns' bytes.

    Iterating gives for each turn the letters of its edits (with turns
    inserted before it), and at last those of turns inserted at the end.
    """

    def __init__(self, codes: bytes):
        self.codes, self.size = codes, max(1, isqrt(len(codes)))
        self.cost, ahead, self.saved = 0, AT_END, []
        for at in range(len(codes) - 1, -1, -1):
            if (at + 1) % self.size == 0 or at == len(codes) - 1:
                self.saved.append(ahead)
            least, ahead = _before(codes[at], ahead)
            self.cost += least
        self.cost += ahead[START]

    def __iter__(self) -> Iterator[str]:
        state = START
        for start, ahead in zip(range(0, len(self.codes), self.size), reversed(self.saved)):
            block = self.codes[start:start + self.size]
            costs = [ahead]
            for code in reversed(block[1:]):
                costs.append(_before(code, costs[-1])[1])
            for code in block:
                letters, state = _edits(code, costs.pop(), state)
                yield letters
        yield "I" * (AT_END[state] // INSERT)


def describe_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Each turn with its ``fault`` (``blank``, ``duplicate``, ``truncated``
    or NULL, the first that applies), without its text.

    A turn is blank without any character but white space, a duplicate if the
    conversation has the same role and text before, and truncated if it
    doesn't end in a full stop, exclamation or question mark.
    """
    said = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    rows = _ordered_columns(turns, conv_id, turn, role, text).select(
        "conv_id", "turn", "role", "digest", (said == "").alias("blank"), F.substring(said, -1, 1).isin(*".!?").alias("ended"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate") \
        .when(~F.col("ended"), "truncated")
    return rows.withColumn("fault", fault).select("conv_id", "turn", "role", "digest", "fault")


def _ordered_columns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5("text")))


def _twice_in_order(turns: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """Each conversation twice in order: first its turns' numbers and bytes,
    then its turns' texts."""
    letter = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(LETTERS[1:]), F.substring("role", 1, 1)))
    fault = F.coalesce(*[F.when(F.col("fault") == f, 4 * i) for i, f in enumerate(FAULTS) if f], F.lit(0))
    codes = describe_turns(turns, *columns).withColumns({"code": (letter + fault).cast("int"),
                                                         "text": F.lit(None).cast("string")})
    texts = _ordered_columns(turns, *columns).withColumn("code", F.lit(None).cast("int"))
    # Of equal turns the first has the lowest byte, as it isn't a duplicate.
    order = ["conv_id", F.col("code").isNull(), F.col("turn").asc_nulls_first(), "role", "digest", "code"]
    return codes.drop("fault").unionByName(texts).repartition("conv_id").sortWithinPartitions(*order) \
        .select("conv_id", "turn", "code", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*batch.slice(at, BATCH_ROWS).to_pydict().values(), strict=True)


def _repaired(plan: EditPlan, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` for each letter of the plan; a deleted turn
    keeps what it said."""
    state = START
    for letters, (*_, role, text) in zip(plan, chain(rows, [("", "")]), strict=True):
        for edit in letters:
            if edit == "D":
                yield edit, role, text
                continue
            letter = role[0] if edit == "K" else EXPECTED[state]
            yield edit, role if edit == "K" else ROLES[letter], "" if edit == "I" else text
            state = AFTER[letter]


def _structure(turns: list[int], codes: bytes) -> tuple[int, ...]:
    """How many turn numbers are missing, turns have each fault, and
    neighbours are out of turn."""
    letters = "".join(LETTERS[c & 3] for c in codes)
    faults = Counter(FAULTS[c >> 2] for c in codes)
    legal = sum(a + b in LEGAL_PAIRS for a, b in zip(letters, letters[1:]))
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], len(codes) - 1 - legal


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id, structure, plan and the rows with its texts."""
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        codes, turns = bytearray(), []  # turns: first, last, distinct
        for row in rows:
            _, turn, code, *_ = row
            if code is None:
                break
            codes.append(code)
            if turn is not None and (not turns or turn != turns[1]):
                turns = [turns[0], turn, turns[2] + 1] if turns else [turn, turn, 1]
        yield conversation, _structure(turns, codes), EditPlan(bytes(codes)), chain([row], rows)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The turns of all conversations after repair: ``position`` in the
    conversation, ``edit``, ``role`` and ``text``.  The edit is ``K`` for a
    turn kept, ``R`` for one with another role and ``I`` for one inserted.
    Deleted turns are listed as they were, with ``D``."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conversation, position, *turn) for conversation, _, plan, rows in _conversations(batches)
                             for position, turn in enumerate(_repaired(plan, rows))), schema)

    return _twice_in_order(turns, (conv_id, turn, role, text)).mapInArrow(
        run, "conv_id bigint, position bigint, edit string, role string, text string")


def repair_report(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row for each conversation: the turn numbers missing (``gaps``), how
    many turns are blank, duplicate or truncated, how many neighbours are out
    of turn (``illegal``), the ``cost`` of the repair, the edits' letters
    (``audit``) and the SHA-256 of the repaired ``role:text`` lines."""
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(conversation: int | None, structure: tuple[int, ...], plan: EditPlan, rows: Iterator[tuple]) -> tuple:
        audit, digest, between = [], hashlib.sha256(), ""
        for edit, said_by, said in _repaired(plan, rows):
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{said_by}:{said}".encode())
                between = "\n"
        return conversation, *structure, plan.cost, "".join(audit), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((report(*c) for c in _conversations(batches)), schema)

    return _twice_in_order(turns, (conv_id, turn, role, text)).mapInArrow(
        run, ", ".join(f"{n} bigint" for n in numbers) + ", audit string, repaired_sha256 string")
