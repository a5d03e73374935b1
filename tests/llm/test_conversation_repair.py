"""Conversation repair against a search through all edits.  All conversations
are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillroll.llm.conversation_repair import EditPlan, repair_report, repair_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    """The first fault of each turn, read from the definition."""
    seen, out = set(), []
    for role, text in turns:
        said = text.strip(SPACE)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else
                   "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """``(cost, letters)``: the best of all edits up to three insertions at a place."""
    names, best = {"u": "user", "a": "assistant"}, (10**9, "")
    found = faults(turns)

    def go(at, inserted, cost, letters, roles):
        nonlocal best
        if (cost, letters) > best or len(roles) > len(turns) + 3:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if inserted < 3:
            for r in names:
                go(at, inserted + 1, cost + 3, letters + "I", roles + r)
        if at == len(turns):
            return
        go(at + 1, 0, cost + 4, letters + "D", roles)
        if found[at] in ("blank", "duplicate"):
            return
        late = 3 if found[at] == "truncated" else 0
        go(at + 1, 0, cost + late, letters + "K", roles + (turns[at][0] or "-")[0])
        for r in names:
            go(at + 1, 0, cost + late + 3, letters + "R", roles + r)

    go(0, 0, 0, "", "")
    return best


def test_equals_a_search_through_all_edits(spark):
    random.seed(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "and then", " \t", "Why? \n", "x"]
    chats = {c: [(random.choice(roles), random.choice(texts)) for _ in range(random.randint(1, 5))] for c in range(80)}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == chats.keys()
    for c, turns in chats.items():
        found, letters = faults(turns), "".join((r + "-")[0] for r, _ in turns)
        expected = *cheapest(turns), *(found.count(f) for f in ("blank", "duplicate", "truncated")), 0, \
            sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        r = got[c]
        assert (r["cost"], r["audit"], r["blank"], r["duplicate"], r["truncated"], r["gaps"], r["illegal"]) == expected


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Hello!"), (1, 5, "user", "Bye.")]
    df = spark.createDataFrame(rows, SCHEMA)
    turns = [tuple(r) for r in repair_turns(df).orderBy("position").select("edit", "role", "text").collect()]
    assert turns == [("K", "user", "Hi."), ("D", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Hello!"),
                     ("R", "assistant", "Bye.")]
    kept = "\n".join(f"{role}:{text}" for edit, role, text in turns if edit != "D")
    report = repair_report(df).first()
    assert report["repaired_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert report["gaps"] == 2


def test_odd_rows(spark):
    """NULLs in every column, repeated turns, a very long text, extra columns and an empty table."""
    long = "word " * 200_000 + "end."
    rows = [(None, None, None, None), (None, None, "user", "A."), (2, None, "user", long), (2, None, "assistant", long),
            (3, 1, "user", "Same."), (3, 1, "user", "Same.")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS code", "2 AS digest", "3 AS fault")
    got = {r["conv_id"]: r for r in repair_report(df).collect()}
    assert {c: (r["audit"], r["gaps"]) for c, r in got.items()} == {None: ("DKI", 0), 2: ("IKKI", 0), 3: ("KDI", 0)}
    assert got[3]["duplicate"] == 1 and got[None]["blank"] == 1
    assert repair_report(df.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 1000])
def test_checkpoints_give_the_same_edits_as_one_pass(n):
    random.seed(n)
    codes = bytes(random.randrange(16) for _ in range(n))
    plan = EditPlan(codes)
    whole = EditPlan(codes[:0])
    whole.codes, whole.size = codes, n
    whole.saved = [(0, 6, 3, 0)]
    assert list(plan) == list(whole) and len(plan.saved) <= 2 + n // plan.size
