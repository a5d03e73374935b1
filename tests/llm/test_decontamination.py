"""Benchmark hits against a word-by-word comparison on small made-up texts."""

from __future__ import annotations

import random
import re

from tillroll.llm import decontamination
from tillroll.llm.decontamination import benchmark_hits, drop_contaminated

VOCABULARY = ["der", "Fluß", "runs", "2", "deep", "è", "stone", "under"]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, size):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        parts = _words(item)
        for i in range(max(1, len(parts) - size + 1) if parts else 0):
            window = parts[i:i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(found)


def _random_text(rng, n):
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", ", ", "\n", "-", "  "]) for _ in range(n))


def test_hits_match_comparison_of_all_windows(spark):
    rng = random.Random(11)
    items = [(i, _random_text(rng, rng.randrange(1, 9))) for i in range(12)]
    items += [(12, None), (13, ""), (None, "stone stone stone stone"), (3, items[3][1]), (14, "deep.")]
    docs = [(i, _random_text(rng, rng.randrange(0, 80))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "!?"), (103, "stone STONE stone\tstone"), (103, "runs")]
    got = benchmark_hits(spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("items", docs_marker()),
                         spark.createDataFrame(items, "item_id bigint, text string"), 4).collect()
    assert len(got) == len(docs)
    texts = {}
    for doc_id, text in docs:
        texts.setdefault(doc_id, []).append(text)
    expected = sorted((i, *_expected(t, items, 4)) for i, t in docs)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == expected
    for r in got:
        if len(texts[r["doc_id"]]) == 1 and r["spans"]:
            covered = sum(len(_words(texts[r["doc_id"]][0][s["start"]:s["end"]])) for s in r["spans"])
            assert covered == r["n_hit"]


def docs_marker():
    from pyspark.sql import functions as F
    return F.lit("an extra column")


def test_contaminated_documents_go_and_clean_ones_stay(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([
        (1, passage, "a"), (2, passage + " x" * 285, "b"), (3, passage + " x" * 286, "c"),
        (4, " ".join(passage.split()[:12]), "d"), (None, passage, "e"), (5, None, "f")],
        "doc_id bigint, text string, source string")
    kept = drop_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["source"] for r in kept.collect()) == ["c", "d", "f"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_hits(docs, none).first()["n_hit"] == 0
    assert benchmark_hits(docs.limit(0), none).count() == 0
    assert drop_contaminated(docs, none).count() == 1


def test_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    rng = random.Random(12)
    items = [(i, _random_text(rng, rng.randrange(1, 12))) for i in range(9)]
    items += [(None, "stone stone stone stone"), (20, items[3][1])]
    texts = [_random_text(rng, rng.randrange(0, 60)) for _ in range(40)] + [None, "", "stone " * 5]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *texts[:5]])], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr(decontamination, "PART_CODES", 12)
    monkeypatch.setattr(decontamination, "PART_BYTES", 60)
    assert len(decontamination.shared_finders(docs, decontamination.benchmark_windows(benchmark, 4))) > 2
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in benchmark_hits(docs, benchmark, 4).collect())
    assert got == [(i, *_expected(t, items, 4)) for i, t in enumerate([*texts, *texts[:5]])]
    docs = docs.withColumn("before", docs_marker()).withColumn("text_key", docs_marker())
    kept = drop_contaminated(docs, benchmark, 4)
    assert kept.columns == docs.columns
    assert {r["before"] for r in kept.collect()} == {"an extra column"}
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, n, hit, _ in got if not hit or hit * 20 < n]


def test_equal_codes_of_different_windows_give_no_hits(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([("one two three four",)], "text string")
    windows = decontamination.benchmark_windows(
        spark.createDataFrame([(1, "two three"), (2, "five six"), (3, "seven eight")], "item_id bigint, text string"), 4)
    code = windows.where("item = '1'").first()["code"]
    forced = windows.withColumn("code", F.when(F.col("item") == "3", F.col("code")).otherwise(code))
    assert {r["item"] for r in decontamination.occurring_windows(docs, forced).collect()} == {"1", "2"}
    (finder,) = decontamination.shared_finders(docs, forced)
    assert finder.value.find("one two three four") == (4, [(1, 3)], {"1"})
    assert finder.value.find("five sixty six") == (3, [], set())
