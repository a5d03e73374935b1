"""SimHash groups against brute force over all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tillroll.llm import simhash

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "ta", "ve") for b in ("n", "r", "s", "st", "x")]


def _slow_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, codes, distance):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in zip(ids, codes):
        for j, b in zip(ids, codes):
            if i < j and bin(a ^ b).count("1") <= distance:
                ri, rj = find(i), find(j)
                parent[max(ri, rj)] = min(ri, rj)
    return {i: find(i) for i in ids}


def _texts():
    rng = random.Random(5)
    texts = {}
    for i in range(120):
        texts[i] = " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 300)))
    for i in range(120, 220):
        words = texts[rng.randrange(60)].split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = "  ".join(words)
    texts |= {300: None, 301: "", 302: " \n\t", 303: "Äpfel ÄPFEL", 304: texts[0].upper(), 305: "one two three"}
    return texts


def test_groups_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, code string")
    rows = simhash.near_duplicate_groups(docs).collect()
    expected = {i: _slow_fingerprint(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["code"] % (1 << 64) for r in rows} == expected
    groups = _groups(list(expected), list(expected.values()), 2)
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("limit", [1024, 4])
def test_large_buckets_lose_no_link(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    rng = random.Random(7)
    codes = {0, (1 << 64) - 1}
    for centre in [rng.getrandbits(64) for _ in range(6)]:
        codes |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for _ in range(60)}
    codes = sorted(c - (1 << 64) if c >> 63 else c for c in codes)
    links = simhash.linked_codes(spark.createDataFrame([(c,) for c in codes], "code bigint"), 2).collect()
    parent = {c: c for c in codes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        a, b = find(r["a"]), find(r["b"])
        parent[max(a, b)] = min(a, b)
    assert {c: find(c) for c in codes} == _groups(codes, [c % (1 << 64) for c in codes], 2)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_codes_agree_under_a_mask(distance):
    rng = np.random.default_rng(3)
    sample = rng.integers(-(1 << 63), (1 << 63) - 1, 500).view(np.uint64)
    masks = simhash.plan_probes(sample, 10 ** 9, distance).masks()
    for _ in range(500):
        flips = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(empty).count() == 0
    twice = spark.createDataFrame([(4, "a b c d")] * 2 + [(9, "a b c d"), (None, "a b c d")], "doc_id bigint, text string")
    assert sorted(map(str, (r["doc_id"] for r in simhash.drop_near_duplicates(twice).collect()))) == ["4", "4", "None"]


def test_each_group_keeps_a_document_if_an_id_has_several_texts(spark):
    a, b = "one two three four five", "red green blue black white"
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b)], "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(3, a), (5, b)]


def test_a_column_named_like_the_hash_keeps_its_values(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (2, "a b c d", "y"), (3, "some other words here", "z")],
                                 "doc_id bigint, text string, text_hash string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text_hash"] for r in kept.collect()) == ["x", "z"]
