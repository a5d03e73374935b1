"""Near-duplicate documents by SimHash fingerprint.

Fingerprints within ``max_distance`` bits are linked, and linked documents
form a group.  Candidate pairs come from the generalised pigeonhole
principle.  The 64 bits are split into partitions, bits that vary together
in the same one, and partition ``i`` gets a threshold ``t_i``, where the
thresholds sum to ``max_distance - partitions + 1``.  Two fingerprints
within ``max_distance`` bits then lie within ``t_i`` bits of each other in
some partition.  A dynamic programme picks the thresholds with the lowest
estimated number of probes and candidates.

Rows with the same document id and text count as one document.  NULL and empty
texts have no words and get fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.decontamination import spare_name
from tillroll.operators.components import connected_components
from tillroll.session import write_through

BITS = 64
HASH_SEED = 42
#: Distinct fingerprints that the probe plan is estimated from.
PLAN_SAMPLE = 2048
#: Largest bucket compared pair by pair; a larger one is split by more bits.
BUCKET_LIMIT = 1024


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text shorter than a shingle is hashed whole.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = 3, text_hash: bool = False) -> DataFrame:
    """``(doc_id, code)`` per row, the fingerprint as a signed 64-bit integer;
    on demand with a ``text_hash`` that tells an id's texts apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "code", *hashes])

    hashes = ["text_hash"] if text_hash else []
    kept = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                       *[F.xxhash64(text).alias(h) for h in hashes])
    return kept.mapInArrow(run, ", ".join(f"{c} bigint" for c in ("doc_id", "code", *hashes)))


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions with their thresholds; -1 leaves a partition out."""

    partitions: tuple[tuple[int, ...], ...]
    thresholds: tuple[int, ...]

    def masks(self) -> list[int]:
        """Masks of which any two close enough fingerprints agree under one.

        Being within ``t`` bits inside a partition means to agree there once
        the right ``t`` bits are left out.
        """
        return [sum(1 << b for b in bits if b not in left_out)
                for bits, t in zip(self.partitions, self.thresholds, strict=True) if t >= 0
                for left_out in combinations(bits, t)]


def _grouped_bits(bits: np.ndarray, count: int) -> tuple[tuple[int, ...], ...]:
    """Split the bit positions into ``count`` even groups, each grown from
    the bits most correlated with it."""
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred ** 2).sum(0))
    related = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    free, groups = set(range(BITS)), []
    for left in range(count, 0, -1):
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        for _ in range(len(free) // left if left > 1 else len(free)):
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            free.remove(best)
            group.append(best)
        groups.append(tuple(sorted(group)))
    return tuple(groups)


def _near_share(codes: np.ndarray, bits: np.ndarray, group: tuple[int, ...], most: int) -> list[float]:
    """Estimated share of pairs within 0, 1, ..., ``most`` bits in ``group``:
    the share among the sampled pairs, or what independent bits would give if
    that is higher, since rare agreement doesn't show in a sample."""
    mask = np.uint64(sum(1 << b for b in group))
    apart = np.bitwise_count((codes[:, None] ^ codes[None, :]) & mask)[np.triu_indices(len(codes), 1)]
    seen = [float((apart <= t).mean()) if apart.size else 0.0 for t in range(most + 1)]
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for b in group:
        differ = 2 * bits[:, b].mean() * (1 - bits[:, b].mean())
        chance = chance * (1 - differ) + np.concatenate([[0.0], chance[:-1]]) * differ
    return [max(s, float(c)) for s, c in zip(seen, np.cumsum(chance), strict=True)]


def plan_probes(sample: np.ndarray, total: int, max_distance: int) -> ProbePlan:
    """The cheapest partitions and thresholds for ``total`` fingerprints,
    judged by a sample of them."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    best: tuple[float, ProbePlan] | None = None
    for count in range(1, max_distance + 3):
        groups = _grouped_bits(bits, count)
        # costs[used] is the cheapest way to spend `used` of the max_distance + 1
        # units on the groups so far; a threshold t costs t + 1 units.
        costs: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            near = _near_share(sample, bits, group, max_distance)
            grown: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, chosen) in costs.items():
                for t in range(-1, max_distance - used + 1):
                    probes = 0 if t < 0 else len(list(combinations(group, t)))
                    more = cost + total * probes + (total * total / 2 * near[t] if t >= 0 else 0.0)
                    if used + t + 1 not in grown or more < grown[used + t + 1][0]:
                        grown[used + t + 1] = (more, (*chosen, t))
            costs = grown
        cost, thresholds = costs[max_distance + 1]
        if best is None or cost < best[0]:
            best = (cost, ProbePlan(groups, thresholds))
    return best[1]


def _split_mask(mask: int, max_distance: int) -> list[int]:
    """``mask`` widened in ``max_distance + 1`` ways, each by its own share
    of the remaining bits: fingerprints that agree under ``mask`` and differ
    in ``max_distance`` bits agree under at least one."""
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in rest[i::max_distance + 1]) for i in range(max_distance + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _verify(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for bucket in batch.column(0):
                codes = np.sort(np.array(bucket.as_py(), np.int64))
                near = np.bitwise_count((codes[:, None] ^ codes[None, :]).view(np.uint64)) <= max_distance
                label, before = near.argmax(1), None
                while before is None or (label != before).any():
                    before = label
                    label = np.where(near, label[None, :], len(codes)).min(1)
                linked = label != np.arange(len(codes))
                a.append(codes[linked])
                b.append(codes[label[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])
    return run


def linked_codes(codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect just those distinct ``code`` values that
    a chain of steps of ``max_distance`` bits or fewer connects.

    A bucket of codes that agree under a mask yields the links of its
    spanning trees, not its pairs.  A bucket over ``BUCKET_LIMIT`` is split
    by further bits until its parts fit, so no code is left out.
    """
    total = codes.count()
    rows = codes.orderBy(F.xxhash64("code")).limit(PLAN_SAMPLE).toPandas()["code"]
    sample = rows.to_numpy(np.int64).view(np.uint64)
    masks = plan_probes(sample, total, max_distance).masks() if total > 1 else [0]
    keyed = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    found = []
    while True:
        keyed = keyed.withColumn("key", F.col("code").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        large = write_through(sizes.where(F.col("n") > BUCKET_LIMIT).drop("n"), "large-buckets")
        small = keyed.join(large, ["mask", "key"], "left_anti")
        buckets = small.groupBy("mask", "key").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
        found.append(buckets.select("codes").mapInArrow(_verify(max_distance), "a bigint, b bigint"))
        wide = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not wide:
            break
        parts = F.create_map(*[F.lit(x) for m in wide for x in (
            m, [_signed(p) for p in _split_mask(m % (1 << BITS), max_distance)])])
        keyed = write_through(keyed.join(large, ["mask", "key"], "left_semi").select(
            "code", F.explode(parts[F.col("mask")]).alias("mask")).distinct(), "split-buckets")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_distance: int = 2, text_hash: bool = False) -> DataFrame:
    """``(doc_id, code, component_id)`` per row of ``docs``, where
    ``component_id`` is the smallest id of the document's group; on demand
    with the ``text_hash`` of ``fingerprints``."""
    hashed = write_through(fingerprints(docs, doc_id, text, shingle_words, text_hash), "fingerprints")
    codes = write_through(hashed.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = connected_components(linked_codes(codes.select("code"), max_distance), "a", "b") \
        .withColumnsRenamed({"node": "code", "component": "root"})
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written out, so that the join below stands alone and can split hot codes.
    groups = write_through(rooted.join(firsts, "root").select("code", "component_id"), "groups")
    return hashed.join(groups, "code").select("doc_id", "code", "component_id", *hashed.columns[2:])


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id of each group; all its
    columns and rows stay.  Rows without an id are kept as they are.  If an id
    has several texts, each stays or goes with its own group."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_distance, text_hash=True)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id), "text_hash").distinct()
    text_hash = spare_name(docs, "text_hash")
    dropped = dropped.withColumnRenamed("text_hash", text_hash)
    return docs.withColumn(text_hash, F.xxhash64(text)).join(dropped, [doc_id, text_hash], "left_anti") \
        .select(docs.columns)
