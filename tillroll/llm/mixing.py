"""Mixing sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come) and normalised.  The exponent is found by
bisection, to meet a target entropy or a limit on how often a source repeats.
The weights are then realised as a schedule of blocks: every block takes from
each source its share of the block's token budget, exact to a document.

A source is read in passes, each in an order of its own: its slices are
shuffled, and the documents within each slice.  All steps are DataFrame
operations.  Only per-slice sums are ordered as a whole, so a source that
holds most of the rows is spread over as many tasks as it has slices.

A document counts its words plus an end mark, so empty and NULL texts count
one.  Rows without a source form a source of their own.  Repeated rows are
scheduled each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_through

#: Rows of a slice, on average over all sources together.
SLICE_ROWS = 5000
#: Exponents tried in one pass: the 63 that six halvings can reach.
TRIALS = 63
PASSES = 4


def token_count(text: str = "text") -> F.Column:
    """Words of the text plus one end mark."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1


def mixing_exponent(sources: DataFrame, target_entropy: float | None = None,
                    max_repetition: float | None = None) -> float:
    """The exponent for ``sources`` with their ``tokens``.

    With ``target_entropy``, a share of the largest possible entropy: the
    largest exponent whose weights reach it.  With ``max_repetition``: the
    smallest exponent that repeats no source more than so many times as often
    as the least repeated one.
    """
    if (target_entropy is None) == (max_repetition is None):
        raise ValueError("give either target_entropy or max_repetition")
    share = F.col("tokens") / F.col("total")
    shares = sources.join(sources.agg(F.sum("tokens").alias("total"))).select(share.alias("p"))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / (TRIALS + 1)
        tried = shares.select("p", F.explode(F.sequence(F.lit(1), F.lit(TRIALS))).alias("i")) \
            .withColumn("x", F.lit(low) + F.col("i") * F.lit(step)).withColumn("q", F.pow("p", "x"))
        # For weights q / sum(q), the entropy is log(sum q) - sum(q log q) / sum(q).
        summed = tried.groupBy("i").agg(
            (F.log(F.sum("q")) - F.sum(F.col("q") * F.log("q")) / F.sum("q")).alias("entropy"),
            F.log(F.count(F.lit(1))).alias("most"),
            (F.max(F.col("q") / F.col("p")) / F.min(F.col("q") / F.col("p"))).alias("repetition"))
        if target_entropy is not None:
            below = F.col("entropy") >= F.lit(target_entropy) * F.col("most")
        else:
            below = F.col("repetition") > F.lit(max_repetition)
        reached = summed.where(below).agg(F.max("i")).first()[0] or 0
        low, high = low + reached * step, low + (reached + 1) * step
    return low if target_entropy is not None else high


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repetition: float | None = None,
                budget_tokens: int | None = None, block_tokens: int = 1_000_000, doc_id: str = "doc_id",
                text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` as often as the mixture takes each row, with ``mix_pass``
    (from 0), ``mix_block`` (from 0) and ``mix_order``, the row's place in a
    shuffle of its block.  Columns of ``docs`` with these names are replaced.

    ``budget_tokens`` is the size of the whole mixture.  By default it is the
    least that takes every document at least once.
    """
    added = ("mix_pass", "mix_block", "mix_order")
    columns = [c for c in docs.columns if c not in added]
    slices = max(1, docs.count() // SLICE_ROWS)
    cut = docs.select(*columns, F.col(source).alias("_mix_source"), token_count(text).alias("_mix_tokens"),
                      F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(slices)).alias("_mix_slice"))
    sums = write_through(cut.groupBy("_mix_source", "_mix_slice").agg(F.sum("_mix_tokens").alias("tokens")), "slices")
    sources = write_through(sums.groupBy("_mix_source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(sources, target_entropy, max_repetition)
    total, largest = sources.agg(F.sum(F.pow("tokens", F.lit(exponent))),
                                 F.max(F.col("tokens") / F.pow("tokens", F.lit(exponent)))).first()
    weight = F.pow("tokens", F.lit(exponent)) / F.lit(total or 1.0)
    budget = float(budget_tokens if budget_tokens is not None else (total or 0.0) * (largest or 0.0))
    # Rounded, so that a source due exactly one pass doesn't begin a second.
    due = sources.select(F.col("_mix_source").alias("s"), F.col("tokens").alias("one_pass"), weight.alias("weight"),
                         F.round(weight * F.lit(budget)).alias("due"))
    passes = due.withColumn("mix_pass", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("due") / F.col("one_pass")) - 1, F.lit(0)).cast("int"))))
    order = Window.partitionBy("s", "mix_pass").orderBy(F.xxhash64("_mix_slice", "mix_pass", F.lit(seed)), "_mix_slice")
    starts = sums.join(passes, F.col("_mix_source").eqNullSafe(F.col("s"))).select(
        F.col("s").alias("_mix_from"), F.col("_mix_slice").alias("_mix_part"), "mix_pass",
        F.col("weight").alias("_mix_weight"), F.col("due").alias("_mix_due"),
        (F.sum("tokens").over(order) - F.col("tokens") + F.col("mix_pass") * F.col("one_pass")).alias("_mix_before")) \
        .where("_mix_before < _mix_due")
    taken = cut.join(starts, F.col("_mix_source").eqNullSafe(F.col("_mix_from"))
                     & (F.col("_mix_slice") == F.col("_mix_part")))
    inside = Window.partitionBy("_mix_source", "mix_pass", "_mix_slice") \
        .orderBy(F.xxhash64(F.col(doc_id), "mix_pass", F.lit(seed)), F.col(doc_id)) \
        .rowsBetween(Window.unboundedPreceding, 0)
    placed = taken.withColumn("_mix_at", F.col("_mix_before") + F.sum("_mix_tokens").over(inside) - F.col("_mix_tokens")) \
        .where("_mix_at < _mix_due")
    return placed.select(
        *columns, "mix_pass", F.floor(F.col("_mix_at") / (F.col("_mix_weight") * F.lit(block_tokens))).alias("mix_block"),
        F.xxhash64(F.col(doc_id), "mix_pass", F.lit(seed + 1)).alias("mix_order"))
