"""Runnable jobs ``run_<name>(spark, data_dir)`` over the text tables.

Each applies one operator of this package to a whole table, with the
parameters meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (decontamination, html_text, mixing, packing, quality, simhash, surrogates, token_alignment,
                          token_records, toxicity, vector_search)
from tillroll.session import fresh_work_dir
from tillroll.sources.tables import read_source


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_source(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    hits = decontamination.benchmark_hits(read_source(spark, data_dir, "documents"),
                                          read_source(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The byte-level vocabulary, or another file, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_records(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document as a token record and read the files back: where
    each sequence starts, its length and a checksum of its ids."""
    folder = fresh_work_dir(spark, "token-records")
    token_records.write_token_records(read_source(spark, data_dir, "documents"), folder,
                                      tokenizer_file or default_tokenizer_file())
    return token_records.read_token_records(spark, folder) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: A source's documents appear at most this many times as often as another's.
MAX_REPETITION = 2.0


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture: which documents each block holds, in order."""
    mixed = mixing.mix_sources(read_source(spark, data_dir, "documents"), max_repetition=MAX_REPETITION)
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_order")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score and verdict, from a model fitted on the
    labels that are not held out."""
    docs = read_source(spark, data_dir, "documents")
    model = toxicity.train(docs, read_source(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_source(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def run_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of one vector in a hundred among all vectors."""
    vectors = vector_search.quantised(read_source(spark, data_dir, "embeddings"))
    return vector_search.top_matches(vectors.where("id % 100 = 0"), vectors, k=10)


def run_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, and whether it is selected: more likely
    than not to reach the highest grade."""
    docs = read_source(spark, data_dir, "documents")
    graded = quality.grade_texts(docs, quality.train(docs, read_source(spark, data_dir, "labels")))
    return graded.withColumn("selected", F.col("tail_probability") >= 0.5)


def run_personal_data_surrogates(spark: SparkSession, data_dir: str, key: str = "tillroll") -> DataFrame:
    """Every document's text with personal data replaced.  The default key
    gives repeatable results; pass a secret one for text that leaves the house."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary line up in every document, and
    how typical its links are of all documents."""
    files = default_tokenizer_file(), default_tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_documents(read_source(spark, data_dir, "documents"), *files)
    return token_alignment.score_alignment(aligned, token_alignment.pair_counts(aligned, *files), *files)


#: Ends every document in packed sequences.
PACKED_END_ID = 1


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences,
    with a checksum of its ids."""
    pieces = packing.pack_documents(read_source(spark, data_dir, "documents"), default_tokenizer_file("word_bpe_49k.json"),
                                    end_id=PACKED_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
