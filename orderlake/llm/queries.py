"""Queries that run the corpus operators with production settings on the tables in a corpus folder.

=================  =========================================================
``documents``      ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``benchmark``      ``item_id`` and ``text`` of test items that must not leak
=================  =========================================================

Each query returns one row per document. If an operator rewrites the text, the query returns a digest of the result.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    equal_null,
    lit,
    sha2,
    size,
    sort_array,
)

from orderlake.llm import boilerplate, mixing, quality, substrings
from orderlake.llm.decontamination import mark_contamination
from orderlake.llm.frames import stored
from orderlake.llm.katz import KatzModel
from orderlake.llm.near_duplicates import mark_near_duplicates
from orderlake.llm.scoring import score_documents
from orderlake.llm.sharding import assign_shards, rendezvous_shard
from orderlake.llm.text import byte_count, null_to_empty, word_count
from orderlake.llm.token_counts import Vocabulary, count_tokens
from orderlake.sources.archive import read
from orderlake.sources.scratch import create_scratch_folder

SHARD_WEIGHTS = (1.0,) * 16
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
BOILERPLATE_SITES = 10
BOILERPLATE_ORIGINAL_SITES = 4
TOKENIZER_FILE = "byte_bpe_50k.json"


def rendezvous_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign documents to 16 equally weighted shards by ID, and report their assignment after adding a 17th."""
    documents = read(spark, corpus, "documents").select(
        "doc_id",
        (byte_count("text") + 1).alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard("doc_id", (*SHARD_WEIGHTS, 1.0))
    return assign_shards(documents, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def near_duplicate_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster near-duplicates at 80% similarity on five-word shingles, marking each cluster's lowest ID as kept."""
    clustered = mark_near_duplicates(read(spark, corpus, "documents"))
    return clustered.select(
        "doc_id",
        "class_id",
        "class_size",
        equal_null("doc_id", "class_id").alias("kept"),
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove every 20-word sequence that occurs earlier in the corpus, and summarize each document's remaining text."""
    documents = read(spark, corpus, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_spans(
        documents, substrings.find_repeated_spans(documents, width=20)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark, and summarize the matching items."""
    marked = mark_contamination(
        read(spark, corpus, "documents"), read(spark, corpus, "benchmark"), width=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def divergence_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Evaluate document quality by length, repetition and distance from the language's reference distributions."""
    documents = read(spark, corpus, "documents")
    result = quality.evaluate_quality(
        documents, quality.build_language_references(documents)
    )
    return result.select(
        "doc_id",
        *quality.BASE_MEASURES,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance"
    )


def katz_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score all documents with a Katz trigram model, holding out one seventh of them from training."""
    documents = read(spark, corpus, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model = KatzModel.train(documents.where(~held_out), order=3)
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def cached_token_counts(
    spark: SparkSession,
    corpus: str,
    tokenizer_folder: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count BPE tokens per document, and flag documents that exceed a 1,024-token context window.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable, and ``cache`` to a new scratch folder.
    """
    vocabulary = Vocabulary.from_file(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    documents = read(spark, corpus, "documents").select(
        "doc_id", "text", byte_count("text").alias("n_bytes")
    )
    token_counts = count_tokens(
        documents, vocabulary, cache or create_scratch_folder(spark)
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > 1024).alias("over_limit")
    )


def boilerplate_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines shared by four or more sources, and summarize each document's remaining text.

    A document made up mostly of such lines is treated as a duplicate. When duplicates are counted, a line must appear
    in ten sources.
    """
    documents = read(spark, corpus, "documents").select("doc_id", "text", "source")
    lines = boilerplate.find_boilerplate_lines(
        documents, BOILERPLATE_SITES, min_original_sites=BOILERPLATE_ORIGINAL_SITES
    )
    cleaned = boilerplate.remove_lines(documents, lines)
    text = null_to_empty("text")
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        byte_count(text).alias("kept_bytes"),
        sha2(text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Plan a source mix with round-robin weights of 5, 2 and 1.

    The target size is the corpus's original word count, and each document is sampled at most three times.
    """
    doc_sizes = stored(
        read(spark, corpus, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    weighted = mixing.with_round_robin_weights(
        mixing.source_sizes(doc_sizes, col("size")), SOURCE_WEIGHT_CYCLE
    )
    plan = mixing.plan_copies(
        doc_sizes, mixing.repetition_rates(weighted, share=1.0, max_repeats=3)
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )
