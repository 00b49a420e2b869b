"""Distributed text scoring with a Katz model that is too large for a single machine.

Texts are hash-partitioned into blocks of a few megabytes, and model entries into shards. Each block looks up its
distinct n-grams in the shards, so a common word is requested only once per block. The lookup results contain every
model entry the block needs to evaluate the backoff recursion for its tokens.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, xxhash64

from orderlake.llm import blocks
from orderlake.llm.frames import group_count, stored, total_bytes
from orderlake.llm.gram_rows import (
    GRAM_ROWS_CONF,
    LARGE_PARTITIONS_CONF,
    pack_by_shard,
    decode_column,
    decode_lists,
    shard_ranges,
    encode_lists,
)
from orderlake.llm.katz import KatzModel, unpack_entries
from orderlake.llm.ngrams import (
    EMPTY_CONTEXT,
    Ngrams,
    apply_discounts,
    build_ngrams,
    ready_worker,
    tokenize,
)
from orderlake.llm.text import indexes, null_to_empty
from orderlake.session import tuned
from orderlake.sources.scratch import passing_work_folder

_LOOKUP_RESULT_SCHEMA = "asker long, place long, counts binary, backoffs binary"


def score_documents(
    documents: DataFrame, model: KatzModel, passes: int = 4
) -> DataFrame:
    """Compute the log10 probability of each document's text, returning one row per input row.

    A null or empty text is scored as a single end token. Duplicate rows and null IDs are scored normally, and other
    columns are ignored. Empty input produces empty output.

    Args:
        passes: Number of parts to split the documents and model into. More passes use less disk but require more reads.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``, ``perplexity`` and ``base_score``
        (a unigram baseline with add-one smoothing).
    """
    if passes < 1:
        raise ValueError("passes must be positive")
    spark = documents.sparkSession
    blocks_per_pass = group_count(
        spark, total_bytes(documents), passes * blocks.BLOCK_BYTES
    )
    # Replicate a small model's shards so that no replica handles more than one block's worth of lookups.
    replicas = math.ceil(blocks_per_pass / model.shards)
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(passes * blocks_per_pass))
    )

    with tuned(spark, GRAM_ROWS_CONF):
        text_parts = (
            texts.where(col("block") % passes == part) for part in range(passes)
        )
        parts = [
            _score_texts(text_part, model, replicas, passes) for text_part in text_parts
        ]
    scores = reduce(DataFrame.union, parts).withColumn(
        "copy", explode(indexes(col("copies").cast("int")))
    )
    return scores.drop("copies", "copy").withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _score_texts(
    texts: DataFrame, model: KatzModel, replicas: int, passes: int
) -> DataFrame:
    n_shards = model.shards
    discounts = model.discounts
    smoothed_total = model.train_tokens + model.vocabulary_size + 1

    def build_requests(block: pa.Table) -> pa.Table:
        ready_worker()
        hashes = np.sort(
            _required_hashes(
                build_ngrams(tokenize(block["text"].combine_chunks()), len(discounts))
            )
        )
        rows = pack_by_shard(hashes[blocks.run_starts(hashes)], n_shards)
        rows = rows.append_column("place", pa.array(np.arange(len(rows))))
        return rows.append_column("asker", pa.repeat(block["block"][0], len(rows)))

    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        ready_worker()
        tokens = tokenize(block["text"].combine_chunks())
        ngrams = build_ngrams(tokens, len(discounts))
        results = results.sort_by("place")
        (hashes, codes), counts = blocks.factorize_hashes(
            _required_hashes(ngrams)
        ), decode_column(results, "counts", np.int64)
        if len(hashes) != len(counts):
            raise RuntimeError("the documents changed while they were being scored")
        markers = codes[: len(ngrams)]
        indices = codes[len(ngrams) :].reshape(len(ngrams), -1)
        entries = _Entries(
            counts, decode_column(results, "backoffs", np.float64), markers
        )
        starts = np.cumsum(tokens.sizes) - tokens.sizes
        word_counts = counts[indices[0]]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "copies": block["copies"],
                "n_tokens": tokens.sizes,
                "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((word_counts + 1) / smoothed_total), starts
                ),
                "score": np.add.reduceat(
                    np.log10(entries.probabilities(indices, starts, discounts)), starts
                ),
            }
        )

    # Collapse duplicate rows into a count first so they cannot skew block sizes.
    distinct = (
        texts.repartition("block")
        .groupBy("block", "doc_id", "text")
        .agg(count("*").alias("copies"))
    )
    requests = distinct.groupBy("block").applyInArrow(
        build_requests, "shard long, grams binary, place long, asker long"
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, copies long, n_tokens long, n_known long, base_score double, score double"
    with passing_work_folder(texts.sparkSession) as folder:
        results = _run_lookups(requests, model, replicas, passes, folder)
        return stored(
            distinct.groupBy("block")
            .cogroup(results.groupBy("asker"))
            .applyInArrow(score_block, schema)
        )


def _required_hashes(ngrams: Sequence[Ngrams]) -> np.ndarray:
    """Return the hashes to look up: the initial context of each order, followed by the n-grams of each order.

    A block requests the distinct hashes in ascending order. Results use the same order, so they can omit the hashes.
    """
    return np.concatenate(
        [np.arange(len(ngrams), dtype=np.uint64), *(level.grams for level in ngrams)]
    )


def _run_lookups(
    requests: DataFrame, model: KatzModel, replicas: int, passes: int, folder: str
) -> DataFrame:
    """Write the result of each lookup request to ``folder``, shuffling only one part of the model at a time."""
    entries = model.table.drop("order").withColumn(
        "replica", explode(indexes(lit(replicas)))
    )
    parts, n_shards = [], model.shards

    def lookup(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        return _lookup_in_shard(shard_requests, shard, n_shards)

    with passing_work_folder(requests.sparkSession) as temp_dir:
        routed = stored(requests, f"{temp_dir}/rows").withColumn(
            "replica", pmod(F.hash("asker"), lit(replicas))
        )
        for part, in_range in enumerate(shard_ranges(model.shards, passes)):
            request_groups, entry_groups = (
                df.where(in_range).groupBy("shard", "replica")
                for df in (routed, entries)
            )
            results = request_groups.cogroup(entry_groups).applyInArrow(
                lookup, _LOOKUP_RESULT_SCHEMA
            )
            with tuned(requests.sparkSession, LARGE_PARTITIONS_CONF):
                parts.append(stored(results, f"{folder}/part-{part}"))
    return reduce(DataFrame.union, parts)


class _Entries(NamedTuple):
    """Model entries fetched for a block. ``markers`` holds the index of the initial context for each order."""

    counts: np.ndarray
    backoffs: np.ndarray
    markers: np.ndarray

    def probabilities(
        self,
        indices: np.ndarray,
        starts: np.ndarray,
        discounts: Sequence[Sequence[float]],
    ) -> np.ndarray:
        """Compute each token's probability at the highest given order, backing off to lower orders.

        For each order, ``indices`` holds the entry index of the n-gram ending at each token. A token's context is thus
        the previous token's lower-order n-gram, except at ``starts``, the offsets of each text's first token.
        """
        empty_idx = self.markers[EMPTY_CONTEXT]
        probs = 1.0
        totals = self.counts[empty_idx]
        weights = self.backoffs[empty_idx]
        for order, (entry_idx, discount) in enumerate(zip(indices, discounts), start=1):
            counts = self.counts[entry_idx]
            probs = np.where(
                counts > 0,
                apply_discounts(counts, discount) / np.maximum(totals, 1),
                probs * weights,
            )
            if order < len(indices):
                totals = np.roll(counts, 1)
                weights = np.roll(self.backoffs[entry_idx], 1)
                marker = self.markers[order]
                totals[starts], weights[starts] = (
                    self.counts[marker],
                    self.backoffs[marker],
                )
        return probs


def _lookup_in_shard(requests: pa.Table, shard: pa.Table, n_shards: int) -> pa.Table:
    """Look up n-grams in a model shard. Missing n-grams get a count of 0 and a backoff weight of 1."""
    ready_worker()
    grams, counts, backoffs = unpack_entries(shard)
    requested_grams, offsets = decode_lists(requests, "grams", np.uint64)
    indices = blocks.lookup_indices(requested_grams, grams, n_shards)
    rows = requests.select(["asker", "place"])
    # Append a sentinel entry for missing n-grams, which have index -1.
    for name, values in {
        "counts": np.append(counts, 0),
        "backoffs": np.append(backoffs, 1.0),
    }.items():
        rows = rows.append_column(name, encode_lists(values[indices], offsets))
    return rows
