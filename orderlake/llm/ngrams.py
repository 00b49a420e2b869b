"""Exact n-gram counts of a corpus. N-grams are keyed by a 64-bit hash, as in most large language-model stores.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Every n-gram has a *context*,
which omits its last token, and a *suffix*, which omits its first. Both are (n - 1)-grams.
Its *middle* omits both tokens, and is the context of the suffix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm import blocks
from orderlake.llm.gram_rows import pack_by_shard, decode_column, encode_lists

# The context of all unigrams. Likewise, the value n represents n start markers before a text's first token.
EMPTY_CONTEXT = 0
_END_TOKEN = 0xE0D0E0D0E0D0E0D0
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_BLOCK_BYTES = 2 << 20
# Order n shuffles only the first n of these columns. The rest are always the empty context.
_SHUFFLED_HASH_COLUMNS = ("suffixes", "contexts", "middles")
_COUNT_SCHEMA = (
    "gram long, count long, n_grams long, "
    "shard long, grams binary, counts binary, listed binary, below binary, entry_order int"
)


class Ngrams(NamedTuple):
    """Hashes of the n-grams of one order, with one n-gram ending at each token of a batch of texts."""

    grams: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


@cache
def ready_worker() -> None:
    """Initialize a Python worker, once, for many short tasks that each allocate and free large arrays."""
    blocks.freeze_worker_gc()
    blocks.warm_up_allocator()


def tokenize(texts: pa.Array) -> blocks.Hashes:
    return blocks.padded(blocks.hash_words(texts, ascii_lower=True), _END_TOKEN, 1)


def build_ngrams(tokens: blocks.Hashes, max_order: int) -> list[Ngrams]:
    """Build the n-grams of orders 1 to ``max_order``. N-grams never cross text boundaries."""
    text_starts = np.cumsum(tokens.sizes) - tokens.sizes
    ngrams = [
        Ngrams(
            tokens.values,
            np.broadcast_to(np.uint64(EMPTY_CONTEXT), tokens.values.shape),
            tokens.values,
        )
    ]
    for order in range(1, max_order):
        suffixes = ngrams[-1].grams
        contexts = np.roll(ngrams[-1].grams, 1)
        contexts[text_starts] = order
        ngrams.append(Ngrams(_combine_hashes(contexts, suffixes), contexts, suffixes))
    return ngrams


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Subtract the ``discounts`` for counts 1, 2 and so on. The last discount applies to all higher counts."""
    return counts - np.take(discounts, counts - 1, mode="clip")


@dataclass(frozen=True)
class NgramCounter:
    """Counts all n-grams of one order, and computes the probability of each one's suffix without a join.

    N-grams are bucketed by their middle, so sums within a bucket give the counts of that middle and of their suffixes.
    A common middle would skew its bucket, so its n-grams are bucketed by suffix, or by their own hash if the suffix
    is common too. Counts are pre-aggregated within each block of texts before the shuffle.

    Attributes:
        is_highest: Whether this is the model's highest order.
        min_count: N-grams with a lower count are pruned and excluded from ``listed``.
        common_count: The minimum count at which an n-gram is treated as common (a hot key).
        common: The hashes of the markers and of the common n-grams of all lower orders.
        common_counts: The count for each hash in ``common``.
        lower_discounts: The discounts of the next lower order.
    """

    order: int
    is_highest: bool
    min_count: int
    common_count: int
    common: np.ndarray
    common_counts: np.ndarray
    lower_discounts: Sequence[float]
    shards: int

    def count(
        self, texts: DataFrame, n_buckets: int, pass_id: int, n_passes: int
    ) -> DataFrame:
        """Count the n-grams of a non-null ``text`` column that fall in one of ``n_passes``, using ``n_buckets`` buckets.

        Returns:
            Rows with an ``entry_order`` hold partial aggregates of that order's entries. Each adds ``counts`` to one of
            the ``grams``, for ``listed`` retained continuations with equal counts, whose suffix probabilities sum to
            ``below``. The other rows give the number of ``n_grams`` per ``count``, and identify each common ``gram``.
        """
        hash_cols = _SHUFFLED_HASH_COLUMNS[: self.order]

        def partition_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ready_worker()
            for block in blocks.iter_text_blocks(
                batches, "text", block_bytes=_BLOCK_BYTES
            ):
                tokens = tokenize(block["text"])
                *lower_orders, (grams, contexts, suffixes) = build_ngrams(
                    tokens, self.order
                )
                middles, keys = contexts, grams
                if lower_orders:
                    middles = lower_orders[-1].contexts
                    keys = np.where(self._is_common(suffixes), grams, suffixes)
                    keys = np.where(self._is_common(middles), keys, middles)
                bucket_ids = blocks.assign_buckets(keys, n_passes * n_buckets)
                pass_indices = np.flatnonzero(bucket_ids % n_passes == pass_id)
                counts = np.bincount(blocks.representative_indices(grams[pass_indices]))
                indices = np.flatnonzero(counts > 0)
                indices = indices[
                    np.argsort(bucket_ids[pass_indices[indices]], kind="stable")
                ]
                selected = pass_indices[indices]
                hash_arrays = {
                    name: hashes[selected]
                    for name, hashes in zip(hash_cols, (suffixes, contexts, middles))
                }
                # Pack a flag into the lowest bit, next to the count, to mark n-grams that end their text.
                flagged_counts = 2 * counts[indices] + (
                    tokens.values[selected] == _END_TOKEN
                )
                rows = blocks.group_into_binary(
                    "bucket", bucket_ids[selected], **hash_arrays
                )
                yield rows.append_column(
                    "counts",
                    encode_lists(
                        flagged_counts, blocks.run_starts(bucket_ids[selected])
                    ),
                )

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            ready_worker()
            flagged_counts = decode_column(bucket, "counts", np.int64)
            empty = np.broadcast_to(np.uint64(EMPTY_CONTEXT), flagged_counts.shape)
            suffixes, contexts, middles = (
                (
                    blocks.unpack_column(bucket, name, np.uint64)
                    if name in hash_cols
                    else empty
                )
                for name in _SHUFFLED_HASH_COLUMNS
            )
            grams = _combine_hashes(contexts, suffixes)
            indices, counts = _sum_by_group(
                blocks.representative_indices(grams), flagged_counts >> 1
            )
            grams = grams[indices]
            # A non-terminal n-gram gets its count from its continuations, since every occurrence has exactly one.
            is_terminal = (flagged_counts[indices] & 1 == 1) | self.is_highest
            terminal_grams, sort_order = blocks.sort_hashes(grams[is_terminal])
            zeros = np.zeros(len(terminal_grams))
            tables = [
                self._tally(grams, counts),
                self._shares(
                    self.order,
                    terminal_grams,
                    counts[is_terminal][sort_order],
                    zeros.astype(np.int64),
                    zeros,
                ),
                self._context_shares(
                    contexts[indices],
                    counts,
                    self._below(suffixes[indices], middles[indices], counts),
                ),
            ]
            return pa.concat_tables(tables, promote_options="default")

        bucketed = texts.mapInArrow(
            partition_ngrams,
            ", ".join(
                ["bucket long", *(f"{name} binary" for name in (*hash_cols, "counts"))]
            ),
        )
        return bucketed.groupBy("bucket").applyInArrow(aggregate_bucket, _COUNT_SCHEMA)

    def _is_common(self, hashes: np.ndarray) -> np.ndarray:
        return blocks.lookup_indices(hashes, self.common) >= 0

    def _below(
        self, suffixes: np.ndarray, middles: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        def get_corpus_counts(hashes: np.ndarray) -> np.ndarray:
            group_ids = blocks.representative_indices(hashes)
            distinct_ids, sums = _sum_by_group(group_ids, counts)
            common_indices = blocks.lookup_indices(hashes[distinct_ids], self.common)
            totals = np.empty_like(counts)
            totals[distinct_ids] = np.where(
                common_indices >= 0, self.common_counts[common_indices], sums
            )
            return totals.take(group_ids)

        if self.order == 1:
            return np.zeros(len(counts))
        return apply_discounts(
            get_corpus_counts(suffixes), self.lower_discounts
        ) / get_corpus_counts(middles)

    def _tally(self, grams: np.ndarray, counts: np.ndarray) -> pa.Table:
        is_common = counts >= self.common_count
        common_grams = {
            "gram": blocks.signed(grams[is_common]),
            "count": counts[is_common],
        }
        common_grams["n_grams"] = np.ones(is_common.sum(), np.int64)
        histogram = dict(
            zip(("count", "n_grams"), np.unique(counts[~is_common], return_counts=True))
        )
        return pa.concat_tables(
            [pa.table(common_grams), pa.table(histogram)], promote_options="default"
        )

    def _context_shares(
        self, contexts: np.ndarray, counts: np.ndarray, suffix_probs: np.ndarray
    ) -> pa.Table:
        # Hash values are far apart, so this single key sorts by context and then by count.
        _, sort_order = blocks.sort_hashes(contexts + (counts.view(np.uint64) << 24))
        contexts = contexts[sort_order]
        counts = counts[sort_order]
        starts = blocks.run_starts(contexts, counts)
        is_retained = counts >= self.min_count
        addends = (
            counts,
            is_retained.astype(np.int64),
            suffix_probs[sort_order] * is_retained,
        )
        return self._shares(
            self.order - 1,
            contexts[starts],
            *(np.add.reduceat(x, starts) for x in addends),
        )

    def _shares(
        self,
        order: int,
        grams: np.ndarray,
        counts: np.ndarray,
        n_retained: np.ndarray,
        suffix_probs: np.ndarray,
    ) -> pa.Table:
        rows = pack_by_shard(
            grams, self.shards, counts=counts, listed=n_retained, below=suffix_probs
        )
        return rows.append_column(
            "entry_order", pa.array(np.full(len(rows), order, np.int32))
        )


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes. The inputs are already hashed, so a cheap mix suffices. The empty context is a no-op."""
    grams = contexts >> 32
    grams ^= contexts
    grams *= _ODD_MULTIPLIER
    grams += suffixes
    return grams


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct group ids and the sum of the counts for each."""
    sums = np.bincount(group_ids, counts)
    distinct_ids = np.flatnonzero(sums > 0)
    return distinct_ids, sums[distinct_ids].astype(np.int64)
