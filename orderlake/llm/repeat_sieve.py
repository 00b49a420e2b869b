"""A low-cost prefilter for word windows that may occur more than once in a corpus.

Most windows are unique. The prefilter rules them out by shuffling about eight bytes per window, so only the remaining
candidates need exact matching. It produces a few false positives but no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm import blocks
from orderlake.llm.frames import group_count, stored, total_bytes

# Gives about a million 32-bit fingerprints per bucket, for a false positive rate of about 1 in 4,000.
_TEXT_BYTES_PER_BUCKET = 6 << 20
_KNOWN_REPEAT = 0


def find_candidate_repeats(texts: DataFrame, width: int) -> DataFrame:
    """Find runs of consecutive start positions whose windows may be duplicates.

    ``texts`` must have non-null ``key`` (long) and ``text`` columns. Returns one row per key that has candidates, with
    the inclusive bounds of its runs in ``firsts`` and ``lasts``. Texts with the same key share the same runs.
    """
    n_buckets = group_count(
        texts.sparkSession, total_bytes(texts), _TEXT_BYTES_PER_BUCKET
    )

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_text_blocks(batches, "text"):
            yield from _fingerprints(block, width, n_buckets)

    def filter_candidates(bucket: pa.Table) -> pa.Table:
        fingerprints = blocks.unpack_column(bucket, "fingerprints", np.int32)
        is_candidate = _mark_duplicates(fingerprints)[0] | (
            fingerprints == _KNOWN_REPEAT
        )
        keys, starts = (values[is_candidate] for values in _unpack_positions(bucket))
        return pa.table(
            blocks.group_into_binary(
                "bucket", _bucket_of_key(keys, n_buckets), keys=keys, starts=starts
            )
        )

    return stored(
        # Sort so that a retried task builds the same blocks and routes its output to the same buckets.
        texts.select("key", "text")
        .sortWithinPartitions("key", "text")
        .mapInArrow(
            emit_fingerprints,
            "bucket long, fingerprints binary, keys binary, starts binary",
        )
        .groupBy("bucket")
        .applyInArrow(filter_candidates, "bucket long, keys binary, starts binary")
        .groupBy("bucket")
        .applyInArrow(_merge_into_runs, "key long, firsts array<int>, lasts array<int>")
    )


def _fingerprints(
    block: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one bucketed fingerprint per distinct window in a block, so that common passages do not cause skew.

    Windows that repeat within the block are already known duplicates and are bucketed by their text's key instead.
    """
    windows = blocks.hash_windows(blocks.hash_words(block["text"]), width)
    keys = block["key"].to_numpy()[windows.owners()]
    starts = windows.positions().astype(np.int32)
    is_dup, is_redundant = _mark_duplicates(windows.values)

    def pack(
        mask: np.ndarray, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        return blocks.group_into_binary(
            "bucket",
            buckets,
            fingerprints=fingerprints,
            keys=keys[mask],
            starts=starts[mask],
        )

    distinct_hashes = windows.values[~is_redundant]
    yield pack(
        ~is_redundant,
        blocks.assign_buckets(distinct_hashes, n_buckets),
        distinct_hashes.astype(np.int32),
    )
    yield pack(
        is_dup,
        _bucket_of_key(keys[is_dup], n_buckets),
        np.full(is_dup.sum(), _KNOWN_REPEAT, np.int32),
    )


def _merge_into_runs(bucket: pa.Table) -> pa.Table:
    keys, starts = _unpack_positions(bucket)
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    boundaries = np.flatnonzero((keys[1:] != keys[:-1]) | (np.diff(starts) > 1))
    first_idx = np.append(0, boundaries + 1)
    last_idx = np.append(boundaries, len(keys) - 1)
    return pa.table(
        blocks.group_into_lists(
            "key", keys[first_idx], firsts=starts[first_idx], lasts=starts[last_idx]
        )
    )


def _unpack_positions(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return blocks.unpack_column(bucket, "keys", np.int64), blocks.unpack_column(
        bucket, "starts", np.int32
    )


def _bucket_of_key(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return blocks.assign_buckets(blocks.mix_hashes(keys.view(np.uint64)), n_buckets)


def _mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: every occurrence of a duplicated value, and all but one occurrence of each."""
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[1:][equals_next]] = True
    is_dup = is_redundant.copy()
    is_dup[order[:-1][equals_next]] = True
    return is_dup, is_redundant
