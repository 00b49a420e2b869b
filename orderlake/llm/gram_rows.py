"""Compact, lossless encoding for rows of n-gram hashes and their counts or weights.

A corpus has about as many distinct n-grams as words, so their encoded size determines a language model's disk usage.
Hashes are sorted and delta-encoded. Most counts and weights are small integers, which take one byte each.
Bytes of similar significance are stored together, producing runs that Spark compresses well.

An encoded list consists of a length prefix, one or more byte *planes* with a fixed-width entry per value, and finally
the full-width overflow values that do not fit their entry.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col

from orderlake.llm.blocks import assign_buckets, run_starts

GRAM_ROWS_CONF = {
    # A row holds thousands of n-grams, so a few rows fill a batch.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    # The bits left after delta encoding are random, so higher compression levels gain nothing.
    "parquet.compression.codec.zstd.level": "1",
    # Encoded lists are unique, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}
# For stages with so little work per byte that smaller tasks would take as long to launch as to run.
LARGE_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m"
}
PACKING_VERSION = 2

_GRAMS_PER_ROW = 16_384
_LENGTH_BYTES = 4
# Sentinel for a value stored at full width in the overflow section.
_OVERFLOW_MARKER = 255


def pack_by_shard(grams: np.ndarray, n_shards: int, **columns: np.ndarray) -> pa.Table:
    """Encode rows of ``shard``, ``grams`` and extra 64-bit columns in input order. Expects ascending hashes."""
    shard_ids = assign_buckets(grams, n_shards)
    starts = np.union1d(run_starts(shard_ids), np.arange(0, len(grams), _GRAMS_PER_ROW))
    encoded_cols = {
        name: encode_lists(values, starts)
        for name, values in {"grams": grams, **columns}.items()
    }
    return pa.table({"shard": shard_ids[starts].astype(np.int64), **encoded_cols})


def shard_ranges(n_shards: int, n_ranges: int) -> list[Column]:
    """Return predicates that split the shards into contiguous ranges, so a scan can skip files outside its range."""
    return [
        col("shard").between(
            n_shards * i // n_ranges, n_shards * (i + 1) // n_ranges - 1
        )
        for i in range(n_ranges)
    ]


def encode_lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode hashes (``uint64``), counts (``int64``) or weights (``float64``) as lists split at ``starts``.

    Every list must be non-empty.
    """
    planes = []
    if values.dtype == np.uint64:
        deltas = np.empty_like(values)
        np.subtract(values[1:], values[:-1], out=deltas[1:])
        deltas[starts] = values[starts]
        planes, values = [
            deltas.astype(np.uint32),
            (deltas >> 32).astype(np.uint8),
        ], deltas >> 40
    with np.errstate(invalid="ignore"):
        byte_values = values.astype(np.uint8)
    overflow_indices = np.flatnonzero(
        (byte_values != values) | (byte_values == _OVERFLOW_MARKER)
    )
    byte_values[overflow_indices] = _OVERFLOW_MARKER
    planes, overflow_values, bounds = (
        [*planes, byte_values],
        values.take(overflow_indices),
        np.append(starts, len(values)),
    )

    def encode_list(value_slice: slice, overflow_slice: slice) -> bytes:
        length_prefix = (value_slice.stop - value_slice.start).to_bytes(
            _LENGTH_BYTES, "little"
        )
        return b"".join(
            [
                length_prefix,
                *(plane[value_slice] for plane in planes),
                overflow_values[overflow_slice],
            ]
        )

    return pa.array(
        list(
            map(
                encode_list,
                _slices_from_bounds(bounds),
                _slices_from_bounds(overflow_indices.searchsorted(bounds)),
            )
        ),
        pa.binary(),
    )


def decode_lists(
    table: pa.Table, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by :func:`encode_lists` into a flat array and the start offset of each list."""
    plane_dtypes = [np.uint32, np.uint8, np.uint8] if dtype is np.uint64 else [np.uint8]
    blobs = [memoryview(blob.as_buffer()) for blob in table[column]]
    sizes = np.array(
        [int.from_bytes(blob[:_LENGTH_BYTES], "little") for blob in blobs], np.int64
    )
    planes, ends = [], np.full(len(blobs), _LENGTH_BYTES)
    for plane_dtype in plane_dtypes:
        begins, ends = ends, ends + sizes * np.dtype(plane_dtype).itemsize
        planes.append(
            np.frombuffer(
                b"".join(blob[a:b] for blob, a, b in zip(blobs, begins, ends)),
                plane_dtype,
            )
        )

    byte_values = planes.pop()
    starts = np.cumsum(sizes) - sizes
    values = byte_values.astype(dtype)
    values[np.flatnonzero(byte_values == _OVERFLOW_MARKER)] = np.frombuffer(
        b"".join(blob[b:] for blob, b in zip(blobs, ends)), dtype
    )
    for plane in reversed(planes):
        values <<= 8 * plane.itemsize
        values |= plane
    if dtype is np.uint64:
        # A list's deltas sum to its last hash. Subtract that to reset the cumulative sum for the next list.
        values[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
        np.cumsum(values, out=values)
    return values, starts


def decode_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Decode all lists in a column into one flat array."""
    return decode_lists(table, column, dtype)[0]


def _slices_from_bounds(bounds: Sequence[int]) -> list[slice]:
    return [slice(start, end) for start, end in pairwise(map(int, bounds))]
