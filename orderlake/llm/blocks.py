"""Vectorised NumPy and Arrow helpers for tasks that hash words.

Shuffling one row per word has too much per-row overhead. These tasks instead process a few megabytes of text at
a time and emit one row of list columns per shuffle key.
"""

import gc
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
# Below the object count of the loaded libraries, but well above the freeze count of a fresh interpreter.
_GC_FREEZE_THRESHOLD = 10_000
# Just under the upper limit of glibc's dynamic mmap threshold.
_MALLOC_WARMUP_BYTES = 31 << 20
# Keeps small hash tables sparse, so nearly every lookup miss lands on an empty slot.
_MIN_SLOT_BITS = 16


class Hashes(NamedTuple):
    """Flattened 64-bit item hashes for a batch of texts, with the item count of each text."""

    values: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text each item belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return each item's position within its text."""
        return _concat_ranges(self.sizes)


def freeze_worker_gc() -> None:
    """Freeze loaded library objects once, so the full garbage collection a worker runs after each task skips them."""
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def warm_up_allocator() -> None:
    """Allocate and free a large array, so glibc reuses pages for smaller arrays instead of remapping them."""
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], *columns: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of at most ``block_bytes`` of text, not counting the last row."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            for column in columns
        )
        starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(texts: pa.Array, *, ascii_lower: bool = False) -> Hashes:
    """Split texts on ASCII whitespace and hash each word in 8-byte chunks. The texts must not be null."""
    # The padding separates the texts and makes an 8-byte read safe at any offset in a word.
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    text_offsets = np.frombuffer(
        padded_texts.buffers()[1], np.int32, len(padded_texts) + 1
    )
    data = np.frombuffer(padded_texts.buffers()[2], np.uint8, text_offsets[-1])
    if ascii_lower:
        data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(8 - bytes_left, 0)
        return combine(
            bytes_left.view(np.uint64),
            uint64_view[offsets] << excess_bits.view(np.uint64),
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * (_concat_ranges(n_extra_chunks) + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return Hashes(hashes, np.diff(np.searchsorted(word_bounds, text_offsets)) // 2)


def hash_windows(words: Hashes, width: int) -> Hashes:
    """Hash every sliding window of ``width`` words. Windows never cross text boundaries."""
    rolling_hashes = np.zeros(max(len(words.values) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += words.values[shift : shift + len(rolling_hashes)]
    sizes = np.maximum(words.sizes - width + 1, 0)
    starts = np.repeat(np.cumsum(words.sizes) - words.sizes, sizes) + _concat_ranges(
        sizes
    )
    return Hashes(mix_hashes(rolling_hashes[starts]), sizes)


def padded(words: Hashes, pad_value: int, pad_counts: np.ndarray | int) -> Hashes:
    """Right-pad each text with ``pad_counts`` copies of ``pad_value``."""
    ends = np.repeat(np.cumsum(words.sizes), pad_counts)
    return Hashes(
        np.insert(words.values, ends, np.uint64(pad_value)), words.sizes + pad_counts
    )


# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8"
)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix_hashes(first * _GOLDEN_RATIO + second)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, starting with 0."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices. The sort is stable."""
    # A plain sort is several times faster than an argsort, so store each index in the low bits of its hash.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes[order]
    # Re-sort the few hashes that differ only in those low bits.
    tied_prefixes = np.unique(
        sorted_hashes[:-1][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    )
    starts = np.searchsorted(sorted_hashes, tied_prefixes)
    sizes = np.searchsorted(sorted_hashes, tied_prefixes | index_mask, "right") - starts
    tie_indices = np.repeat(starts, sizes) + _concat_ranges(sizes)
    tie_order = tie_indices[np.argsort(sorted_hashes[tie_indices], kind="stable")]
    sorted_hashes[tie_indices], order[tie_indices] = (
        sorted_hashes[tie_order],
        order[tie_order],
    )
    return sorted_hashes, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash in that array."""
    sorted_hashes, order = sort_hashes(hashes)
    is_new = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_new[1:])
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32)
    return sorted_hashes[is_new], np.subtract(ranks, 1, dtype=np.int64)


def representative_indices(hashes: np.ndarray) -> np.ndarray:
    """Group equal hashes without sorting, by mapping each to the index of one representative occurrence."""
    bits = len(hashes).bit_length() + 1
    slots = _slots(hashes, bits)
    table = np.empty(1 << bits, np.int32)
    table[slots] = np.arange(len(hashes), dtype=np.int32)
    indices = table.take(slots).astype(np.int64)
    # Resolve collisions by rehashing and retrying the few hashes whose slot was overwritten by a different hash.
    collisions = np.flatnonzero(hashes.take(indices) != hashes)
    if len(collisions):
        indices[collisions] = collisions.take(
            representative_indices(mix_hashes(hashes.take(collisions)))
        )
    return indices


def lookup_indices(
    hashes: np.ndarray, known: np.ndarray, n_buckets: int = 1
) -> np.ndarray:
    """Return the index of each hash in ``known``, or -1 if it is missing.

    If all hashes fall in the same bucket, pass the total bucket count as ``n_buckets`` to speed up the lookup.
    """
    if not len(hashes) or not len(known):
        return np.full(len(hashes), -1)
    bits = max(len(known).bit_length() + 1, _MIN_SLOT_BITS)
    slots = _slots(known, bits, n_buckets)
    table = np.full(1 << bits, -1, np.int32)
    table[slots] = known_indices = np.arange(len(known), dtype=np.int32)
    indices = table.take(_slots(hashes, bits, n_buckets)).astype(np.int64)
    # A hash whose slot holds a different hash may still match a known hash that was evicted by a collision.
    unresolved = np.flatnonzero(
        (known.take(indices, mode="clip") != hashes) & (indices >= 0)
    )
    evicted = np.flatnonzero(table.take(slots) != known_indices)
    indices[unresolved] = np.append(evicted, -1)[
        lookup_indices(
            mix_hashes(hashes.take(unresolved)), mix_hashes(known.take(evicted))
        )
    ]
    return indices


def group_into_lists(
    key: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key, collecting each column's values into a list in input order."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, signed(values[order]))
        for name, values in columns.items()
    }
    return pa.record_batch({key: keys[order[starts]].astype(np.int64), **lists})


def group_into_binary(
    key: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Like :func:`group_into_lists`, but serialise each list as binary to avoid per-element overhead in Spark."""
    grouped = group_into_lists(key, keys, **columns)

    def to_binary(lists: pa.ListArray) -> pa.Array:
        offsets = lists.offsets.to_numpy() * np.int32(lists.type.value_type.byte_width)
        return pa.Array.from_buffers(
            pa.binary(),
            len(lists),
            [None, pa.py_buffer(offsets), lists.values.buffers()[1]],
        )

    return pa.record_batch(
        {key: grouped[key], **{name: to_binary(grouped[name]) for name in columns}}
    )


def unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Deserialise a packed binary column into one flat array."""
    blobs = table[column].combine_chunks().cast(pa.large_binary())
    if not len(blobs):
        return np.empty(0, dtype)
    offsets = np.frombuffer(blobs.buffers()[1], np.int64)[blobs.offset :]
    return np.frombuffer(blobs.buffers()[2][offsets[0] : offsets[len(blobs)]], dtype)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket hashes by their upper 32 bits. Bucket ids use the narrowest dtype, which sorts fastest."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret ``uint64`` hashes as ``int64``, since Spark has no unsigned types. Other dtypes are unchanged."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def _slots(hashes: np.ndarray, bits: int, n_buckets: int = 1) -> np.ndarray:
    """Compute hash table slots from the leading bits of each hash's position within its bucket."""
    return (
        (hashes * np.uint64(n_buckets) if n_buckets > 1 else hashes) >> (64 - bits)
    ).view(np.int64)


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
