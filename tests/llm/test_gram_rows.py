import numpy as np
import pytest

from orderlake.llm.gram_rows import pack_by_shard, decode_column, decode_lists


def generate_sorted_hashes(size):
    return np.sort(
        np.random.default_rng(size).integers(1 << 64, size=size, dtype=np.uint64)
    )


def test_entries_average_about_eight_bytes_despite_outlier_counts():
    size = 500_000
    counts = np.where(np.arange(size) % 1000, 1, 10**9)
    packed_rows = pack_by_shard(
        generate_sorted_hashes(size), 16, counts=counts, backoffs=np.ones(size)
    )
    assert packed_rows.nbytes < 8.1 * size


@pytest.mark.parametrize("size", [0, 1, 50, 200_000])
@pytest.mark.parametrize("direction", [1, -1])
def test_packing_is_lossless(size, direction):
    ngram_hashes = generate_sorted_hashes(size)[::direction]
    counts = np.resize([255, 0, 1, 254, 256, 257, -1, 2**63 - 1], size)
    weights = np.resize(
        [
            255.0,
            0.0,
            1.0,
            np.nextafter(1, 2),
            0.3,
            256.0,
            -1.0,
            1e-320,
            1e300,
            np.inf,
            np.nan,
        ],
        size,
    )
    packed_rows = pack_by_shard(ngram_hashes, 7, counts=counts, weights=weights)
    for name, expected in {
        "grams": ngram_hashes,
        "counts": counts,
        "weights": weights,
    }.items():
        np.testing.assert_equal(
            decode_column(packed_rows, name, expected.dtype.type), expected
        )


def test_packed_rows_can_be_decoded_in_any_order():
    packed_rows = pack_by_shard(generate_sorted_hashes(1000), 5)
    hashes, offsets = decode_lists(packed_rows, "grams", np.uint64)
    hashes_by_row = np.split(hashes, offsets[1:])
    row_indices = [3, 0, 3, 4]
    expected = np.concatenate([hashes_by_row[index] for index in row_indices])
    np.testing.assert_equal(
        decode_column(packed_rows.take(row_indices), "grams", np.uint64), expected
    )
