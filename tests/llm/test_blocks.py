import numpy as np
import pytest

from orderlake.llm import blocks


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize(
    "varying_bits", [0xFFFFFFFFFFFFFFFF, 0xF00000000000000F, 0x7, 0xFFFF, 0]
)
def test_sort_and_factorize_are_exact_regardless_of_hash_entropy(size, varying_bits):
    hashes = ~(
        np.random.default_rng(size).integers(1 << 64, size=size, dtype=np.uint64)
        & np.uint64(varying_bits)
    )
    np.testing.assert_equal(
        blocks.sort_hashes(hashes), (np.sort(hashes), np.argsort(hashes, kind="stable"))
    )
    np.testing.assert_equal(
        blocks.factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 100_000])
@pytest.mark.parametrize(
    "varying_bits", [0xFFFFFFFFFFFFFFFF, 0xF00000000000000F, 0xFFFF, 0]
)
def test_grouping_and_lookup_are_exact_regardless_of_hash_entropy(size, varying_bits):
    hashes = np.random.default_rng(size).integers(
        1 << 64, size=size, dtype=np.uint64
    ) & np.uint64(varying_bits)
    representatives = blocks.representative_indices(hashes)
    np.testing.assert_equal(hashes[representatives], hashes)
    assert len(np.unique(representatives)) == len(np.unique(hashes))

    known_hashes = np.unique(hashes[: size // 2])[::-1]
    index_by_hash = {value: index for index, value in enumerate(known_hashes.tolist())}
    for n_buckets in (1, 7, 256):
        assert blocks.lookup_indices(hashes, known_hashes, n_buckets).tolist() == [
            index_by_hash.get(h, -1) for h in hashes.tolist()
        ]
