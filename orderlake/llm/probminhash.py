"""ProbMinHash signatures of weighted shingles, and the probability Jaccard similarity that they estimate.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.blocks import combine, hash_windows, hash_words, padded, run_starts

_PADDING_TOKEN = 0
_MAX_ARRIVALS_PER_STEP = 64


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, sorted by text and then hash. Text n starts at offset ``bounds[n]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words, weighted by sublinear term frequency.

    A shingle that occurs n times in a text has weight 1 + ln n, so repeated phrases cannot dominate. A text with fewer
    than ``width`` words, including an empty text, produces a single shingle.
    """
    words = hash_words(pc.utf8_lower(texts))
    windows = hash_windows(
        padded(words, _PADDING_TOKEN, np.maximum(width - words.sizes, 0)), width
    )
    hashes = windows.values
    ends = np.cumsum(windows.sizes)
    for start, end in zip(ends - windows.sizes, ends):
        hashes[start:end].sort()
    run_offsets = run_starts(hashes, windows.owners())
    counts = np.diff(run_offsets, append=len(hashes))
    return Shingles(
        hashes[run_offsets],
        1 + np.log(counts),
        np.searchsorted(run_offsets, np.append(0, ends)),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a signature of ``size`` shingle hashes for each text.

    The probability that two signatures match in a slot equals the similarity of their texts.

    Each shingle drives a Poisson process with its weight as the rate, and each arrival is assigned to a random slot. A
    slot keeps the shingle with the earliest arrival. All randomness is seeded by the shingle's hash, so sampling is
    consistent across texts. A shingle is pruned once its arrival time exceeds that of every slot in its text, which
    for a long text almost always happens in the first iteration.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_ids = shingles.owners()
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        draws = np.arange(
            n_drawn,
            n_drawn + min(max(n_drawn, 1), _MAX_ARRIVALS_PER_STEP),
            dtype=np.uint64,
        )
        random_bits = combine(draws[:, None] + 1, hashes)
        times = last_times + np.cumsum(
            -np.log(((random_bits >> 24) + 0.5) / 2**40) / weights, axis=0
        )
        slots = text_ids * size + ((random_bits & 0xFFFFFF) * size >> 24).astype(
            np.int64
        )

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = times == min_times[slots]
        signatures[slots[is_min]] = np.broadcast_to(hashes, is_min.shape)[is_min]

        active = times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        n_drawn += len(draws)
    return signatures.reshape(n_texts, size)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded with the band index."""
    hashes = np.arange(bands, dtype=np.uint64)
    for slots in np.split(signatures, signatures.shape[1] // bands, axis=1):
        hashes = combine(hashes, slots)
    return hashes


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two :meth:`Shingles.of` results.

    With equal weights, this reduces to the standard Jaccard index.

    Each shared shingle i contributes 1 / sum over j of max(x[j] / x[i], y[j] / y[i]). After sorting by x / y, the max
    is the second term for shingles before i and the first for the rest, so prefix sums give all terms in one pass.
    """
    (left_hashes, x), (right_hashes, y) = left, right
    right_indices = np.searchsorted(right_hashes, left_hashes).clip(max=len(y) - 1)
    is_shared = right_hashes[right_indices] == left_hashes
    shared_x = x[is_shared]
    shared_y = y[right_indices[is_shared]]
    order = np.argsort(shared_x / shared_y)
    shared_x = shared_x[order]
    shared_y = shared_y[order]
    x_suffix_sums = x.sum() - (np.cumsum(shared_x) - shared_x)
    y_prefix_sums = y.sum() - shared_y.sum() + (np.cumsum(shared_y) - shared_y)
    return float(np.sum(1 / (x_suffix_sums / shared_x + y_prefix_sums / shared_y)))
