"""Compute shingle sets and HyperMinHash sketches for a batch of texts within a task.

The leading bits of a shingle's hash select a bucket. Each bucket's minimum hash is stored in a
16-bit register as its leading-zero count and the ten bits after the first set bit (Yu and Weber,
"HyperMinHash: MinHash in LogLog space", 2017). An empty bucket has a register value of 0.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.arrays import run_start_mask, lengths_to_offsets
from cohortlens.llm.words import mix_hashes, hash_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits after the bucket prefix that a double can represent exactly.
VALUE_BITS = 53
# LSH false negative rate: the probability that two sets exactly at the threshold share no band.
MISS_RATE = 2e-6
# Number of standard errors an estimate may fall below the threshold and still be verified.
ESTIMATE_ERRORS = 5.5


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size with each of ``other_rows``. All sets must be non-empty."""
        row_hashes = self.of(row)
        other_hashes = np.concatenate([self.of(other) for other in other_rows.tolist()])
        is_shared = (
            row_hashes.take(row_hashes.searchsorted(other_hashes), mode="clip")
            == other_hashes
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[other_rows])[:-1]
        )


def build_shingle_sets(texts: pa.StringArray, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    word_hashes, row_indices = hash_words(pc.ascii_lower(texts))
    n_words = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(word_hashes)) + width * row_indices] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        mix_hashes(window_hashes, padded[i : i + len(window_hashes)])
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = np.concatenate(
        [np.sort(window_hashes[s : s + n]) for s, n in zip(starts, counts)]
    )
    offsets = lengths_to_offsets(counts)
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
    )


def compute_registers(sets: ShingleSets) -> np.ndarray:
    """Return a matrix with one row of ``BUCKETS`` registers per set."""
    rows = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    register_indices = rows * BUCKETS + (
        sets.hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(run_start_mask(register_indices))
    values = (
        sets.hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(64 - VALUE_BITS)
    )
    fraction, bit_length = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sets.sizes) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def band_width(threshold: float) -> int:
    """Return the largest number of registers per band that satisfies ``MISS_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (BUCKETS // w) <= MISS_RATE),
        default=1,
    )


def densification_order() -> np.ndarray:
    """Return a fixed pseudo-random probe order over all buckets, with one column per bucket."""
    keys = np.zeros(BUCKETS * BUCKETS, np.uint64)
    for _ in range(3):
        mix_hashes(keys, np.arange(len(keys), dtype=np.uint64))
    return keys.reshape(BUCKETS, BUCKETS).argsort(axis=0, kind="stable")


def band_keys(registers: np.ndarray, width: int, probe_order: np.ndarray) -> np.ndarray:
    """Return one 64-bit LSH key per band of ``width`` registers.

    Sketches are densified first: an empty bucket copies the first non-empty bucket in its
    ``probe_order``. Otherwise, all short texts would collide on their empty bands.
    """
    tagged_registers = (registers | np.arange(BUCKETS, dtype=np.uint32) << 16).ravel()
    is_filled = registers.ravel() > 0
    densified = tagged_registers.copy()
    empty_indices = np.flatnonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe in probe_order:
        if not len(empty_indices):
            break
        buckets = empty_indices & (BUCKETS - 1)
        source_indices = empty_indices - buckets + probe[buckets]
        densified[empty_indices] = tagged_registers[source_indices]
        empty_indices = empty_indices[~is_filled[source_indices]]
    n_bands = BUCKETS // width
    keys = np.tile(
        np.arange(n_bands, dtype=np.uint64) << np.uint64(32), (len(registers), 1)
    )
    for i in range(width):
        mix_hashes(
            keys, densified.reshape(-1, BUCKETS)[:, i * n_bands : (i + 1) * n_bands]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to others, corrected for random collisions."""
    n_matching = np.count_nonzero(
        (other_registers == registers) & (registers > 0), axis=1
    )
    n_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (n_matching - expected_collisions(size, other_sizes)) / n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    # A bucket's minimum is exponentially distributed. Two minima collide if they fall into the same
    # one of the 2^10 equal-width bins between consecutive powers of two.
    distinct_sizes, inverse_indices = np.unique(other_sizes, return_inverse=True)
    rate = size / BUCKETS
    other_rates = distinct_sizes / BUCKETS
    combined_rates = rate + other_rates
    powers = 0.5 ** np.arange(1, 33)
    tail_probs = np.exp(-np.outer(combined_rates, powers))
    mean_bin_widths = (tail_probs - tail_probs**2) @ powers / (1 << MANTISSA_BITS)
    return (BUCKETS * rate * other_rates / combined_rates * mean_bin_widths)[
        inverse_indices
    ]


def candidate_threshold(threshold: float, size: int) -> float:
    """Return the lowest estimate at which a pair's exact similarity may still reach ``threshold``.

    The last term allows for small sets, where a bucket collision shifts the estimate by ``1/size``.
    """
    return (
        threshold
        - ESTIMATE_ERRORS * np.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / size
    )
