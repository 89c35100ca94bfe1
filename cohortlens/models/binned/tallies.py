"""Accumulate a block's class counts into a tree's histogram with few scatter-adds per row.

Scatter-adds dominate forest training time. To reduce them, a node's sampled indicators are packed
into one bit pattern, each row is added once to its pattern, and the patterns are unpacked after
the block is processed. Numeric features, and indicators that do not fit in the pattern, need one
addition each.
"""

from collections.abc import Sequence

import numpy as np

from cohortlens.models.binned.histograms import ClassCounts
from cohortlens.models.binned.rows import Binning
from cohortlens.models.binned.tree import take_unchecked

INDICATORS_PER_PATTERN = 6
# Keep each bundle's pattern lookup table small enough for the CPU cache.
MAX_CELLS_PER_BUNDLE = 2**17


class CategoryBundles:
    """Bundles of categorical columns, each encoded as one mixed-radix joint code.

    A bundle has one cell per joint code for each of the ``n_nodes`` nodes.
    """

    def __init__(self, binning: Binning, n_nodes: int):
        self.binning, self.n_places = binning, n_nodes
        self._sizes: list[int] = []
        self._strides: list[dict[int, int]] = []
        for column in range(len(binning.thresholds), len(binning.n_codes)):
            width = int(binning.n_codes[column])
            if (
                not self._sizes
                or self._sizes[-1] * width * n_nodes > MAX_CELLS_PER_BUNDLE
            ):
                self._sizes.append(1)
                self._strides.append({})
            self._strides[-1][column] = self._sizes[-1]
            self._sizes[-1] *= width

    def starts(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return each row's base offset (its cell for node 0) in every bundle."""
        return [
            sum(
                codes[col] * np.int32(stride * self.n_places)
                for col, stride in strides.items()
            )
            for strides in self._strides
        ]

    def patterns(self, flags: np.ndarray) -> list[np.ndarray]:
        """Build a lookup table per bundle. A cell sums its node's ``flags`` for set indicators."""
        flags_by_col = np.split(
            flags, np.cumsum(self.binning.indicators, dtype=int)[:-1]
        )

        def get_flags(column: int, digits: np.ndarray) -> np.ndarray:
            by_code = np.insert(
                flags_by_col[column - len(self.binning.thresholds)], 0, 0, axis=0
            )
            return by_code[digits % len(by_code)]

        return [
            sum(
                get_flags(column, np.arange(size) // stride)
                for column, stride in strides.items()
            )
            for size, strides in zip(self._sizes, self._strides)
        ]


class ClassCountAccumulator:
    """Running class counts for one tree and block. Each slot is an (open node, class) pair."""

    def __init__(self, layout: ClassCounts, bundles: CategoryBundles):
        self._layout = layout
        self._histogram = layout.empty()
        binning, sampled = layout.binning, layout.tried
        n_numeric, (n_classes, n_cells) = len(binning.thresholds), self._histogram.shape
        bit_positions = np.arange(len(sampled))[::-1, None]
        in_pattern = (sampled >= n_numeric) & (bit_positions < INDICATORS_PER_PATTERN)
        self._turns, self._places = np.nonzero(in_pattern)
        self._bits = bit_positions[self._turns, 0]
        flags = np.zeros((sum(binning.indicators), bundles.n_places), np.uint8)
        flags[sampled[in_pattern] - n_numeric, self._places] = 1 << self._bits
        self._patterns = bundles.patterns(flags)

        self._counts = np.zeros(
            (2**INDICATORS_PER_PATTERN, sampled.shape[1], n_classes), np.int32
        )
        self._is_single = ~in_pattern.repeat(n_classes, axis=1)
        self._features = sampled.repeat(n_classes, axis=1)
        self._firsts = layout.starts[..., None] + np.arange(n_classes) * n_cells

    def add(
        self,
        bins: np.ndarray,
        starts: Sequence[np.ndarray],
        rows: np.ndarray,
        open_ids: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add ``rows`` to the counts, using the chunk's ``bins`` and bundle ``starts``."""
        slots = open_ids * len(self._histogram) + labels
        patterns = (
            take_unchecked(lookup, take_unchecked(offsets, rows) + open_ids)
            for lookup, offsets in zip(self._patterns, starts)
        )
        cells = sum(patterns) * np.intp(self._counts[0].size) + slots
        np.add.at(self._counts.ravel(), cells, weights)
        # Features outside a node's pattern come first, so each iteration only needs the rows
        # retained by the previous one.
        for is_single, features, cell_offsets in zip(
            self._is_single, self._features, self._firsts
        ):
            if not len(pending := np.flatnonzero(take_unchecked(is_single, slots))):
                break
            rows, slots, weights = (
                take_unchecked(rows, pending),
                take_unchecked(slots, pending),
                take_unchecked(weights, pending),
            )
            cells = take_unchecked(cell_offsets, slots)
            cells += take_unchecked(
                bins, take_unchecked(features * bins.shape[1], slots) + rows
            )
            np.add.at(self._histogram.ravel(), cells, weights)

    def histogram(self) -> np.ndarray:
        counts, by_bit = self._counts, []
        while len(counts) > 1:
            halves = counts.reshape(2, -1, *counts.shape[1:])
            by_bit.insert(0, halves.sum(axis=1, dtype=counts.dtype))
            counts = halves[0] + halves[1]
        cells = self._layout.starts[self._turns, self._places] + np.arange(2)[:, None]
        self._histogram[:, cells] = np.array(by_bit)[self._bits, :, self._places].T
        return self._histogram
