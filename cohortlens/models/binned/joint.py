"""Joint histograms that update several columns with a single addition per row.

Scatter-adds dominate tree training time. To reduce them, the codes of a few columns are combined
into one mixed-radix joint code, and each row is added once to that code's cell. After the block
is processed, each column's histogram is recovered by summing over the other columns.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np

# Cost of one cell (zeroing, cache pressure and summation), measured in scatter-adds.
CELL_COST = 10
MAX_CELLS_PER_GROUP = 2**17


class JointColumns:
    """Groups columns with the given ``widths`` to minimise cost for ``n_rows`` and ``n_slots``.

    Each slot has its own histogram, so more slots lead to smaller groups.
    """

    def __init__(self, widths: Sequence[int], n_slots: int, n_rows: int):
        self._widths = [int(width) for width in widths]

        def estimate_cost(groups: list[list[int]]) -> float:
            n_cells = [n_slots * self._size(group) for group in groups]
            if any(
                n > MAX_CELLS_PER_GROUP and len(group) > 1
                for n, group in zip(n_cells, groups)
            ):
                return math.inf
            return n_rows * len(groups) + CELL_COST * sum(n_cells)

        self.groups = min(
            (self._dealt(n + 1) for n in range(len(widths))), key=estimate_cost
        )

    def is_compact(self, max_groups: int, n_slots: int) -> bool:
        """Return whether there are at most ``max_groups`` groups and each fits in the CPU cache."""
        n_cells = n_slots * max(map(self._size, self.groups))
        return len(self.groups) <= max_groups and n_cells <= MAX_CELLS_PER_GROUP

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Combine ``codes`` into joint codes of shape (n_groups, n_rows)."""
        dtype = np.promote_types(
            np.min_scalar_type(max(map(self._size, self.groups))), codes.dtype
        )
        joint_codes = np.zeros((len(self.groups), codes.shape[1]), dtype)
        for group_codes, group in zip(joint_codes, self.groups):
            for column in group:
                group_codes *= self._widths[column]
                group_codes += codes[column]
        return joint_codes

    def empty(self, n_slots: int, dtype: type) -> list[np.ndarray]:
        """Return a zeroed histogram per group, indexed by joint code and slot."""
        return [np.zeros((self._size(group), n_slots), dtype) for group in self.groups]

    @staticmethod
    def add(
        histograms: Sequence[np.ndarray],
        joint_codes: Iterable[np.ndarray],
        slots: np.ndarray,
        values: np.ndarray,
    ) -> None:
        for histogram, group_codes in zip(histograms, joint_codes):
            indices = group_codes.astype(np.intp)
            indices *= histogram.shape[1]
            indices += slots
            np.add.at(histogram.ravel(), indices, values)

    def by_code(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Return marginal totals by code and slot, stacked in column order."""
        totals = {}
        for remaining, group in zip(histograms, self.groups):
            for column in group[:-1]:
                by_digit = remaining.reshape(
                    self._widths[column], -1, remaining.shape[1]
                )
                totals[column], remaining = by_digit.sum(axis=1), by_digit.sum(axis=0)
            totals[group[-1]] = remaining
        return np.vstack([totals[column] for column in sorted(totals)])

    def _dealt(self, n_groups: int) -> list[list[int]]:
        """Greedily assign each column to the smallest group, starting with the widest column."""
        groups = [[] for _ in range(n_groups)]
        for column in sorted(
            range(len(self._widths)), key=lambda column: -self._widths[column]
        ):
            min(groups, key=self._size).append(column)
        return [group for group in groups if group]

    def _size(self, group: Sequence[int]) -> int:
        return math.prod(self._widths[column] for column in group)
