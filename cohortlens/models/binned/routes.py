"""Route a block's rows to the open nodes of deep trees. Routes are recomputed on every pass.

In the upper levels, each node holds a bitmap of its rows and splits them with one bitwise
operation. Per-row node lookups are only used below those levels.
"""

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from cohortlens.models.binned.rows import Binning
from cohortlens.models.binned.tree import Tree, take_unchecked

# Deeper levels have so many nodes that bitmaps cost more than a lookup per row.
BITWISE_LEVELS = 8
# Splits recur across trees, so cache up to this many split bitmaps.
MAX_CACHED_SPLITS = 256

# Maps a chunk's slice of the block, its bins and row indices to those rows' open node IDs.
Route = Callable[[slice, np.ndarray, np.ndarray], np.ndarray]


class TreeRouter:
    """Routes the rows of one block's ``codes`` through any number of trees."""

    def __init__(self, binning: Binning, codes: np.ndarray):
        n_numeric = len(binning.thresholds)
        categories = zip(codes[n_numeric:], binning.indicators)
        indicators = [
            (column, code) for column, n in categories for code in range(1, n + 1)
        ]

        @lru_cache(MAX_CACHED_SPLITS)
        def is_above(feature: int, cut: int) -> np.ndarray:
            if feature < n_numeric:
                return np.packbits(codes[feature] > cut)
            column, code = indicators[feature - n_numeric]
            return np.packbits(column == code)

        self._n_rows = codes.shape[1]
        self._is_above = is_above

    def route(self, tree: Tree) -> Route:
        n_levels = min(tree.depth, BITWISE_LEVELS)
        paths = self._paths(tree, n_levels)
        all_paths = np.arange(2**n_levels)
        nodes, open_ids = np.zeros_like(all_paths), tree.places()
        for level in range(n_levels):
            nodes = tree.left[nodes] + (all_paths >> level & 1) * (
                tree.left[nodes] != nodes
            )

        def get_open_ids(
            chunk: slice, bins: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            row_paths = take_unchecked(paths[chunk], rows)
            if tree.depth == n_levels:
                return take_unchecked(open_ids[nodes], row_paths)
            return take_unchecked(
                open_ids,
                tree.descend(take_unchecked(nodes, row_paths), n_levels, bins, rows),
            )

        return get_open_ids

    def _paths(self, tree: Tree, n_levels: int) -> np.ndarray:
        """Encode each row's path as a byte, with a bit set for each level where it goes right."""
        level_masks = np.zeros((n_levels, math.ceil(self._n_rows / 8)), np.uint8)
        stack = [(0, 0, np.full(level_masks.shape[1], 255, np.uint8))]
        while stack:
            node, level, row_mask = stack.pop()
            if (left := tree.left.item(node)) == node:
                continue
            right_mask = row_mask & self._is_above(
                tree.feature.item(node), tree.cut.item(node)
            )
            level_masks[level] |= right_mask
            if level + 1 < n_levels:
                row_mask ^= right_mask
                stack += [
                    (left, level + 1, row_mask),
                    (left + 1, level + 1, right_mask),
                ]
        paths = np.zeros(self._n_rows, np.uint8)
        for bits in level_masks[::-1]:
            paths += paths
            paths += np.unpackbits(bits, count=self._n_rows)
        return paths
