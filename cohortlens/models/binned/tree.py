"""A decision tree stored as flat arrays, with vectorised traversal of binned rows."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortlens.models.binned.rows import Binning

# These levels have at most seven nodes, so their split decisions fit in one byte per row.
TOP_LEVELS = 3


class Splits(NamedTuple):
    """The best split for each open node, with the parent, left and right ``means``."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    means: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A tree that routes a row to ``left``, or ``left + 1`` if its ``feature`` bin exceeds ``cut``.

    Leaves point to themselves. The last ``n_open`` nodes are open, meaning they may still be split.
    ``gains`` holds the impurity decrease per feature, and ``below_top`` maps each byte of split
    decisions in the top levels to the node it reaches.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    below_top: np.ndarray
    values: np.ndarray | None
    gains: np.ndarray
    n_open: int = 1
    depth: int = 0

    @classmethod
    def root(cls, binning: Binning, n_outputs: int) -> "Tree":
        cut = np.full(1, np.iinfo(binning.dtype).max, binning.dtype)
        zero = np.zeros(1, np.intp)
        values = np.zeros((1, n_outputs))
        gains = np.zeros(len(binning.n_bins))
        return cls(zero, cut, zero, _nodes_below_top_levels(zero), values, gains)

    def grown(self, splits: Splits) -> "Tree":
        """Return a new tree with children added to each open node whose split has positive gain."""
        n_nodes = len(self.left)
        accepted = np.flatnonzero(splits.gain > 0)
        first_open = n_nodes - self.n_open
        n_new = 2 * len(accepted)
        feature = np.r_[self.feature, np.zeros(n_new, np.intp)]
        cut = np.r_[
            self.cut, np.full(n_new, np.iinfo(self.cut.dtype).max, self.cut.dtype)
        ]
        left = np.r_[self.left, n_nodes + np.arange(n_new)]
        parents = first_open + accepted
        feature[parents], cut[parents] = splits.feature[accepted], splits.cut[accepted]
        left[parents] = left[n_nodes::2]
        child_values = splits.means[accepted, 1:].reshape(n_new, self.values.shape[1])
        values = np.vstack([self.values[:first_open], splits.means[:, 0], child_values])
        gains = self.gains + np.bincount(splits.feature, splits.gain, len(self.gains))
        return Tree(
            feature,
            cut,
            left,
            _nodes_below_top_levels(left),
            values,
            gains,
            n_new,
            self.depth + 1,
        )

    def of_leaves(self, node_values: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the entry of ``node_values`` for the leaf that each row reaches."""
        decisions = np.zeros(bins.shape[1], np.uint8)
        for node in reversed(
            range(min(2**TOP_LEVELS - 1, len(self.left) - self.n_open))
        ):
            decisions += decisions
            decisions += (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
        if self.depth <= TOP_LEVELS:
            return node_values.take(self.below_top, axis=0).take(decisions, axis=0)
        nodes = take_unchecked(self.below_top, decisions)
        rows = np.arange(len(decisions))
        return node_values.take(self.descend(nodes, TOP_LEVELS, bins, rows), axis=0)

    def descend(
        self, nodes: np.ndarray, level: int, bins: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of ``rows`` reaches, starting from ``nodes`` at ``level``."""
        feature_offsets = self.feature * bins.shape[1]
        n_bits = 8 * self.cut.itemsize
        # Adding a bin above the cut carries into the left child's index, selecting the right child.
        transitions = self.left << n_bits | ~self.cut
        for _ in range(level, self.depth):
            indices = take_unchecked(feature_offsets, nodes)
            nodes = take_unchecked(transitions, nodes)
            indices += rows
            nodes += take_unchecked(bins, indices)
            nodes >>= n_bits
        return nodes

    def places(self) -> np.ndarray:
        """Return each node's 1-based ID among the open nodes, or 0 if it is not open."""
        return np.maximum(np.arange(self.n_open - len(self.left), self.n_open) + 1, 0)


def _nodes_below_top_levels(left: np.ndarray) -> np.ndarray:
    decisions = np.arange(256)
    nodes = np.zeros(256, np.intp)
    for _ in range(TOP_LEVELS):
        nodes = left[nodes] + (decisions >> nodes & 1) * (left[nodes] != nodes)
    return nodes


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at flat ``indices`` known to be valid, skipping the slow bounds check."""
    return values.take(indices, mode="wrap")
