"""Tests that vectorised tree routing matches row-by-row traversal."""

import numpy as np
import pytest

from cohortlens.models.binned.routes import BITWISE_LEVELS, TreeRouter
from cohortlens.models.binned.rows import Binning
from cohortlens.models.binned.tree import Splits, Tree


def random_tree(binning, depth):
    rng = np.random.default_rng(depth)
    tree = Tree.root(binning, 1)
    for _ in range(depth):
        gains = np.r_[1.0, rng.random(tree.n_open - 1) > 0.2]
        features = rng.integers(len(binning.n_bins), size=tree.n_open)
        thresholds = rng.integers(binning.n_bins[features] - 1)
        tree = tree.grown(
            Splits(gains, features, thresholds, rng.random((tree.n_open, 3, 1)))
        )
    return tree


def random_codes(binning):
    codes = np.random.default_rng(0).integers(
        binning.n_codes, size=(1003, len(binning.n_codes))
    )
    return codes.T.astype(binning.dtype, order="C")


def traverse_tree(tree, row):
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
    return node


@pytest.mark.parametrize("depth", [0, 1, 3, 4, 8, 9, 12])
@pytest.mark.parametrize(
    "n_cuts, indicators", [([7, 31], [3, 14]), ([300], []), ([], [2, 300])]
)
def test_vectorised_routing_matches_per_row_traversal(n_cuts, indicators, depth):
    binning = Binning([np.arange(float(n)) for n in n_cuts], indicators)
    tree = random_tree(binning, depth)
    codes = random_codes(binning)
    leaf_ids = np.array([traverse_tree(tree, row) for row in binning.bins(codes).T])
    actual = tree.of_leaves(tree.values, binning.bins(codes))
    np.testing.assert_array_equal(actual, tree.values[leaf_ids])

    node_slots = np.maximum(leaf_ids - (len(tree.left) - tree.n_open - 1), 0)
    route = TreeRouter(binning, codes).route(tree)
    row_indices = np.arange(0, 499, 2)
    for batch in (slice(0, 504), slice(504, 1008)):
        actual = route(batch, binning.bins(codes[:, batch]), row_indices)
        np.testing.assert_array_equal(actual, node_slots[batch][row_indices])


def test_bitwise_levels_skip_per_row_bin_lookups():
    binning = Binning([np.arange(31.0)] * 8, [])
    route = TreeRouter(binning, random_codes(binning)).route(
        random_tree(binning, BITWISE_LEVELS)
    )
    assert route(slice(None), None, np.arange(1003)).any()
