"""Tests that joint-column histogram updates match per-column updates."""

import numpy as np
import pytest

from cohortlens.models.binned import histograms
from cohortlens.models.binned.joint import JointColumns
from cohortlens.models.binned.rows import Binning

SHAPES = [(8, [3, 14, 5, 3]), (3, []), (0, [15, 15]), (2, [300, 2]), (1, [255])]


def random_rows(n_numeric, indicators):
    rng = np.random.default_rng(0)
    binning = Binning([np.arange(4.0 * n) for n in range(n_numeric)], indicators)
    codes = rng.integers(binning.n_codes, size=(2000, len(binning.n_codes)))
    node_slots, labels, weights = rng.integers([5, 3, 4], size=(2000, 3)).T
    return (
        binning,
        codes.T.astype(binning.dtype, order="C"),
        node_slots,
        labels,
        weights,
    )


@pytest.mark.parametrize("n_numeric, indicators", SHAPES)
def test_joint_target_sums_match_with_half_the_updates(n_numeric, indicators):
    binning, codes, node_slots, labels, weights = random_rows(n_numeric, indicators)
    layout = histograms.TargetSums(binning, 4)
    joint = JointColumns(binning.n_codes, 5, 400_000)
    expected = layout.empty()
    cells = joint.empty(5, complex)
    layout.add(expected, codes, node_slots, weights + 1j * labels)
    joint.add(cells, joint.numbers(codes), node_slots, weights + 1j * labels)
    np.testing.assert_array_equal(joint.by_code(cells).T.ravel(), expected)
    assert len(joint.groups) <= len(codes) / 2


@pytest.mark.parametrize("n_numeric, indicators", SHAPES)
def test_joint_class_counts_match_for_every_candidate_feature(n_numeric, indicators):
    binning, codes, node_slots, labels, weights = random_rows(n_numeric, indicators)
    layout = histograms.ClassCounts(binning, 4, 3, (1,))
    bins = binning.bins(codes)
    joint = JointColumns(binning.n_codes, 15, 400_000)
    expected = layout.empty()
    cells = joint.empty(15, np.int32)
    for features, offsets in zip(layout.tried, layout.starts):
        np.add.at(
            expected,
            (labels, offsets[node_slots] + bins[features[node_slots], range(2000)]),
            weights,
        )
    joint.add(cells, joint.numbers(codes), 3 * node_slots + labels, weights)
    np.testing.assert_array_equal(layout.of_codes(joint.by_code(cells)), expected)
