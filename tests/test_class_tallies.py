"""Tests comparing class counts from bundled categorical features with per-feature counts."""

import numpy as np
import pytest

from cohortlens.models.binned import ensembles
from cohortlens.models.binned.histograms import ClassCounts
from cohortlens.models.binned.rows import Binning
from cohortlens.models.binned.tallies import CategoryBundles, ClassCountAccumulator


@pytest.mark.parametrize("n_open", [1, 300])
@pytest.mark.parametrize(
    "n_numeric, indicators", [(8, [3, 14, 5, 3]), (3, []), (0, [1]), (2, [300, 2])]
)
def test_bundled_counts_match_per_feature_counts(n_numeric, indicators, n_open):
    rng = np.random.default_rng(0)
    binning = Binning([np.arange(4.0 * n) for n in range(n_numeric)], indicators)
    codes = rng.integers(binning.n_codes, size=(2000, len(binning.n_codes)))
    codes = codes.T.astype(binning.dtype, order="C")
    row_idx = np.arange(0, 2000, 2)
    node_idx, labels, weights = rng.integers([n_open + 1, 3, 5], size=(1000, 3)).T
    layout = ClassCounts(binning, n_open, 3, (1,))
    bundles = CategoryBundles(binning, n_open + 3)
    bins = binning.bins(codes)
    expected = layout.empty()
    accumulator = ClassCountAccumulator(layout, bundles)
    for features, offsets in zip(layout.tried, layout.starts):
        np.add.at(
            expected,
            (labels, offsets[node_idx] + bins[features[node_idx], row_idx]),
            weights,
        )
    accumulator.add(bins, bundles.starts(codes), row_idx, node_idx, labels, weights)
    np.testing.assert_array_equal(accumulator.histogram(), expected)


def test_bootstrap_sample_matches_seeded_numpy_generator():
    poisson_table = ensembles._build_poisson_table()
    bit_generator = np.random.PCG64(7)
    rng = np.random.default_rng(7)
    for n_rows in (ensembles.ROWS_PER_CHUNK, 1001):
        expected = poisson_table[
            rng.integers(len(poisson_table), size=n_rows, dtype=np.uint16)
        ]
        row_idx, weights = ensembles._bootstrap(bit_generator, poisson_table, n_rows)
        assert weights.min() > 0
        np.testing.assert_array_equal(np.bincount(row_idx, weights, n_rows), expected)
