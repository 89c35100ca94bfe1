"""Tests that packed histograms omit empty cells and sum to the same totals as dense ones."""

import numpy as np
import pytest

from cohortlens.models.binned import histograms
from cohortlens.models.binned.rows import Binning


@pytest.mark.parametrize("n_classes", [0, 3])
def test_packed_histograms_are_compact_and_lossless(n_classes):
    rng = np.random.default_rng(0)
    binning = Binning([np.arange(31.0)], [4])
    layout = histograms.TargetSums(binning, 500)
    if n_classes:
        layout = histograms.ClassCounts(binning, 500, n_classes, (1,))
    partials = [layout.empty() for _ in range(3)]
    for partial, upper_bound in zip(partials, (200, 100_000)):
        partial += rng.integers(upper_bound, size=partial.shape) * (
            rng.random(partial.shape) < 0.2
        )
        partial *= 1 if n_classes else 1 + 1j * rng.normal(size=partial.shape)
    packed = [histograms.packed(partial) for partial in partials]
    np.testing.assert_array_equal(layout.total(packed), sum(partials))
    assert all(
        sum(field.nbytes for field in histogram) < layout.n_bytes / 4
        for histogram in packed
    )
