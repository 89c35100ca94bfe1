"""Tests for the point-to-cell distance sums used to estimate the silhouette."""

import numpy as np
import pytest

from cohortlens.matrices import CANCELLATION_TOLERANCE
from cohortlens.operators.silhouette import estimate


def test_distance_sums_are_exact_for_single_point_cells():
    points = np.random.default_rng(0).normal(size=(700, 5))
    actual = estimate._estimate_distance_sums(
        points, estimate._moment_terms(points[:300])
    )
    expected = np.linalg.norm(points[:, None] - points[:300], axis=2).sum(axis=1)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("scale", [1e-20, 1, 1e20])
def test_distance_sums_match_second_order_approximation_across_scales(scale):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(300, 1, 5)) * rng.choice([1, 1000], (300, 1, 1))
    stds = rng.choice([0.01, 1, 1000], (300, 1, 1))
    cells = scale * (centres + stds * rng.normal(size=(300, 4, 5)))
    points, variances = cells[:, 0], cells.var(axis=1)
    sq_diffs = (points[:, None] - cells.mean(axis=1)) ** 2
    shrinkage = CANCELLATION_TOLERANCE * (
        points[:, None] ** 2 + (cells**2).mean(axis=1)
    )
    sq_dists = (sq_diffs + variances - shrinkage).sum(axis=2)
    corrected = (sq_dists > 0) * (
        sq_dists - (sq_diffs * variances).sum(axis=2) / sq_dists
    )
    expected = 4 * np.sqrt(np.maximum(corrected, 0)).sum(axis=1)
    moments = np.array([estimate._moment_terms(cell).sum(axis=0) for cell in cells])
    np.testing.assert_allclose(
        estimate._estimate_distance_sums(points, moments), expected, rtol=1e-9
    )


def test_moment_compression_drops_squared_indicator_columns():
    rng = np.random.default_rng(0)
    indicators = rng.choice([-0.5, 2.0], (100, 4))
    points = np.column_stack([rng.normal(size=(100, 2)), indicators, np.full(100, 3.0)])
    terms = rng.normal(size=(20, 15))
    powers, compressed_terms = estimate._compress_moment_terms(points, terms)
    assert powers.shape == (100, 10)
    np.testing.assert_allclose(
        powers @ compressed_terms.T, estimate._moment_terms(points) @ terms.T, 0, 1e-12
    )
