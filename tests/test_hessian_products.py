"""Tests comparing the batched Hessian computation with a direct calculation."""

import numpy as np
import pytest

from cohortlens.models import solvers


@pytest.mark.parametrize(
    "n_rows", [1, solvers.ROWS_PER_PRODUCT, 2 * solvers.ROWS_PER_PRODUCT + 7]
)
def test_weighted_gram_matrices_match_einsum_across_batch_boundaries(n_rows):
    rng = np.random.default_rng(0)
    blocks = rng.normal(size=(2, n_rows, 5))
    weights = rng.normal(size=(3, n_rows))
    expected = np.einsum("wr,bri,brj->wbij", weights, blocks, blocks)
    np.testing.assert_allclose(
        solvers._weighted_gram_matrices(blocks, weights), expected, 0, 1e-10
    )
