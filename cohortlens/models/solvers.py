"""Linear and logistic regression solvers that work from aggregated statistics.

MLlib's logistic regression is avoided because it scales each feature by its standard deviation in
the training set. One outlier in the test set, such as a stuck click counter, makes that deviation
tiny; the optimiser then stops and silently returns all-zero coefficients. Newton's method is
scale-invariant and needs only about ten passes over the data.

Solvers access the data only through an ``Aggregator``, which sums a small matrix over the rows.
They store only the diagonal blocks of the Hessian, so memory is linear in the number of features.
These blocks precondition a conjugate gradient solver, which takes one pass per Hessian-vector
product.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from cohortlens.matrices import to_lists, to_matrix

# A statistic maps a batch's design matrix (intercept column first) and labels to a matrix.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]
Aggregator = Callable[[Statistic], np.ndarray]

FEATURES_PER_BLOCK = 128
# Computing the Hessian reads each row once per class pair, so use chunks that fit in the CPU cache.
ROWS_PER_PRODUCT = 512
# Newton's method stops when the next step would lower the objective by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-12
# Conjugate gradient tolerances, relative to the initial error. Newton steps can be inexact.
ROUGHLY, PRECISELY = 1e-4, 1e-18
# Relative variation below this is rounding noise: the feature is constant or collinear with others.
NOISE_TOLERANCE = 1e-12


def make_distributed_aggregator(rows: DataFrame) -> Aggregator:
    """Build an aggregator over ``features`` and ``y_true`` of a materialised DataFrame.

    Only the per-partition sums are shuffled.
    """
    rows = rows.select("features", "y_true")
    vector_sum = Summarizer.sum(array_to_vector("line"))

    def aggregate(statistic: Statistic) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrix = sum(make_local_aggregator(batch)(statistic) for batch in batches)
            if np.ndim(matrix):
                yield pa.record_batch(
                    {"number": np.arange(len(matrix)), "line": to_lists(matrix)}
                )

        partial_sums_df = rows.mapInArrow(
            sum_partition, "number bigint, line array<double>"
        )
        summed_rows = sorted(
            partial_sums_df.groupBy("number").agg(vector_sum).collect()
        )
        return np.array([vector.toArray() for _, vector in summed_rows])

    return aggregate


def make_local_aggregator(rows: pa.Table | pa.RecordBatch) -> Aggregator:
    """Build an aggregator over ``features`` and ``y_true`` of in-memory Arrow data."""
    x = np.column_stack([np.ones(len(rows)), to_matrix(rows["features"])])
    return lambda statistic: statistic(x, rows["y_true"].to_numpy())


def fit_least_squares(total: Aggregator, n_features: int) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the coefficients.

    Constant features get a coefficient of 0, and collinear features share their effect.
    """
    (sums,) = total(lambda x, y: np.column_stack([x, y]).sum(axis=0, keepdims=True))
    n_rows = sums[0]
    means = sums[1:-1] / sums[0]
    y_mean = sums[-1] / sums[0]
    blocks = _BlockLayout(1, n_features)

    def compute_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        centred = x[:, 1:] - means
        gram_matrices = (block.T @ block for block in blocks.columns(centred))
        return (
            np.vstack([blocks.split((y - y_mean) @ centred), *gram_matrices]) / n_rows
        )

    xy_covariances, covariances = blocks.unstack(total(compute_moments))
    std = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    scale = np.where(
        std > NOISE_TOLERANCE * np.maximum(np.abs(blocks.split(means)), 1), std, np.inf
    )

    def correlation_matvec(vector: np.ndarray) -> np.ndarray:
        product = total(partial(_covariance_matvec, means, blocks.join(vector / scale)))
        return blocks.split(product) / n_rows / scale

    inverses = np.linalg.pinv(
        covariances / scale[:, None] / scale[..., None], NOISE_TOLERANCE, True
    )
    solution = _solve_conjugate_gradient(
        correlation_matvec, xy_covariances / scale, inverses, PRECISELY
    )
    (coefficients,) = blocks.join(solution / scale)
    return np.r_[y_mean - coefficients @ means, coefficients]


def logistic_regression(
    total: Aggregator,
    n_features: int,
    max_iterations: int,
    n_classes: int = 2,
    multinomial: bool = False,
) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method.

    Minimises the summed log loss plus half the sum of squared coefficients. Intercepts are not
    penalised.

    Returns one row of intercept and coefficients per class, indexed from 0. Unless the model is
    ``multinomial``, the first class is the reference class and its row is fixed at 0.
    """
    weights = np.zeros((n_classes, n_features + 1))
    free = slice(0 if multinomial else 1, None)
    blocks = _BlockLayout(*weights[free].shape)
    is_intercept = blocks.split(
        np.resize(np.arange(n_features + 1) == 0, weights[free].shape)
    )
    penalty_hessian = np.eye(is_intercept.shape[1]) * ~is_intercept[:, None]
    # Multinomial intercepts are only identifiable up to a common shift, so constrain that direction.
    penalty_hessian += multinomial * is_intercept[:, None] * is_intercept[..., None]

    def hessian_matvec(current_weights: np.ndarray, vector: np.ndarray) -> np.ndarray:
        product = total(
            partial(
                _log_loss_hessian_matvec, current_weights, free, blocks.join(vector)
            )
        )
        return blocks.split(product) + _batched_matvec(penalty_hessian, vector)

    best_objective = np.inf
    step = np.zeros_like(weights)
    for _ in range(max_iterations):
        trial_weights = weights - step
        sums = total(partial(_log_loss_terms, trial_weights, free, blocks))
        penalised_weights = blocks.split(trial_weights[free]) * ~is_intercept
        objective = sums[0, 0] + np.vdot(penalised_weights, penalised_weights) / 2
        if objective > best_objective * (1 + CONVERGENCE_TOLERANCE):
            step /= 2
            continue
        loss_gradient, hessians = blocks.unstack(sums[1:])
        weights = trial_weights
        best_objective = objective
        gradient = loss_gradient + penalised_weights
        inverses = np.linalg.inv(hessians + penalty_hessian)
        solution = _solve_conjugate_gradient(
            partial(hessian_matvec, weights), gradient, inverses, ROUGHLY
        )
        step[free] = blocks.join(solution)
        if np.vdot(gradient, solution) < CONVERGENCE_TOLERANCE * objective:
            return weights - step
    raise ArithmeticError(
        f"logistic regression did not converge in {max_iterations} iterations"
    )


class _BlockLayout:
    """Splits a classes-by-features matrix into equal-width feature blocks that span all classes."""

    def __init__(self, n_classes: int, n_features: int):
        self.n_classes = n_classes
        self.n_features = n_features
        self.count = math.ceil(n_features / FEATURES_PER_BLOCK)
        self.width = math.ceil(n_features / self.count)

    def columns(self, matrix: np.ndarray) -> np.ndarray:
        """Split ``matrix`` into column blocks, zero-padding the last one."""
        padded = np.pad(
            matrix, ((0, 0), (0, self.count * self.width - self.n_features))
        )
        return padded.reshape(len(matrix), self.count, self.width).swapaxes(0, 1)

    def split(self, weights: np.ndarray) -> np.ndarray:
        return self.columns(np.atleast_2d(weights)).reshape(self.count, -1)

    def join(self, vector: np.ndarray) -> np.ndarray:
        by_class = vector.reshape(self.count, self.n_classes, self.width).swapaxes(0, 1)
        return by_class.reshape(self.n_classes, -1)[:, : self.n_features]

    def unstack(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``rows`` into the leading block vector and one square matrix per block."""
        return rows[: self.count], rows[self.count :].reshape(
            self.count, rows.shape[1], -1
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    block_inverses: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a linear system with the block-Jacobi preconditioned conjugate gradient method.

    With a single block the preconditioner is exact, so no pass over the data is needed.
    """
    direction = _batched_matvec(block_inverses, target)
    if len(block_inverses) == 1:
        return direction
    solution, residual = np.zeros_like(target), target
    error = initial_error = np.vdot(residual, direction)
    for _ in range(target.size):
        if error <= tolerance * initial_error:
            return solution
        product = matvec(direction)
        step_size = error / np.vdot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = _batched_matvec(block_inverses, residual)
        error, previous_error = np.vdot(residual, preconditioned_residual), error
        direction = preconditioned_residual + error / previous_error * direction
    raise ArithmeticError("conjugate gradients did not converge")


def _batched_matvec(matrices: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (matrices @ vector[..., None])[..., 0]


def _log_probabilities(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    margins = x @ weights.T
    return margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)


def _log_loss_terms(
    weights: np.ndarray, free: slice, blocks: _BlockLayout, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Stack the log loss (first row), its gradient and its Hessian blocks into one matrix."""
    log_probs = _log_probabilities(weights, x)
    y_one_hot = y[:, None] == np.arange(len(weights))
    probs = np.exp(log_probs[:, free])
    hessians = np.zeros((blocks.count, *(blocks.n_classes, blocks.width) * 2))
    class_pairs = list(combinations_with_replacement(range(blocks.n_classes), 2))
    curvatures = np.array(
        [probs[:, a] * ((a == b) - probs[:, b]) for a, b in class_pairs]
    )
    for (a, b), gram_matrices in zip(
        class_pairs, _weighted_gram_matrices(blocks.columns(x), curvatures)
    ):
        hessians[:, a, :, b] = hessians[:, b, :, a] = gram_matrices
    gradient = blocks.split((probs - y_one_hot[:, free]).T @ x)
    loss = np.full_like(gradient[:1], -log_probs[y_one_hot].sum())
    return np.vstack([loss, gradient, hessians.reshape(-1, gradient.shape[1])])


def _weighted_gram_matrices(
    feature_blocks: np.ndarray, weight_vectors: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ diag(w) @ X`` for each row-weight vector ``w`` and feature block ``X``."""
    n_blocks, n_rows, width = feature_blocks.shape
    gram_matrices = np.zeros((len(weight_vectors), n_blocks, width, width))
    for block_index, block in enumerate(feature_blocks):
        for offset in range(0, n_rows, ROWS_PER_PRODUCT):
            chunk = slice(offset, offset + ROWS_PER_PRODUCT)
            transposed = block[chunk].T.copy()
            for gram, row_weights in zip(gram_matrices[:, block_index], weight_vectors):
                gram += transposed * row_weights[chunk] @ block[chunk]
    return gram_matrices


def _log_loss_hessian_matvec(
    weights: np.ndarray, free: slice, vector: np.ndarray, x: np.ndarray, _: np.ndarray
) -> np.ndarray:
    probs = np.exp(_log_probabilities(weights, x)[:, free])
    margin_deltas = x @ vector.T
    return (
        probs * (margin_deltas - (probs * margin_deltas).sum(axis=1, keepdims=True))
    ).T @ x


def _covariance_matvec(
    means: np.ndarray, vector: np.ndarray, x: np.ndarray, _: np.ndarray
) -> np.ndarray:
    centred = x[:, 1:] - means
    return vector @ centred.T @ centred
