"""Linear-time silhouette estimation that uses every row as both a query and a reference point.

The first pass summarises each group as a bounded number of compact cells, keeping only their size,
mean and variances. The second pass scores every row against the cells. The input rows are never
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.matrices import (
    CANCELLATION_TOLERANCE,
    tile_slices,
    squared_norms,
    to_lists,
    to_matrix,
)
from cohortlens.operators.silhouette.groups import (
    MAX_GROUPS,
    TOTALS_SCHEMA,
    Groups,
    memberships,
)

# A cell holds a group's rows that share a nearest anchor and a shell (a log2 distance bucket).
# An outlier therefore never inflates the variances of ordinary rows.
ANCHORS_PER_GROUP = 256
SHELLS_PER_ANCHOR = 24
INNERMOST_SHELL = 1 / 8


def estimated_silhouette(
    df: DataFrame,
    key: Sequence[str],
    labelings: Sequence[str],
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Estimate each group's mean silhouette, typically within 0.001 on standardised features."""
    groups = Groups.of(df, labelings, max_groups)
    sc = df.sparkSession.sparkContext
    vectors = df.select("features", *labelings)
    anchors = sc.broadcast(_sample_anchors(df, key, labelings, groups))
    cells = sc.broadcast(_compute_cell_moments(vectors, groups, anchors))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"])
            sums = [
                _estimate_distance_sums(points, group_cells)
                for group_cells in cells.value
            ]
            yield groups.score_totals(batch, np.column_stack(sums))

    return groups.mean_scores(vectors.mapInArrow(score_batches, TOTALS_SCHEMA))


def _sample_anchors(
    df: DataFrame, key: Sequence[str], labelings: Sequence[str], groups: Groups
) -> list[np.ndarray]:
    """Sample each group's cell anchors by key hash. Small groups use all rows, so are exact."""
    hashed_df = df.withColumn("lot", F.xxhash64(*key) / 2.0**64 + 0.5)
    sampled_rows = (
        memberships(hashed_df, labelings, keep=["features", "lot"])
        .join(F.broadcast(groups.table(df.sparkSession)), ["labeling", "label"])
        .select("group", "features", (F.col("lot") * F.col("n_rows")).alias("turn"))
        .where(F.col("turn") <= ANCHORS_PER_GROUP)
        .orderBy("turn")
        .take(2 * ANCHORS_PER_GROUP * len(groups))
    )
    return _group_vectors([(row.group, row.features) for row in sampled_rows], groups)


def _compute_cell_moments(
    vectors: DataFrame, groups: Groups, anchors: Broadcast
) -> list[np.ndarray]:
    """Return a matrix per group, with one row of summed ``_moment_terms`` for each cell."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(pd.DataFrame)
        for batch in batches:
            all_points = to_matrix(batch["features"])
            is_member = groups.membership(batch)
            for group, centres in enumerate(anchors.value):
                points = all_points[is_member[:, group]]
                cell_sums = (
                    pd.DataFrame(_moment_terms(points))
                    .groupby(_assign_cells(points, centres))
                    .sum()
                )
                totals[group] = cell_sums.add(totals[group], fill_value=0)
        for group, total in totals.items():
            cell_ids = total.index.to_numpy(int)
            moments = to_lists(total.to_numpy(float))
            yield pa.record_batch(
                {
                    "group": np.full_like(cell_ids, group),
                    "cell": cell_ids,
                    "powers": moments,
                }
            )

    cell_rows = (
        vectors.mapInArrow(
            aggregate_partition, "group bigint, cell bigint, powers array<double>"
        )
        .groupBy("group", "cell")
        .agg(Summarizer.sum(array_to_vector("powers")))
        .collect()
    )
    return _group_vectors(
        [(group, moments.toArray()) for group, _, moments in sorted(cell_rows)], groups
    )


def _assign_cells(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    norms = squared_norms(anchors)
    nearest = np.empty(len(points), int)
    for rows in tile_slices(len(points)):
        nearest[rows] = np.argmin(norms - 2 * points[rows] @ anchors.T, axis=1)
    distances = np.linalg.norm(points - anchors[nearest], axis=1)
    shell = np.log2(np.maximum(distances / INNERMOST_SHELL, 1)).astype(int)
    return nearest * SHELLS_PER_ANCHOR + np.minimum(shell, SHELLS_PER_ANCHOR - 1)


def _estimate_distance_sums(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Estimate the sum of distances from each point to the rows summarised by ``cells``.

    A cell's moments give the exact mean m and approximate variance v of the squared distances to
    its rows. To second order, the mean distance is sqrt(m - v / (4m)).
    """
    sizes = cells[:, 0]
    means, mean_squares = np.hsplit(cells[:, 1:] / sizes[:, None], 2)
    variances = np.maximum(mean_squares - means**2, 0)
    norms = mean_squares.sum(1)
    has_variance = variances.any(axis=1)
    # m and v are linear in a point's moment terms. Shrink norms so equal vectors give exactly 0.
    shrinkage = 1 - CANCELLATION_TOLERANCE
    m_coefs = np.column_stack(
        [shrinkage * norms, -2 * means, np.full_like(norms, shrinkage)]
    )
    v_coefs = np.column_stack(
        [(means**2 * variances).sum(1), -2 * means * variances, variances]
    )
    m_terms = np.column_stack([np.ones(len(points)), points, squared_norms(points)])
    v_terms, v_coefs = _compress_moment_terms(points, v_coefs[has_variance])
    corrected_sums = _sum_corrected_roots(
        sizes[has_variance], m_terms, m_coefs[has_variance], v_terms, v_coefs
    )
    return corrected_sums + _sum_corrected_roots(
        sizes[~has_variance], m_terms, m_coefs[~has_variance]
    )


def _compress_moment_terms(
    points: np.ndarray, coefs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the points' ``_moment_terms`` and ``coefs`` to fewer columns with the same product.

    If a feature x takes only the values a and b, like an indicator, its square is (a + b) x - a b.
    """
    low, high = points.min(axis=0), points.max(axis=0)
    is_binary = ((points == low) | (points == high)).all(axis=0)
    intercept, linear, quadratic = np.hsplit(coefs, [1, 1 + len(low)])
    intercept = intercept[:, 0] - quadratic @ (is_binary * low * high)
    linear = linear + quadratic * is_binary * (low + high)
    return (
        np.column_stack([np.ones(len(points)), points, points[:, ~is_binary] ** 2]),
        np.column_stack([intercept, linear, quadratic[:, ~is_binary]]),
    )


def _sum_corrected_roots(
    sizes: np.ndarray,
    m_terms: np.ndarray,
    m_coefs: np.ndarray,
    v_terms: np.ndarray | None = None,
    v_coefs: np.ndarray | None = None,
) -> np.ndarray:
    """Sum sqrt(m - v / (4m)) per point, weighted by cell ``sizes``. Without ``v_coefs``, v is 0."""
    sums = np.zeros(len(m_terms))
    for columns in tile_slices(len(sizes)):
        for rows in tile_slices(len(m_terms)):
            m = m_terms[rows] @ m_coefs[columns].T
            if v_coefs is not None:
                quarter_v = v_terms[rows] @ v_coefs[columns].T
                m -= np.divide(
                    quarter_v, m, out=quarter_v, where=True if m.min() > 0 else m > 0
                )
            if m.min() < 0:
                np.maximum(m, 0, out=m)
            sums[rows] += np.sqrt(m, out=m) @ sizes[columns]
    return sums


def _moment_terms(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), points, points**2])


def _group_vectors(
    entries: list[tuple[int, Sequence[float]]], groups: Groups
) -> list[np.ndarray]:
    vectors_by_group = [[] for _ in range(len(groups))]
    for group, vector in entries:
        vectors_by_group[group].append(vector)
    return [np.array(vectors) for vectors in vectors_by_group]
