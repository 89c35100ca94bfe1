"""Lloyd's algorithm for multiple k-means runs that share one pass over the data per iteration."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from cohortlens.matrices import CANCELLATION_TOLERANCE, squared_norms, to_matrix
from cohortlens.runtime import PICKLED_STORAGE_LEVEL

# A run has converged when no centre moves further than this.
CONVERGENCE_TOLERANCE = 1e-6
# Small enough that a block's distances to all centres fit in the CPU cache.
ROWS_PER_BLOCK = 2_000


def run_lloyd(
    rows: DataFrame, starts: Sequence[np.ndarray], max_iterations: int
) -> list[tuple[float, np.ndarray]]:
    """Cluster ``features`` from each set of initial centres in ``starts``.

    Returns the last iteration's cost and the final centres of each run. As in MLlib, ties go to
    the centre with the lowest index and an empty cluster keeps its previous centre.
    """
    with _cached_matrices(rows) as blocks:
        return _run_iterations(blocks, starts, max_iterations)


def run_kmeans(
    rows: DataFrame, starts: Sequence[tuple[int, int]], max_iterations: int
) -> list[tuple[float, np.ndarray]]:
    """Like ``run_lloyd``, but with k-means++ initialisation for each ``(k, seed)`` in ``starts``."""
    with _cached_matrices(rows) as blocks:
        return _run_iterations(blocks, _init_centres(blocks, starts), max_iterations)


def _init_centres(packs: RDD, starts: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Choose initial centres with k-means++.

    Each pass adds one centre per run, unless every row already equals one of that run's centres.
    """
    centres = [[] for _ in starts]
    for step in range(max(k for k, _ in starts)):
        pending_runs = [
            (run_centres, (seed % 2**64, k, step))
            for run_centres, (k, seed) in zip(centres, starts)
            if step < k
        ]
        by_partition = packs.mapPartitionsWithIndex(
            partial(_sample_centre_candidates, pending_runs)
        ).collect()
        for (run_centres, _), candidates in zip(pending_runs, zip(*by_partition)):
            priority, point = max(candidates, key=itemgetter(0))
            if priority > 0:
                run_centres.append(point)
    return [np.array(run_centres) for run_centres in centres]


def _sample_centre_candidates(
    starts: Sequence[tuple[list, tuple]], partition: int, packs: Iterable[np.ndarray]
) -> Iterator[list[tuple]]:
    """Yield the partition's highest-priority ``(priority, point)`` candidate for each run.

    Uses weighted reservoir sampling: a row's priority is its squared distance to the nearest centre
    divided by an exponential variate, so its selection probability is proportional to that squared
    distance.
    """
    rngs = [np.random.default_rng((*seed, partition)) for _, seed in starts]
    best_candidates = [(0.0, None)] * len(starts)
    for block in packs:
        for run, ((centres, _), rng) in enumerate(zip(starts, rngs)):
            priorities = 1 / rng.standard_exponential(len(block))
            if centres:
                sq_distances = (_distance_terms(np.array(centres)) @ block.T).min(
                    axis=0
                )
                priorities *= sq_distances * (
                    sq_distances > CANCELLATION_TOLERANCE * block[:, -1]
                )
            if priorities.max() > best_candidates[run][0]:
                best_candidates[run] = (
                    priorities.max(),
                    block[priorities.argmax(), :-2].copy(),
                )
    yield best_candidates


def _run_iterations(
    packs: RDD, starts: Sequence[np.ndarray], max_iterations: int
) -> list[tuple[float, np.ndarray]]:
    centres, costs, active_runs = (
        list(starts),
        [0.0] * len(starts),
        list(range(len(starts))),
    )
    for _ in range(max_iterations):
        if not active_runs:
            break
        active_centres = [centres[run] for run in active_runs]
        # Sum in partition order so that floating-point rounding is reproducible.
        totals = sum(
            packs.mapPartitions(partial(_sum_by_cluster, active_centres)).collect()
        )
        by_run, active_runs = (
            zip(
                active_runs,
                active_centres,
                np.split(totals, _split_indices(active_centres)),
            ),
            [],
        )
        for run, old_centres, run_totals in by_run:
            sums = run_totals[:, :-2]
            counts = run_totals[:, -2:-1]
            costs[run] = float(np.vdot(_distance_terms(old_centres), run_totals))
            centres[run] = np.divide(
                sums, counts, out=old_centres.copy(), where=counts > 0
            )
            if (
                squared_norms(centres[run] - old_centres).max()
                > CONVERGENCE_TOLERANCE**2
            ):
                active_runs.append(run)
    return list(zip(costs, centres))


@contextmanager
def _cached_matrices(rows: DataFrame) -> Iterator[RDD]:
    """Yield a cached RDD of matrix blocks with augmented rows ``[*features, 1, squared_norm]``."""

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), ROWS_PER_BLOCK):
                points = to_matrix(batch["features"][offset : offset + ROWS_PER_BLOCK])
                block = np.column_stack(
                    [points, np.ones(len(points)), squared_norms(points)]
                )
                yield pa.record_batch(
                    {"pack": [block.tobytes()], "n_rows": [len(block)]}
                )

    serialised_df = rows.select("features").mapInArrow(
        serialise_blocks, "pack binary, n_rows bigint"
    )
    blocks = serialised_df.rdd.map(
        lambda row: np.frombuffer(row.pack).reshape(row.n_rows, -1)
    )
    try:
        yield blocks.persist(PICKLED_STORAGE_LEVEL)
    finally:
        blocks.unpersist()


def _sum_by_cluster(
    starts: Sequence[np.ndarray], packs: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Sum the augmented rows by nearest centre, separately for each run."""
    terms = _distance_terms(np.vstack(starts))
    split_indices = _split_indices(starts)
    totals = np.zeros_like(terms)
    for block in packs:
        sq_distances = terms @ block.T
        assignments = np.vstack(
            [
                _argmin_mask(run_distances)
                for run_distances in np.split(sq_distances, split_indices)
            ]
        )
        totals += assignments @ block
    yield totals


def _argmin_mask(sq_distances: np.ndarray) -> np.ndarray:
    is_min = sq_distances == sq_distances.min(axis=0)
    if np.count_nonzero(is_min) > sq_distances.shape[1]:
        is_min &= is_min.cumsum(axis=0) == 1
    return is_min


def _distance_terms(centres: np.ndarray) -> np.ndarray:
    """Return per-centre terms whose dot product with an augmented row is the squared distance."""
    return np.column_stack(
        [-2 * centres, squared_norms(centres), np.ones(len(centres))]
    )


def _split_indices(starts: Sequence[np.ndarray]) -> np.ndarray:
    return np.cumsum([len(centres) for centres in starts])[:-1]
