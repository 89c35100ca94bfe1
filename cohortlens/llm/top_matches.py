"""Exact top-k inner product search over blocks of vectors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import run_start_mask
from cohortlens.matrices import tile_slices, to_matrix

MATCH_SCHEMA = "query_id long, vec_id long, score double"
MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)
HELD_MATCHES = 500_000
RESCORE_BATCH_SIZE = 8192
# Upper bound on a matrix product's rounding error, relative to the product of the two vector norms.
ROUNDING_TOLERANCE = 1e-12


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> "Vectors":
        return cls(
            rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]).astype(np.float64)
        )


def block_matches(
    queries: Vectors, block: Vectors, k: int, min_scores: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``MATCH_DTYPE`` arrays that include each query's top ``k`` matches in the block.

    Self-matches and matches scoring below the query's entry in ``min_scores`` are excluded.
    """
    max_norm = np.linalg.norm(block.matrix, axis=1).max()
    # Keep extra candidates to allow for duplicate ids and the query's own id.
    n_candidates = min(
        k + 1 + len(block.ids) - len(np.unique(block.ids)), len(block.ids)
    )
    for tile in tile_slices(len(queries.ids)):
        query_ids = queries.ids[tile]
        query_matrix = queries.matrix[tile]
        approx_scores = query_matrix @ block.matrix.T
        tolerance = ROUNDING_TOLERANCE * max_norm * np.linalg.norm(query_matrix, axis=1)
        thresholds = (
            np.maximum(
                np.partition(approx_scores, -n_candidates)[:, -n_candidates],
                min_scores[tile],
            )
            - tolerance
        )
        candidates = np.flatnonzero(approx_scores >= thresholds[:, None])
        # Matrix product rounding varies by position. Rescore each pair so equal vectors tie exactly.
        for start in range(0, len(candidates), RESCORE_BATCH_SIZE):
            rows, columns = np.unravel_index(
                candidates[start : start + RESCORE_BATCH_SIZE], approx_scores.shape
            )
            scores = (query_matrix[rows] * block.matrix[columns]).sum(axis=1)
            matches = np.rec.fromarrays(
                [query_ids[rows], block.ids[columns], scores], dtype=MATCH_DTYPE
            )
            yield matches.compress(matches["query_id"] != matches["vec_id"])


def partition_top_k(
    search_blocks: Iterable[tuple[Vectors, Vectors]], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` over (queries, block) pairs, flushing early to bound memory.

    Once a query has ``k`` buffered matches, worse ones from later blocks are neither rescored nor
    sorted.
    """
    top_k = np.empty(0, MATCH_DTYPE)
    buffer, n_buffered, buffer_limit = [top_k], 0, 0
    for queries, block in search_blocks:
        for matches in block_matches(
            queries, block, k, _kth_best_scores(top_k, queries.ids, k)
        ):
            buffer.append(matches)
            n_buffered += len(matches)
            if n_buffered > buffer_limit:
                buffer = np.concatenate(
                    buffer
                )  # Free the chunks before the sort allocates memory.
                top_k = _select_top_k(buffer, k)
                # Reduce early to get score thresholds, then double the limit to reduce less often.
                buffer_limit = min(max(buffer_limit, 2 * len(top_k)), HELD_MATCHES)
                if len(top_k) > HELD_MATCHES // 2:
                    yield _to_record_batch(top_k)
                    top_k = np.empty(0, MATCH_DTYPE)
                buffer, n_buffered = [top_k], len(top_k)
    yield _to_record_batch(_select_top_k(np.concatenate(buffer), k))


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches with a ``rank``, breaking ties by smaller id."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` distinct matches, sorted by query id and descending score."""
    query_ranks, vector_ranks, score_ranks = map(
        _ranks, (matches["query_id"], matches["vec_id"], -matches["score"])
    )
    indices = _argsort_by_ranks(query_ranks, vector_ranks, score_ranks)
    indices = indices[
        run_start_mask(query_ranks[indices]) | run_start_mask(vector_ranks[indices])
    ]
    indices = indices[
        _argsort_by_ranks(
            query_ranks[indices], score_ranks[indices], vector_ranks[indices]
        )
    ]
    positions = np.arange(len(indices))
    query_starts = np.maximum.accumulate(
        np.where(run_start_mask(query_ranks[indices]), positions, 0)
    )
    return matches.take(indices[positions - query_starts < k])


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int32)


def _argsort_by_ranks(*ranks: np.ndarray) -> np.ndarray:
    """Argsort by several ``ranks`` in a single sort, whereas ``np.lexsort`` sorts once per key."""
    return np.argsort(
        np.ravel_multi_index(ranks, [rank.max(initial=0) + 1 for rank in ranks])
    )


def _kth_best_scores(top_k: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Return each query's ``k``-th score in a ``_select_top_k`` result, or -inf if it has fewer."""
    start, end = (
        np.searchsorted(top_k["query_id"], query_ids, side)
        for side in ("left", "right")
    )
    has_k_matches = (end > start) & (end - start == k)
    kth_scores = np.full(len(query_ids), -np.inf)
    kth_scores[has_k_matches] = top_k["score"][end[has_k_matches] - 1]
    return kth_scores


def _to_record_batch(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: matches[name] for name in MATCH_DTYPE.names})
