import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import neighbours
from cohortlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from cohortlens.llm.neighbours import IndexSettings, nearest_neighbours
from tests.llm.support import NO_BROADCAST, make_documents
from tests.support import session_settings

SCHEMA = "vec_id long, embedding array<float>"


def random_unit_vectors(n, dimension):
    points = np.random.default_rng(n).normal(size=(n, dimension))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def validate_and_compute_recall(matches, matrix, query_ids, k):
    """Validate each query's ranks and scores, then return recall@k against brute force."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        ranking = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        query_matches = sorted(row[1:] for row in matches if row.query_id == query_id)
        ids = {vec_id for _, vec_id, _ in query_matches}
        assert len(ids) == k
        assert query_matches == [
            (r, n, scores[n])
            for r, n in enumerate(filter(ids.__contains__, ranking), 1)
        ]
        hits += len(ids & set(ranking[:k]))
    return hits / k / len(query_ids)


@pytest.mark.parametrize("shape", ["clusters", "uneven lengths", "hot vector"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    matrix = random_unit_vectors(3000, 16)
    if shape == "clusters":
        matrix = 0.3 * matrix + random_unit_vectors(30, 16)[rng.integers(30, size=3000)]
    elif shape == "uneven lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    else:
        matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32)
    df = make_documents(spark, enumerate(matrix.tolist()), SCHEMA)
    queries_df = df.filter("vec_id % 10 = 0")
    settings = IndexSettings(
        list_size=40, sample_size=2000, segment_size=200, trial_queries=100
    )
    index = neighbours.build_index(df, settings)
    matches_df = neighbours.search(index, queries_df, 10).checkpoint()
    recall = validate_and_compute_recall(
        matches_df.collect(), matrix, range(0, 3000, 10), 10
    )
    assert recall >= 0.9
    assert neighbours.measure_recall(
        index, queries_df, matches_df, 10
    ) == pytest.approx(recall, abs=0.03)
    assert index.n_own.sum() == len(matrix)


def test_large_duplicate_group_is_searched_exactly_in_bounded_tiles(spark):
    matrix = random_unit_vectors(3000, 16).astype(np.float32)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = make_documents(spark, [*rows, *[rows[3]] * 20], SCHEMA)
    queries_df = df.filter("vec_id % 3 = 0").select("vec_id", "embedding").distinct()
    index = neighbours.build_index(
        df, IndexSettings(segment_size=50, query_group_size=100)
    )
    with session_settings(spark, NO_BROADCAST):
        matches = neighbours.search(index, queries_df, 10, ratio=1.0).collect()
    assert validate_and_compute_recall(matches, matrix, range(0, 3000, 3), 10) == 1

    tiles_df = neighbours.build_search_tiles(index, queries_df, 10, ratio=1.0)
    is_query = F.col("asks")
    duplicates_df = tiles_df.filter(~is_query & (F.col("vec_id") % 3 == 0))
    assert {row.vec_id for row in duplicates_df.collect()} == set(range(0, 33, 3))
    tile_counts = (
        tiles_df.groupBy("key")
        .agg(F.count_if(~is_query), F.count_if(is_query))
        .collect()
    )
    assert all(
        n_indexed <= 2 * 50 and n_queries <= 2 * 100
        for _, n_indexed, n_queries in tile_counts
    )


def test_posting_lists_are_balanced_and_graph_search_avoids_full_scan():
    points = random_unit_vectors(20_000, 6)
    graph = CentroidGraph(fit_balanced_centroids(points, 1000))
    list_ids = graph.postings(points, 8, 1.2)
    assert np.bincount(list_ids[:, 0]).max() <= 2 * 20
    assert 1.1 < (list_ids >= 0).sum(axis=1).mean() < 4
    distances = graph.search(points[:200], 1.2, 8)
    assert (distances.argmin(axis=1) == list_ids[:200, 0]).all()
    assert np.isfinite(distances).mean() < 0.4


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 5000,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 1.0]),
    ]
    df = make_documents(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    matches_df = nearest_neighbours(
        df, df.filter("vec_id NOT IN (3, 4) OR vec_id IS NULL"), 20
    )
    assert sorted(matches_df.collect()) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(2, 1, 3, 4.0), (2, 2, 1, 2.0), (2, 3, 4, -2.0)],
    ]


def test_null_and_duplicate_rows_do_not_affect_matches_across_posting_lists(spark):
    matrix = random_unit_vectors(600, 8).astype(np.float32)
    rows = list(enumerate(matrix.tolist()))
    invalid_rows = [(None, [9.0] * 8), (1, None), (2, []), (3, [9.0] * 7 + [None])]
    df = make_documents(spark, [*rows, *rows[::2], *invalid_rows], SCHEMA)
    index = neighbours.build_index(df, IndexSettings(list_size=20))
    matches = neighbours.search(
        index, df.filter("vec_id < 30"), 5, ratio=1000.0
    ).collect()
    assert validate_and_compute_recall(matches, matrix, range(30), 5) == 1


def test_returns_empty_result_when_no_neighbours_exist(spark):
    single_row_df = make_documents(spark, [(1, [1.0])], SCHEMA)
    empty_df = make_documents(spark, [], SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        matches_df = nearest_neighbours(vectors_df, queries_df, 3)
        assert (matches_df.columns, matches_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )
