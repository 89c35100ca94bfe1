"""Tests for k-means initializations that share data passes, compared with separate MLlib runs."""

import numpy as np
import pytest

from cohortlens.domain import Settings
from cohortlens.models import lloyd, segments
from cohortlens.runtime import create_local_df


def test_shared_passes_match_separate_runs_with_fewer_jobs(spark, monkeypatch):
    df = spark.range(51_000).selectExpr(
        "id", "array(randn(1), 1.1 * randn(2)) AS features"
    )
    sc = spark.sparkContext
    settings = Settings(kmeans_starts=2, kmeans_iterations=8)

    def fit_and_count_jobs(job_group):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fitted = segments.fit_segmentations(df, ["id"], [2, 3], settings)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        n_jobs = len(sc.statusTracker().getJobIdsForGroup(job_group))
        return np.vstack([fitted[2].centres, fitted[3].centres]), n_jobs

    actual, n_shared_jobs = fit_and_count_jobs("shared starts")
    monkeypatch.setattr(segments, "MOST_ROWS_FOR_SEPARATE_STARTS", 51_000)
    expected, n_separate_jobs = fit_and_count_jobs("separate starts")
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert n_shared_jobs < n_separate_jobs - 2 * settings.kmeans_iterations


def test_lloyd_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centres(spark):
    df = create_local_df(
        spark, [([0.0],), ([1.0],), ([2.0],)], "features array<double>"
    )
    initial_centres = [np.array([[0.0], [2.0], [9.0]]), np.array([[5.0]])]
    runs = lloyd.run_lloyd(df.repartition(5), initial_centres, 300)
    assert [(cost, centres.ravel().tolist()) for cost, centres in runs] == [
        (0.5, [0.5, 2.0, 9.0]),
        (2.0, [1.0]),
    ]


def test_very_large_table_initializes_centres_without_mllib(spark, monkeypatch):
    monkeypatch.delattr(segments, "KMeans")
    df = spark.range(250_002).selectExpr(
        "id", "array(100d * (id % 3), id % 2) AS features"
    )
    fitted = segments.fit_segmentations(df, ["id"], [3], Settings(kmeans_starts=2))
    np.testing.assert_allclose(fitted[3].centres, [[0, 0.5], [100, 0.5], [200, 0.5]])


def test_initialization_samples_single_outlier_without_duplicate_centres(spark):
    df = spark.range(0, 6000, 1, 3).filter("id >= 2000")
    df = df.selectExpr("array(if(id = 5999, 0.7d, 0.1d), 0.3d) AS features")
    for _, centres in lloyd.run_kmeans(df, [(3, 1), (4, -2)], 0):
        assert sorted(centres.tolist()) == [[0.1, 0.3], [0.7, 0.3]]


def test_sampling_probability_is_proportional_to_squared_distance():
    blocks = [np.array([[x, 1, x * x]]) for x in (0.0, 1.0, 2.0)]
    initializations = [([np.zeros(1)], (seed,)) for seed in range(2000)]
    (candidates,) = lloyd._sample_centre_candidates(initializations, 0, blocks)
    frequencies = np.bincount([int(point[0]) for _, point in candidates]) / len(
        initializations
    )
    assert frequencies[0] == 0 and frequencies[1:] == pytest.approx(
        [0.2, 0.8], abs=0.03
    )
