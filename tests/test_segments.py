"""Tests for silhouette estimates against a brute-force reference, and for k-means invariants."""

import numpy as np
import pandas as pd
import pytest
from cohortlens.models.segments import fit_segmentations
from cohortlens.operators import silhouette
from cohortlens.plans.enrolments_sql import ANALYTIC_TABLE
from cohortlens.plans.features_sql import SCALED_FEATURES
from cohortlens.runtime import create_local_df
from cohortlens.schema import ENROLMENT_KEY
from tests.support import brute_force_silhouettes, run_sql


def estimate_silhouette(df):
    return silhouette.estimated_silhouette(df, ["id"], ["label"])


def make_labelled_points(spark, points, labels):
    rows = zip(
        range(len(points)),
        np.asarray(points, float).tolist(),
        np.asarray(labels).tolist(),
    )
    return create_local_df(spark, rows, "id int, features array<double>, label int")


def mean_silhouette_by_label(points, labels) -> dict[int, float]:
    return (
        pd.Series(brute_force_silhouettes(points, labels))
        .groupby(labels)
        .mean()
        .to_dict()
    )


def collect_silhouettes_by_label(silhouette_df) -> dict[int, float]:
    return {row.label: row.silhouette for row in silhouette_df.collect()}


@pytest.fixture(scope="module")
def awkward_points():
    """Build overlapping clusters with many duplicates, an extreme outlier and a singleton cluster."""
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 6000, p=[0.7, 0.29, 0.01])
    points = rng.standard_t(3, size=(6000, 6)) + labels[:, None]
    points[:2000], points[2000], labels[2001] = points[0], 1e4, 7
    return points, labels, mean_silhouette_by_label(points, labels)


@pytest.fixture(scope="module")
def vectors(small_data):
    return pd.DataFrame(run_sql(small_data, SCALED_FEATURES))


def test_silhouette_estimate_is_robust_to_outliers_and_duplicates(
    spark, awkward_points
):
    points, labels, expected = awkward_points
    actual = collect_silhouettes_by_label(
        estimate_silhouette(make_labelled_points(spark, points, labels))
    )
    assert actual == pytest.approx(expected, abs=0.005)


def test_duplicate_vectors_share_segment_even_if_others_are_empty(spark):
    df = make_labelled_points(spark, [[1, 1]] * 5 + [[4, 5]], [0] * 6)
    assignments = (
        fit_segmentations(df, ["id"], [3])[3].assign(df).orderBy("id").collect()
    )
    assert [(row.segment, row.distance) for row in assignments] == [(0, 0.0)] * 5 + [
        (1, 0.0)
    ]
