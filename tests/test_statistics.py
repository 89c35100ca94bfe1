"""Tests that compare statistics and chart tables with known values, NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.domain import STUDY_VARIABLES
from cohortlens.operators import charts, ranking, statistics
from cohortlens.plans import exploration
from cohortlens.plans.enrolments_sql import ANALYTIC_TABLE
from cohortlens.plans.exploration_sql import CLICKS_OUTLIERS, SCATTER_POINTS
from cohortlens.runtime import create_local_df
from tests.support import assert_same_rows, run_sql, session_settings, collect_sorted

SKEWED = [1.0, 2.0, 3.0, 4.0, 10.0, 25.0]
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def column(spark, values):
    return create_local_df(
        spark, [("all", value) for value in values], "kind string, x double"
    )


def test_describe_interpolates_quartiles(spark):
    row = statistics.describe(column(spark, [*SKEWED, None]), ["x"]).first()
    assert row[1:] == pytest.approx((6, 7.5, 9.137833, 1, 2.25, 3.5, 8.5, 25))


@pytest.mark.parametrize(
    "values, kurtosis, skew",
    [
        (SKEWED, 3.497479, 1.887265),
        ([0.1] * 7, 0.0, 0.0),
        ([1.0, 2.0, 3.0], None, 0.0),
        ([1.0, 2.0], None, None),
    ],
)
def test_kurtosis_and_skewness_are_bias_corrected(spark, values, kurtosis, skew):
    row = statistics.shape(column(spark, values), ["x"]).first()
    assert (row.kurtosis, row.skew) == pytest.approx((kurtosis, skew))


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1, 2, 7), (2, None, 9), (3, 5, 7), (4, 4, 7)]
    df = create_local_df(spark, rows, "a int, b int, c int")
    matrix = {
        (x, y): (n, r) for x, y, n, r in statistics.correlations(df, "abc").collect()
    }
    assert matrix["a", "b"] == matrix["b", "a"] == pytest.approx((3, 0.785714))
    assert matrix["b", "c"] == (3, None)
    assert matrix["c", "c"] == (4, 1.0)


@pytest.mark.parametrize(
    "values_per_buffer", [10**6, 0], ids=["one_buffer", "many_slices"]
)
def test_quantiles_are_exact(spark, monkeypatch, values_per_buffer):
    monkeypatch.setattr(ranking, "VALUES_PER_BUFFER", values_per_buffer)
    rng = np.random.default_rng(0)
    groups = {
        "large": rng.lognormal(size=5000),
        "tied": np.r_[np.zeros(2000), rng.integers(-3, 3, 500)],
        None: rng.normal(size=701),
        "single": np.array([4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    probabilities = {"low": 0.0, "third": 1 / 3, "half": 0.5, "most": 0.99, "high": 1.0}
    with session_settings(spark, NO_PARTITION_COALESCING):
        df = create_local_df(spark, rows, "kind string, x double")
        quantiles = ranking.exact_quantiles(df, ["kind"], "x", probabilities).collect()
    actual = {row[0]: row[1:] for row in quantiles}
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, small_data):
    analytic_pdf = pd.DataFrame(run_sql(small_data, ANALYTIC_TABLE))
    estimates = exploration.approx_quartiles(spark, small_data).collect()
    assert len(estimates) == 3 * len(STUDY_VARIABLES)
    for variable, percentile, n, estimate in estimates:
        values = analytic_pdf[variable].dropna()
        assert n == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


@pytest.mark.parametrize(
    "values, bins",
    [
        (SKEWED, [(0, 1, 7, 4), (1, 7, 13, 1), (2, 13, 19, 0), (3, 19, 25, 1)]),
        ([3.0, 3.0], [(0, 2.5, 3.5, 2)]),
        ([None], []),
    ],
)
def test_histogram_includes_empty_bins_and_maximum_value(spark, values, bins):
    assert (
        collect_sorted(charts.Distribution.of(column(spark, values), "x").histogram())
        == bins
    )


def test_histogram_matches_numpy_auto_binning(spark):
    values = np.random.default_rng(1).gamma(2, 10, 3000)
    histogram_df = charts.Distribution.of(
        column(spark, values.tolist()), "x"
    ).histogram()
    counts = [row.n for row in histogram_df.orderBy("bin").collect()]
    assert counts == np.histogram(values, "auto")[0].tolist()


def test_density_is_empty_for_constant_values(spark):
    assert charts.Distribution.of(column(spark, [0.1] * 3), "x").density().isEmpty()


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark):
    with_fences_df = charts.with_fences(
        column(spark, SKEWED), "kind", ["none", "all"], "x"
    )
    assert collect_sorted(charts.box_summary(with_fences_df, "kind", "x")) == [
        ("all", 1, 6, 2.25, 3.5, 8.5, 1.0, 10.0, 1)
    ]
    assert collect_sorted(charts.box_outliers(with_fences_df, [], "x")) == [
        (25.0, "high", 17.875)
    ]


def test_report_writes_outliers_and_scatter_points(spark, tiny_data, tmp_path):
    exploration.exploration_report(spark, tiny_data, str(tmp_path))
    for name, sql in {
        "click_outliers": CLICKS_OUTLIERS,
        "scatter_points": SCATTER_POINTS,
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(tiny_data, sql)
        )
