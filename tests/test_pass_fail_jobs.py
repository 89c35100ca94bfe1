"""Tests for the logistic pass/fail jobs: batch scoring, early cutoffs and per-module models."""

import numpy as np
import pandas as pd
import pytest

from cohortlens import schema
from cohortlens.plans import pass_fail, predictions, scoring
from cohortlens.plans.enrolments_sql import ACTIVITY_ROLLUP
from cohortlens.plans.features_sql import SCALED_FEATURES
from cohortlens.schema import ENROLMENT_KEY
from tests import odd_tables
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    fit_reference_logistic,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def predicted(spark, small_data) -> pd.DataFrame:
    """Return the features, split and prediction for each enrolment."""
    df = predictions.logistic_pass_fail(spark, small_data).toPandas()
    return df.merge(
        pd.DataFrame(run_sql(small_data, SCALED_FEATURES)), on=ENROLMENT_KEY
    )


def reference_probabilities(df: pd.DataFrame) -> np.ndarray:
    is_train = (df.split == "train").to_numpy()
    return fit_reference_logistic(
        np.stack(df.features), df.y_true.to_numpy(), is_train, True
    )[1][:, 1]


def test_predictions_match_reference_solution(predicted):
    np.testing.assert_allclose(
        predicted.probability, reference_probabilities(predicted), atol=1e-3
    )
    assert (predicted.y_pred == (predicted.probability > 0.5)).all()


def test_models_are_fitted_and_evaluated_per_module(
    spark, small_data, predicted, tmp_path
):
    metrics = pass_fail.module_pass_fail_models(
        spark, small_data, str(tmp_path)
    ).collect()
    assert len(metrics) == predicted.code_module.nunique()
    for row in metrics:
        module_df = predicted[predicted.code_module == row.code_module]
        is_correct = ((reference_probabilities(module_df) > 0.5) == module_df.y_true)[
            module_df.split == "test"
        ]
        assert (row.n_rows, row.n_passed, row.n_test) == (
            len(module_df),
            module_df.y_true.sum(),
            len(is_correct),
        )
        assert row.accuracy == pytest.approx(is_correct.mean())
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert (
        predictions_df.select(ENROLMENT_KEY).distinct().count()
        == (predicted.split == "test").sum()
    )


def test_stored_model_scores_unlabelled_rows_without_refitting(
    spark, odd_data, tmp_path, monkeypatch
):
    scores_df = scoring.batch_scoring(spark, odd_data, str(tmp_path / "first"))
    assert scores_df.where("probability BETWEEN 0 AND 1").count() == len(
        odd_tables.ENROLMENTS
    )
    expected_df = predictions.logistic_pass_fail(spark, odd_data).drop(
        "split", "y_true"
    )
    assert_same_rows(scores_df.where("labelled").drop("labelled"), expected_df)

    unlabelled = [row for row in odd_tables.ENROLMENTS if row[-1] in (None, "pass")]
    data_dir = write_tables(
        tmp_path / "data", {**EDGE_CASE_TABLES, schema.ENROLMENTS: unlabelled}
    )
    monkeypatch.delattr(scoring.LinearModel, "fit")
    rescored_df = scoring.batch_scoring(
        spark, data_dir, model_dir=str(tmp_path / "first" / "model")
    )
    assert_same_rows(rescored_df, scores_df.where("NOT labelled"))


def test_early_models_exclude_clicks_after_cutoff(spark, small_data, tmp_path):
    metrics = pass_fail.early_pass_fail(spark, small_data, str(tmp_path)).collect()
    activity_df = spark.read.parquet(str(tmp_path / "activity"))
    predictions_df = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    assert set(predictions_df.groupby(ENROLMENT_KEY).size()) == {len(metrics)} == {3}
    for row in metrics:
        cutoff_sql = (
            f"SELECT * FROM main.student_vle WHERE date_interaction <= {row.cutoff_day}"
        )
        expected = run_sql(
            small_data, f"WITH student_vle AS ({cutoff_sql}) {ACTIVITY_ROLLUP}"
        )
        actual_df = activity_df.where(activity_df.cutoff_day == row.cutoff_day).drop(
            "cutoff_day"
        )
        assert_same_rows(actual_df, expected)
        assert row.accuracy > predictions_df.y_test.value_counts(normalize=True).max()
