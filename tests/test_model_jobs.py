"""Test that the modelling jobs learn a synthetic signal, evaluated on held-out rows."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.domain import COMPLETION, MAIN_TASKS, OUTCOME, PASS_FAIL, SCORE
from cohortlens.operators.rollups import ACTIVITY_COLUMNS
from cohortlens.plans import comparisons, predictions
from cohortlens.plans.features_sql import FEATURE_CATALOG
from cohortlens.runtime import run_in_parallel
from tests.support import FAST_SETTINGS, run_sql

STUDIES = {
    comparisons.pass_fail_study: PASS_FAIL,
    comparisons.outcome_study: OUTCOME,
    comparisons.score_study: SCORE,
    comparisons.cohort_study: COMPLETION,
}
TREE_JOBS = [
    job for job in predictions.JOBS if job.__name__.startswith(("forest", "boosting"))
]


def job_name(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def predicted(spark, planted_data, start_all):
    """Start each prediction job with default settings and return futures for the results."""
    return start_all(
        test_held_out_quality, lambda job: job(spark, planted_data).toPandas()
    )


@pytest.fixture(scope="module")
def tree_results(spark, small_data, start_all):
    def run_job(job):
        return job(spark, small_data).where("split = 'test'").toPandas()

    return start_all(
        test_default_trees_beat_their_baselines_on_generated_tables, run_job
    )


@pytest.fixture(scope="module")
def scoreboards(spark, planted_data, start_all):
    def run_job(job):
        return (
            job(spark, planted_data, settings=FAST_SETTINGS)
            .toPandas()
            .set_index("model")
        )

    return start_all(test_a_study_marks_its_best_model, run_job)


@pytest.fixture(scope="module")
def explanations(spark, planted_data) -> list[pd.DataFrame]:
    """Return tree feature importances, linear coefficients and the top features."""

    def make_runner(job):
        return lambda: job(spark, planted_data, settings=FAST_SETTINGS).toPandas()

    jobs = (
        comparisons.tree_importances,
        comparisons.coefficient_importances,
        comparisons.top_importances,
    )
    return run_in_parallel(spark, map(make_runner, jobs))


@pytest.mark.parametrize("job", predictions.JOBS, ids=job_name)
def test_held_out_quality(request, predicted, job):
    result_df = predicted[request.node].result()
    for _, df in (
        result_df.groupby("model") if "model" in result_df else [(None, result_df)]
    ):
        test_df = df[df.split == "test"]
        assert len(test_df) == math.ceil(len(df) / 4)
        if df.y_true.dtype == float:
            baseline_error = (test_df.y_true - test_df.y_true.median()).abs().median()
            assert (test_df.y_pred - test_df.y_true).abs().median() < baseline_error / 2
        else:
            majority_class_rate = test_df.y_true.value_counts(normalize=True).max()
            assert (
                test_df.y_pred == test_df.y_true
            ).mean() > majority_class_rate + 0.15
        if "probability" in df:
            assert df.probability.between(0, 1).all()
            assert (df.y_pred == (df.probability > 0.5)).all()
        if "probabilities" in df:
            np.testing.assert_allclose(np.stack(df.probabilities).sum(axis=1), 1)
            np.testing.assert_array_equal(
                np.stack(df.probabilities).argmax(axis=1), df.y_pred
            )


@pytest.mark.parametrize("job", TREE_JOBS, ids=job_name)
def test_default_trees_beat_their_baselines_on_generated_tables(
    request, tree_results, job
):
    test_df = tree_results[request.node].result()
    if test_df.y_true.dtype == float:
        assert ((test_df.y_pred - test_df.y_true) ** 2).mean() < test_df.y_true.var(
            ddof=0
        )
    else:
        assert (test_df.y_pred == test_df.y_true).mean() > test_df.y_true.value_counts(
            normalize=True
        ).max()


@pytest.mark.parametrize("job", STUDIES, ids=job_name)
def test_a_study_marks_its_best_model(request, scoreboards, job):
    task = STUDIES[job]
    scores_df = scoreboards[request.node].result().loc[list(task.models)]
    assert list(scores_df.index[scores_df.is_best]) == [
        scores_df[task.selection_metric].idxmax()
    ]
    assert scores_df[task.selection_metric].max() > 0.5
    if task.is_binary:
        assert (
            scores_df.tp + scores_df.fp + scores_df.tn + scores_df.fn
            == scores_df.n_test
        ).all()
        np.testing.assert_allclose(scores_df.mse, 1 - scores_df.accuracy)


def test_tree_importances_sum_to_one_and_favour_activity_features(
    planted_data, explanations
):
    tree_df, _, _ = explanations
    catalog = {row["feature"] for row in run_sql(planted_data, FEATURE_CATALOG)}
    assert tree_df.groupby(["task", "model"]).ngroups == 6
    # Levels 'a/b' and '' occur only in an unscored enrolment. Without '', 'N' is the reference level.
    score_exclusions = {"highest_education_a/b", "disability_N"}
    for (task, _), df in tree_df.groupby(["task", "model"]):
        assert set(df.feature) == (
            catalog - score_exclusions if task == SCORE.name else catalog
        )
        assert df.importance.min() == 0
        assert df.importance.sum() == pytest.approx(1)
        assert df.importance[df.feature.isin(ACTIVITY_COLUMNS)].sum() > 0.6


def test_coefficients_are_per_class_and_sum_to_zero_across_outcomes(explanations):
    _, linear_df, _ = explanations
    assert linear_df.groupby("task").class_label.agg(set).to_dict() == {
        PASS_FAIL.name: {1},
        OUTCOME.name: {0, 1, 2, 3},
        SCORE.name: {-1},
    }
    assert (linear_df.importance == linear_df.coefficient.abs()).all()
    coef_sums = (
        linear_df[linear_df.task == OUTCOME.name].groupby("feature").coefficient.sum()
    )
    np.testing.assert_allclose(coef_sums, 0, atol=1e-4)


@pytest.mark.parametrize("task", MAIN_TASKS, ids=lambda task: task.name)
def test_top_features_match_full_importance_ranking(explanations, task):
    tree_df, linear_df, top_df = (df[df.task == task.name] for df in explanations)
    (best_model,) = set(top_df.model)
    if best_model == task.linear_model:
        full_df = linear_df[linear_df.class_label == linear_df.class_label.min()]
    else:
        full_df = tree_df[tree_df.model == best_model]
    expected_df = full_df.sort_values(
        ["importance", "feature"], ascending=[False, True]
    ).head(15)
    assert list(top_df.sort_values("position").feature) == list(expected_df.feature)
