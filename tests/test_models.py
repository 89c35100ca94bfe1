"""Tests for model fitting: reference solutions, degenerate classes and persistence."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cohortlens.domain import (
    BOOSTING,
    FOREST,
    LINEAR,
    LOGISTIC,
    MAIN_TASKS,
    OUTCOME,
    PASS_FAIL,
    SCORE,
    Predictors,
    Settings,
)
from cohortlens.models import mllib, per_group, solvers, trees
from cohortlens.models.examples import Examples
from cohortlens.models.linear import LinearModel
from cohortlens.models.per_group import fit_per_group, predict_per_group
from cohortlens.models.supervised import fit_models
from cohortlens.runtime import run_in_parallel
from cohortlens.sinks.folder import OutputFolder
from tests.support import FAST_SETTINGS, assert_same_rows, fit_reference_logistic

PREDICTORS = Predictors(("signal", "noise", "twice_noise", "constant"), ("kind",))


@pytest.fixture(scope="module")
def table(spark):
    """Build data with one informative feature, plus collinear, constant, missing and rare values."""
    rng = np.random.default_rng(0)
    signal, noise = rng.normal(size=(2, 600))
    latent_score = signal + rng.normal(scale=0.5, size=600)
    pdf = pd.DataFrame(
        {
            "id": range(600),
            "signal": np.r_[np.nan, signal[1:]],
            "noise": noise,
            "twice_noise": 2 * noise,
            "constant": 3.0,
            "kind": ["rare", *rng.choice(["a", "b", None], 599)],
            "target_bin": (latent_score > 0).astype("int32"),
            "target_ord": np.digitize(latent_score, [-0.8, 0, 1.2]).astype("int32"),
            "score_medio": 60 + 10 * latent_score,
        }
    )
    return spark.createDataFrame(pdf).cache()


def prepare(df, task) -> Examples:
    return Examples.prepare(df, ["id"], task, PREDICTORS)


def predictions(model, examples) -> pd.DataFrame:
    return model.predict(examples.rows).orderBy("id").toPandas()


def to_numpy_arrays(examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pdf = examples.rows.orderBy("id").toPandas()
    return (
        np.stack(pdf.features),
        pdf.y_true.to_numpy(),
        (pdf.split == "train").to_numpy(),
    )


def with_outlier(df, task, value: float):
    """Set one test row's noise value. A huge one makes the scaled training values near-constant."""
    is_outlier = F.col("id") == prepare(df, task).test.agg(F.min("id")).first()[0]
    return df.withColumn("noise", F.when(is_outlier, value).otherwise(F.col("noise")))


@pytest.mark.parametrize("outlier", [1.0, 1e9])
@pytest.mark.parametrize("task", [PASS_FAIL, OUTCOME], ids=lambda task: task.short_name)
def test_logistic_regression_matches_reference_solution(spark, table, task, outlier):
    examples = prepare(with_outlier(table, task, outlier), task)
    (model,) = fit_models(examples, [LOGISTIC])
    features, y_true, is_train = to_numpy_arrays(examples)
    weights, probabilities = fit_reference_logistic(
        features, y_true, is_train, task.is_binary
    )
    actual = np.stack(predictions(model, examples).probabilities)
    np.testing.assert_allclose(actual, probabilities, atol=1e-5)
    coefficients = [row.coefficient for row in model.coefficients(spark).collect()]
    np.testing.assert_allclose(coefficients, weights[:, 1:].ravel(), atol=1e-5)
    importances = [row.importance for row in model.importances(spark).collect()]
    np.testing.assert_allclose(importances, np.abs(weights[0, 1:]), atol=1e-5)


@pytest.mark.parametrize("outlier", [1.0, 1e9])
def test_least_squares_handles_collinear_and_constant_features(table, outlier):
    examples = prepare(with_outlier(table, SCORE, outlier), SCORE)
    (model,) = fit_models(examples, [LINEAR])
    features, y_true, is_train = to_numpy_arrays(examples)
    design_matrix = np.column_stack([np.ones(len(y_true)), features])[is_train]
    expected = design_matrix @ np.linalg.lstsq(design_matrix, y_true[is_train])[0]
    np.testing.assert_allclose(
        predictions(model, examples).y_pred[is_train], expected, atol=1e-4
    )


@pytest.mark.parametrize("outlier", [1.0, 1e9])
def test_blockwise_solve_matches_full_solve(table, monkeypatch, outlier):
    features, y_true, is_train = to_numpy_arrays(
        prepare(with_outlier(table, OUTCOME, outlier), OUTCOME)
    )
    x = np.column_stack([np.ones(len(y_true)), features])[is_train]
    y = y_true[is_train]

    def fit_predict():
        aggregate = lambda statistic: statistic(x, y)
        n_features = features.shape[1]
        logistic_weights = solvers.logistic_regression(
            aggregate, n_features, 100, 4, multinomial=True
        )
        return (
            x
            @ np.vstack(
                [logistic_weights, solvers.fit_least_squares(aggregate, n_features)]
            ).T
        )

    expected = fit_predict()
    monkeypatch.setattr(solvers, "FEATURES_PER_BLOCK", 2)
    np.testing.assert_allclose(fit_predict(), expected, atol=1e-5)


@pytest.mark.parametrize("task", MAIN_TASKS, ids=lambda task: task.short_name)
def test_ensembles_use_default_hyperparameters(table, monkeypatch, task):
    monkeypatch.setattr(
        trees,
        "_fit_members",
        lambda _, members: [estimator for estimator, _ in members],
    )
    subforests, boosters = (
        m.members for m in fit_models(prepare(table, task), [FOREST, BOOSTING])
    )
    assert sum(subforest.getNumTrees() for subforest in subforests) == 200
    assert {subforest.getMaxDepth() for subforest in subforests} == {12}
    assert len({subforest.getSeed() for subforest in subforests}) == len(subforests)
    booster_params = [
        (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize()) for gbt in boosters
    ]
    assert booster_params == [(100, 3, 0.1)] * (4 if task is OUTCOME else 1)


def test_forest_weights_trees_equally_across_uneven_subforests(table):
    examples = prepare(table, SCORE)
    (forest,) = fit_models(
        examples, [FOREST], Settings(forest_trees=27, forest_depth=3)
    )
    all_trees = [tree for subforest in forest.members for tree in subforest.trees]
    numeric, indicators = np.split(
        examples.rows.orderBy("id").first().features, [forest.n_numeric]
    )
    vector = Vectors.dense(np.r_[numeric, indicators > 0])
    assert len(all_trees) == 27
    assert predictions(forest, examples).y_pred[0] == pytest.approx(
        np.mean([tree.predict(vector) for tree in all_trees])
    )


@pytest.fixture(scope="module")
def rare_levels(spark) -> Examples:
    """Build 200,000 rows in which only eight rare levels (20 rows each) have a non-zero score."""
    is_rare = F.col("id") < 160
    kind = F.when(is_rare, F.format_string("rare%d", F.col("id") % 8)).otherwise(
        "common"
    )
    score = F.when(is_rare, 100.0).otherwise(0.0)
    df = spark.range(200_000).withColumns({"kind": kind, "score_medio": score})
    return Examples.prepare(df, ["id"], SCORE, Predictors((), ("kind",)))


@pytest.mark.parametrize("seed", [1, 3, 4])
def test_trees_learn_every_rare_level_in_large_table(rare_levels, seed):
    settings = Settings(seed=seed, forest_trees=3, boosting_stages=1, boosting_depth=8)
    for model in fit_models(rare_levels, [FOREST, BOOSTING], settings):
        predictions_df = model.predict(rare_levels.rows.where("id < 200")).toPandas()
        np.testing.assert_allclose(
            predictions_df.y_pred, predictions_df.y_true, atol=1e-9
        )


def test_nested_fits_share_tree_rows_and_concurrency_limit(spark, table, monkeypatch):
    examples = prepare(table, OUTCOME)
    running = []
    running_counts = []
    monkeypatch.setattr(
        mllib, "FITS_PER_CORE", 3.5 / spark.sparkContext.defaultParallelism
    )

    def fake_fit():
        running.append(None)
        running_counts.append(len(running))
        time.sleep(0.2)
        running.pop()

    def fit_model():
        tree_rows = examples.tree_rows()
        mllib.run_fits(tree_rows, [fake_fit] * 4)
        return id(tree_rows)

    assert len(set(run_in_parallel(spark, [fit_model] * 4))) == 1
    assert (len(running_counts), max(running_counts)) == (16, 3)


def test_high_cardinality_fit_converges_without_full_hessian():
    rng = np.random.default_rng(0)
    regions = np.r_[np.arange(1100), rng.integers(1100, size=900)]
    y_true = (regions + rng.integers(2, size=len(regions))) % 4
    features = np.eye(1100)[regions][:, 1:]
    x = np.column_stack(
        [np.ones(len(y_true)), (features - features.mean(0)) / features.std(0)]
    )
    matrix_sizes = []

    def aggregate(statistic):
        matrix_sizes.append((matrix := statistic(x, y_true)).size)
        return matrix

    weights = solvers.logistic_regression(
        aggregate, 1099, 100, n_classes=4, multinomial=True
    )
    exp_logits = np.exp(x @ weights.T)
    gradient = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(4)[y_true]
    ).T @ x
    gradient[:, 1:] += weights[:, 1:]
    assert np.abs(gradient).max() < 1e-4
    assert max(matrix_sizes) < weights.size**2 / 8


def test_encoding_can_be_fitted_on_training_rows_only(table):
    settings = Settings(encode_from_train=True)
    features, _, is_train = to_numpy_arrays(
        Examples.prepare(table, ["id"], SCORE, PREDICTORS, settings)
    )
    np.testing.assert_allclose(features[is_train].mean(axis=0), 0, atol=1e-9)
    assert np.abs(features.mean(axis=0)).max() > 1e-3


def test_forest_is_independent_of_partitioning_and_row_order(table):
    def fit_predict(df):
        examples = prepare(df, PASS_FAIL)
        return fit_models(examples, [FOREST], FAST_SETTINGS)[0].predict(examples.rows)

    assert_same_rows(
        fit_predict(table),
        fit_predict(table.repartition(3).sortWithinPartitions("noise")),
    )


def test_class_without_training_rows_is_never_predicted(table):
    examples = prepare(table.where("target_ord <> 1"), OUTCOME)
    for model in fit_models(examples, OUTCOME.models, FAST_SETTINGS):
        predictions_df = predictions(model, examples)
        assert set(predictions_df.y_pred) == {0, 2, 3}
        assert not np.stack(predictions_df.probabilities)[:, 1].any()


@pytest.mark.parametrize("label", [0, 1])
def test_single_training_class_is_predicted_for_every_row(spark, table, label):
    examples = prepare(table.withColumn("target_bin", F.lit(label)), PASS_FAIL)
    for model in fit_models(examples, PASS_FAIL.models):
        assert set(predictions(model, examples).y_pred) == {label}
        assert {row.importance for row in model.importances(spark).collect()} == {0}


def test_save_and_load_preserves_predictions(spark, table, tmp_path):
    examples = prepare(table, OUTCOME)
    path = str(tmp_path / "model.json")
    model = LinearModel.fit(examples)
    model.save(spark, path)
    restored = LinearModel.load(spark, path)
    assert_same_rows(restored.predict(examples.test), model.predict(examples.test))


@pytest.mark.parametrize(
    "values_per_task", [10**9, 1500], ids=["in_tasks", "one_on_cluster"]
)
def test_per_group_models_match_reference_solutions(
    spark, table, tmp_path, monkeypatch, values_per_task
):
    monkeypatch.setattr(per_group, "VALUES_PER_TASK", values_per_task)
    examples = prepare(table, PASS_FAIL)
    features, y_true, is_train = to_numpy_arrays(examples)
    row_id = F.col("id")
    group = (
        F.when(row_id < 400, "large").when(row_id < 550, "small").otherwise("one_class")
    )
    df = examples.rows.withColumn("group", group).where("id < 550 OR y_true = 1")
    staging = OutputFolder(spark, str(tmp_path))
    models = fit_per_group(
        df.where("split = 'train'"), "group", features.shape[1], staging
    )
    scores = predict_per_group(df, models, "group").orderBy("id").toPandas().y_score
    expected = [
        fit_reference_logistic(
            features[group_slice],
            y_true[group_slice],
            is_train[group_slice],
            binary=True,
        )[1][:, 1]
        for group_slice in (slice(400), slice(400, 550))
    ]
    np.testing.assert_allclose(scores, np.concatenate(expected), atol=1e-5)
