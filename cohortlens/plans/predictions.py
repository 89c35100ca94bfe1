"""Jobs that fit a model on a task's training set and generate predictions for all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import (
    BOOSTING,
    COMPLETION,
    DEFAULTS,
    FOREST,
    LINEAR,
    LOGISTIC,
    OUTCOME,
    PASS_FAIL,
    SCORE,
    Settings,
    Task,
)
from cohortlens.models.supervised import fit_models
from cohortlens.operators.combine import union_by_name
from cohortlens.plans.features import task_examples
from cohortlens.sources.inputs import Source


def logistic_pass_fail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict pass/fail with a regularised logistic regression."""
    return predict_task(spark, source, PASS_FAIL, [LOGISTIC], settings).drop("model")


def forest_pass_fail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict pass/fail with a random forest."""
    return predict_task(spark, source, PASS_FAIL, [FOREST], settings).drop("model")


def boosting_pass_fail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict pass/fail with gradient-boosted trees."""
    return predict_task(spark, source, PASS_FAIL, [BOOSTING], settings).drop("model")


def logistic_outcome(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the four-class outcome with a multinomial logistic regression."""
    return predict_task(spark, source, OUTCOME, [LOGISTIC], settings).drop("model")


def forest_outcome(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the four-class outcome with a random forest."""
    return predict_task(spark, source, OUTCOME, [FOREST], settings).drop("model")


def boosting_outcome(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the four-class outcome with one-vs-rest gradient-boosted trees."""
    return predict_task(spark, source, OUTCOME, [BOOSTING], settings).drop(
        "model", "probabilities"
    )


def linear_score(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the mean score with a least-squares linear regression."""
    return predict_task(spark, source, SCORE, [LINEAR], settings).drop("model")


def forest_score(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the mean score with a random forest."""
    return predict_task(spark, source, SCORE, [FOREST], settings).drop("model")


def boosting_score(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the mean score with gradient-boosted trees."""
    return predict_task(spark, source, SCORE, [BOOSTING], settings).drop("model")


def cohort_predictions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict completion of each second-cohort assessment with all three classifiers."""
    return predict_task(spark, source, COMPLETION, COMPLETION.models, settings)


def predict_task(
    spark: SparkSession,
    source: Source,
    task: Task,
    models: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit ``models`` for ``task`` and return the split, label and prediction per row and model."""
    examples = task_examples(spark, source, task, settings)
    if task.is_binary:
        prob_cols = [F.col("probabilities")[1].alias("probability")]
    else:
        prob_cols = ["probabilities"] if task.is_classification else []
    return union_by_name(
        model.predict(examples.rows).select(
            *examples.key,
            F.lit(model.name).alias("model"),
            "split",
            "y_true",
            *prob_cols,
            "y_pred"
        )
        for model in fit_models(examples, models, settings)
    )


JOBS = (
    logistic_pass_fail,
    logistic_outcome,
    linear_score,
    forest_pass_fail,
    forest_outcome,
    forest_score,
    boosting_pass_fail,
    boosting_outcome,
    boosting_score,
    cohort_predictions,
)
