"""Train a task's three models on one split, evaluate them on the test set and store the results."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, Settings, Task
from cohortlens.functions.text import ordinal_encode
from cohortlens.models.examples import Examples
from cohortlens.models.fitted import FittedModel
from cohortlens.models.supervised import MODEL_FITTERS
from cohortlens.operators import metrics, reporting
from cohortlens.operators.combine import join_null_safe, union_by_name
from cohortlens.runtime import run_in_parallel, create_local_df
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sinks.predictions import export_model

CANDIDATE_KEY = ["task", "model"]


@dataclass(frozen=True)
class Comparison:
    """The stored results of comparing one task's models."""

    task: Task
    folder: OutputFolder

    def predictions(self) -> DataFrame:
        """Load every model's test predictions with their key columns."""
        return union_by_name(
            self.folder.load(f"predictions/{name}") for name in self.task.models
        )

    def scores(self) -> DataFrame:
        """Load one row per model with split sizes, all metrics and ``is_best``."""
        return self.folder.load("scores")

    def confusion(self) -> DataFrame:
        """Load the classifiers' confusion matrices."""
        return self.folder.load("confusion")

    def importances(self) -> DataFrame:
        """Load the best model's feature importances."""
        return self.folder.load("importances")

    def scoreboard(self) -> DataFrame:
        """Return ``scores`` with only the columns relevant to the task."""
        counts = metrics.CONFUSION_COLUMNS if self.task.is_binary else []
        columns = [
            "model",
            "n_train",
            "n_test",
            *counts,
            *self.task.metrics.values(),
            "is_best",
        ]
        return (
            self.scores()
            .select(columns)
            .orderBy(ordinal_encode(F.col("model"), self.task.models))
        )


def compare_models(
    examples: Examples, folder: OutputFolder, settings: Settings = DEFAULTS
) -> Comparison:
    """Fit and evaluate the task's models, predicting once per model and reusing those rows."""
    spark, task = folder.spark, examples.task

    def fit_and_predict(name: str) -> tuple[FittedModel, DataFrame]:
        model = MODEL_FITTERS[name](examples, settings)
        predictions_df = folder.store(
            f"predictions/{name}", predict_test_cases(examples, model)
        )
        export_model(folder, task, name, predictions_df)
        return model, predictions_df

    results = run_in_parallel(
        spark, [partial(fit_and_predict, name) for name in task.models]
    )
    models = {model.name: model for model, _ in results}
    all_predictions_df = union_by_name(predictions_df for _, predictions_df in results)

    def store_scores() -> None:
        best = (
            folder.store("scores", _scores(examples, all_predictions_df))
            .filter("is_best")
            .first()
        )
        folder.store("importances", models[best.model].importances(spark))

    def store_confusion() -> None:
        if task.is_classification:
            folder.store(
                "confusion",
                reporting.named_confusion(all_predictions_df, CANDIDATE_KEY),
            )

    run_in_parallel(spark, [store_scores, store_confusion])
    return Comparison(task, folder)


def predict_test_cases(examples: Examples, model: FittedModel) -> DataFrame:
    """Return the key columns, ground truth and prediction for each test row.

    ``y_score`` is the probability of the higher class label when the task or its test set has
    exactly two classes.
    """
    task = examples.task
    score = F.lit(None).cast("double")
    if task.is_binary or len(examples.test_classes) == 2:
        score = F.col("probabilities")[
            1 if task.is_binary else max(examples.test_classes)
        ]
    return model.predict(examples.test).select(
        *examples.key,
        F.lit(task.name).alias("task"),
        F.col("y_true").alias("y_test"),
        "y_pred",
        score.alias("y_score"),
        F.lit(model.name).alias("model"),
    )


def _scores(examples: Examples, predictions_df: DataFrame) -> DataFrame:
    task = examples.task
    scores_df = create_local_df(
        predictions_df.sparkSession,
        [(task.name, name, examples.n_train, examples.n_test) for name in task.models],
        "task string, model string, n_train bigint, n_test bigint",
    )
    metric_dfs = [metrics.error_scores(predictions_df, CANDIDATE_KEY)]
    if task.is_classification:
        metric_dfs.append(metrics.classifier_scores(predictions_df, CANDIDATE_KEY))
    if task.is_binary:
        counts_df = metrics.confusion_counts(predictions_df, CANDIDATE_KEY)
        metric_dfs.append(
            metrics.one_vs_rest_scores(counts_df, CANDIDATE_KEY, F.lit([1]))
        )
    for metric_df in metric_dfs:
        scores_df = join_null_safe(
            scores_df, metric_df.drop("n", "positive_label"), CANDIDATE_KEY
        )
    return reporting.mark_best(scores_df, ["task"], task.selection_metric)
