"""Jobs that evaluate and export saved predictions from earlier studies, per run, task and model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.domain import BINARY_TASKS, CLASSIFICATION_TASKS, SCORE, TASKS, Task
from cohortlens.operators import metrics, reporting
from cohortlens.operators.combine import union_by_name
from cohortlens.schema import SAVED_PREDICTIONS
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sinks.predictions import export_runs
from cohortlens.sources.inputs import Inputs, Source

COMPARISON_KEY = ["run_id", "task"]
SAVED_MODEL_KEY = [*COMPARISON_KEY, "model"]


def confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix for each saved classifier, including zero-count cells."""
    return reporting.named_confusion(
        _read_predictions(spark, source, CLASSIFICATION_TASKS), SAVED_MODEL_KEY
    )


def binary_f1(spark: SparkSession, source: Source) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 per class (class 1 only for binary tasks)."""
    positive_labels = reporting.by_task(
        lambda task: F.lit([1] if task.is_binary else list(range(task.n_classes))),
        CLASSIFICATION_TASKS,
    )
    return metrics.one_vs_rest_scores(
        _confusion_counts(spark, source), SAVED_MODEL_KEY, positive_labels
    )


def macro_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 for each saved classifier."""
    return metrics.macro_scores(_confusion_counts(spark, source), SAVED_MODEL_KEY)


def roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC for each saved classifier."""
    return metrics.exact_roc_auc(
        _read_predictions(spark, source, CLASSIFICATION_TASKS), SAVED_MODEL_KEY
    )


def approx_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the ROC AUC for each binary classifier, pooling predictions across runs."""
    return metrics.estimated_roc_area(
        _read_predictions(spark, source, BINARY_TASKS), ["task", "model"]
    )


def error_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute MSE, RMSE and R squared for saved regressors and for hard 0/1 predictions."""
    return metrics.error_scores(
        _read_predictions(spark, source, [SCORE, *BINARY_TASKS]), SAVED_MODEL_KEY
    )


def best_model(spark: SparkSession, source: Source) -> DataFrame:
    """Select the best saved model for each run and task by macro F1 or R squared."""
    regression_metrics = metrics.error_scores(
        _read_predictions(spark, source, [SCORE]), SAVED_MODEL_KEY
    )
    candidates = (
        union_by_name([macro_metrics(spark, source), regression_metrics])
        .withColumn(
            "value", reporting.by_task(lambda task: F.col(task.selection_metric))
        )
        .filter(F.isnotnull("value"))
        .withColumn(
            "n_models",
            F.count("*").over(Window.partitionBy(COMPARISON_KEY)).cast("int"),
        )
    )
    metric = reporting.by_task(lambda task: F.lit(task.selection_metric))
    best_models = reporting.mark_best(candidates, COMPARISON_KEY, "value").filter(
        "is_best"
    )
    return best_models.select(
        *COMPARISON_KEY, metric.alias("metric"), "n_models", "model", "value"
    )


def metrics_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the metrics for all saved models as a single long-format CSV report."""
    out = OutputFolder.open(spark, out_dir, "metrics_report")
    scores = reporting.compute_all_metrics(
        _read_predictions(spark, source, TASKS), SAVED_MODEL_KEY
    )
    report = out.store("metrics", reporting.metric_report(scores, keep=["run_id"]))
    out.export_csv("metrics_csv", report)
    return report


def predictions_export(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export saved predictions as one CSV output per task and model, and summarise each output."""
    out = OutputFolder.open(spark, out_dir, "predictions_export")
    return export_runs(out, _read_predictions(spark, source, TASKS))


def _read_predictions(
    spark: SparkSession, source: Source, tasks: Sequence[Task]
) -> DataFrame:
    return reporting.filter_by_tasks(
        Inputs(spark, source).read(SAVED_PREDICTIONS), tasks
    )


def _confusion_counts(spark: SparkSession, source: Source) -> DataFrame:
    return metrics.confusion_counts(
        _read_predictions(spark, source, CLASSIFICATION_TASKS), SAVED_MODEL_KEY
    )


JOBS = (
    confusion_matrix,
    binary_f1,
    macro_metrics,
    roc_auc,
    approx_roc_auc,
    error_metrics,
    best_model,
    metrics_report,
    predictions_export,
)
