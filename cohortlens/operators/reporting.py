"""Per-task reports built from predictions and scores with ``task`` and ``model`` columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.domain import CLASSIFICATION_TASKS, MODEL_ORDER, TASKS, Task
from cohortlens.functions.text import ordinal_encode
from cohortlens.operators import metrics
from cohortlens.operators.combine import join_null_safe
from cohortlens.runtime import materialise

# Scores closer than this are tied: they differ only because of floating-point summation order.
TIE_TOLERANCE = 1e-12
TOP_FEATURES = 15


def filter_by_tasks(df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Keep rows that belong to one of ``tasks``."""
    return df.filter(F.col("task").isin([task.name for task in tasks]))


def by_task(
    build_expr: Callable[[Task], Column], tasks: Sequence[Task] = TASKS
) -> Column:
    """Return ``build_expr(task)`` for each row's task, or null if it is not in ``tasks``."""
    return F.coalesce(
        *(F.when(F.col("task") == task.name, build_expr(task)) for task in tasks)
    )


def compute_all_metrics(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute all metrics for each group with at least one complete case.

    Classification metrics are null for regression tasks.
    """
    errors = metrics.error_scores(filter_by_tasks(predictions, TASKS), group)
    scores = metrics.classifier_scores(
        filter_by_tasks(predictions, CLASSIFICATION_TASKS), group
    )
    return join_null_safe(errors, scores.drop("n"), group)


def metric_report(scores: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each task's metrics to long format, keeping rows for undefined metrics."""

    def build_metric_map(task: Task) -> Column:
        names, columns = zip(*task.metrics.items())
        return F.map_from_arrays(F.lit(list(names)), F.array(*columns))

    return scores.select(
        *keep,
        F.col("task").alias("tarea"),
        F.col("model").alias("modelo"),
        F.explode(by_task(build_metric_map)).alias("metrica", "valor"),
    )


def named_confusion(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Build full confusion matrices, with class names for tasks that define them."""
    named_tasks = [task for task in TASKS if task.class_names]

    def get_class_name(label: Column) -> Column:
        return by_task(
            lambda task: F.coalesce(
                *(
                    F.when(label == code, name)
                    for code, name in enumerate(task.class_names)
                )
            ),
            named_tasks,
        )

    counts = materialise(metrics.confusion_counts(predictions, group))
    return metrics.confusion_grid(counts, group).select(
        *group,
        "y_test",
        "y_pred",
        get_class_name(F.col("y_test")).alias("true_name"),
        get_class_name(F.col("y_pred")).alias("predicted_name"),
        "n",
    )


def mark_best(scores: DataFrame, group: Sequence[str], metric: str) -> DataFrame:
    """Set ``is_best`` on the model with the highest ``metric`` in each group.

    Ties go to the simpler model. Each group has one row per model, so the windows are small.
    """
    group_window = Window.partitionBy(*group)
    is_top_score = F.col(metric) >= F.max(metric).over(group_window) - TIE_TOLERANCE
    rank_window = group_window.orderBy(
        F.desc_nulls_last("_leads"),
        ordinal_encode(F.col("model"), MODEL_ORDER).asc_nulls_last(),
        "model",
    )
    flagged = scores.withColumn("_leads", is_top_score)
    return flagged.withColumn("is_best", F.row_number().over(rank_window) == 1).drop(
        "_leads"
    )


def top_features(importances: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return each task's top features by importance, ranked from 1 with ties broken by name."""
    rank_window = Window.partitionBy("task").orderBy(F.desc("importance"), "feature")
    return importances.select(
        "task",
        F.row_number().over(rank_window).alias("position"),
        "model",
        "feature",
        "importance",
    ).filter(F.col("position") <= top_n)
