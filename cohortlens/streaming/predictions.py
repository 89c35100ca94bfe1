"""Incrementally update classifier metrics as predictions arrive."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import CLASSIFICATION_TASKS
from cohortlens.operators.metrics import confusion_counts, macro_scores
from cohortlens.operators.reporting import filter_by_tasks
from cohortlens.plans.evaluation import SAVED_MODEL_KEY
from cohortlens.runtime import materialise
from cohortlens.schema import SAVED_PREDICTIONS
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source
from cohortlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_or_create_table,
    run_stream,
)


def stream_prediction_metrics(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each classifier's macro metrics and accuracy as predictions arrive.

    The state holds confusion matrix counts, which, unlike metrics, are additive across batches.
    Each micro-batch recomputes the metrics for the models whose counts changed.
    """
    out = OutputFolder.open(spark, out_dir, "stream_prediction_metrics")
    predictions = Inputs(spark, source).stream(SAVED_PREDICTIONS, pace.files_per_batch)
    counts = confusion_counts(
        filter_by_tasks(predictions, CLASSIFICATION_TASKS), SAVED_MODEL_KEY
    )
    confusion_table = get_or_create_table(
        out.child("confusion"), counts, [*SAVED_MODEL_KEY, "y_test", "y_pred"]
    )
    metrics_table = get_or_create_table(
        out.child("metrics"), macro_scores(counts, SAVED_MODEL_KEY), SAVED_MODEL_KEY
    )

    def process_batch(batch_no: int, batch_df: DataFrame) -> None:
        batch_df = materialise(batch_df)
        confusion_table.write(batch_no, batch_df)
        updated_model_counts = confusion_table.read().join(
            batch_df, SAVED_MODEL_KEY, "semi"
        )
        metrics_table.write(
            batch_no, macro_scores(updated_model_counts, SAVED_MODEL_KEY)
        )

    run_stream(counts, process_batch, out, pace)
    return metrics_table.read()


JOBS = (stream_prediction_metrics,)
