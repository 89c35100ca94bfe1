"""Export row-level predictions as CSV, one output per task and model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import TASKS, Task
from cohortlens.functions.numeric import finite_or_null
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.reporting import by_task, filter_by_tasks
from cohortlens.sinks.folder import OutputFolder


def output_prefix(task: Task) -> str:
    """Return the task's output name prefix, to which the model name is appended."""
    return f"pred_{task.short_name}_"


def export_model(
    folder: OutputFolder, task: Task, model: str, predictions_df: DataFrame
) -> None:
    """Write one model's test labels and predictions using the task's export column names."""
    export_df = predictions_df.select("y_test", "y_pred").toDF(*task.export_columns)
    folder.export_csv(output_prefix(task) + model, export_df)


def export_runs(folder: OutputFolder, predictions_df: DataFrame) -> DataFrame:
    """Export predictions from multiple runs, then read the files back and summarise each output.

    Tasks with the same header share one partitioned write, regardless of the number of models.
    """
    output_name = F.concat(by_task(lambda task: F.lit(output_prefix(task))), "model")
    written_dfs = []
    for label_col, prediction_col in dict.fromkeys(
        task.export_columns for task in TASKS
    ):
        tasks = [
            task for task in TASKS if task.export_columns == (label_col, prediction_col)
        ]
        export_df = filter_by_tasks(predictions_df, tasks).select(
            output_name.alias("output_name"),
            "run_id",
            finite_or_null(F.col("y_test")).alias(label_col),
            finite_or_null(F.col("y_pred")).alias(prediction_col),
        )
        folder.export_csv(label_col, export_df, partition_by=["output_name"])
        string_schema = (
            "run string, truth string, prediction string, output_name string"
        )
        written_dfs.append(
            folder.spark.read.schema(string_schema).csv(folder.path(label_col))
        )
    return _describe_outputs(union_by_name(written_dfs))


def _describe_outputs(csv_df: DataFrame) -> DataFrame:
    is_header = F.col("run").eqNullSafe("run_id")
    header = F.when(is_header, F.concat_ws(",", "run", "truth", "prediction"))

    def parse_double(name: str) -> Column:
        return F.when(~is_header, F.col(name).cast("double"))

    return csv_df.groupBy("output_name").agg(
        F.max(header).alias("header"),
        F.count_if(~is_header).alias("n_rows"),
        F.count_if(~is_header & F.isnotnull("truth") & F.isnotnull("prediction")).alias(
            "n_complete"
        ),
        F.sum(parse_double("truth")).alias("sum_test"),
        F.sum(parse_double("prediction")).alias("sum_pred"),
    )
