"""Incrementally load click-log CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.rollups import activity_per_course_day
from cohortlens.plans.deliveries import QUARANTINE
from cohortlens.runtime import materialise, create_local_df
from cohortlens.schema import CLICKS, CSV_FILES
from cohortlens.sinks.batches import BatchedTable
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources import deliveries, raw_files
from cohortlens.sources.inputs import Inputs, Source
from cohortlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_click_file_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append new click files to a typed table and report activity per course and day.

    Each file is loaded exactly once. Invalid lines are quarantined with their rejection reason.
    """
    out = OutputFolder.open(spark, out_dir, "stream_click_file_load")
    clicks = BatchedTable.starting_with(
        out.child(CLICKS.name), lambda: create_local_df(spark, [], CLICKS.ddl)
    )
    quarantine = BatchedTable(out.child(QUARANTINE))

    def process_batch(batch_no: int, files: DataFrame) -> None:
        if "content" not in files.columns:
            files = raw_files.read_csv_batch(files)
        lines = materialise(deliveries.parse_lines(files, [CLICKS]))
        quarantine.write(batch_no, deliveries.rejected_lines(lines))
        clicks.write(batch_no, deliveries.deduplicate_keep_first(lines, CLICKS))

    file_stream = Inputs(spark, source).stream(CSV_FILES, pace.files_per_batch)
    run_stream(
        deliveries.filter_by_tables(file_stream, [CLICKS]), process_batch, out, pace
    )
    return activity_per_course_day(clicks.read())


JOBS = (stream_click_file_load,)
