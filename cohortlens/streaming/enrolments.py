"""Incrementally update per-enrolment totals and the analytic table from clicks and submissions.

Totals are kept in Spark's state store, so no click is read twice. Streaming aggregations do not
support distinct counts, so the state has one row per enrolment and block of 64 sites. After each
micro-batch, the blocks of the updated enrolments are aggregated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cleaning, rollups
from cohortlens.operators.cleaning import ANALYTIC_COLUMNS
from cohortlens.operators.combine import join_null_safe
from cohortlens.plans.enrolments import ANALYTIC_TABLE, analytic_rows
from cohortlens.schema import ASSESSMENTS, CLICKS, ENROLMENT_KEY, SUBMISSIONS
from cohortlens.sinks.batches import BatchedTable
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source
from cohortlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_or_create_table,
    run_stream,
)


def stream_activity_rollup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update click, record and distinct site counts per enrolment."""
    out = OutputFolder.open(spark, out_dir, "stream_activity_rollup")
    blocks = rollups.site_blocks(
        Inputs(spark, source).stream(CLICKS, pace.files_per_batch)
    )
    table = get_or_create_table(
        out.child("activity"), rollups.activity_from_blocks(blocks), ENROLMENT_KEY
    )

    def process_batch(batch_no: int, batch_df: DataFrame) -> None:
        table.write(batch_no, rollups.activity_from_blocks(batch_df))

    _run_stream_by_enrolment(blocks, process_batch, out, pace)
    return table.read()


def stream_assessment_rollup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the mean score and submission counts per enrolment."""
    out = OutputFolder.open(spark, out_dir, "stream_assessment_rollup")
    events = _read_submission_events(Inputs(spark, source), pace)
    totals = events.groupBy(ENROLMENT_KEY).agg(*rollups.score_totals())
    table = get_or_create_table(out.child("scores"), totals, ENROLMENT_KEY)
    run_stream(totals, table.write, out, pace)
    return table.read()


def stream_analytic_table(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the stored analytic table as clicks and submissions arrive.

    Enrolments and registrations are read once, on the first run. Both streams feed a single
    aggregation, so the result does not depend on their relative progress.
    """
    inputs = Inputs(spark, source)
    out = OutputFolder.open(spark, out_dir, "stream_analytic_table")
    clicks = inputs.stream(CLICKS, pace.files_per_batch)
    blocks = rollups.site_blocks_and_scores(
        clicks, _read_submission_events(inputs, pace)
    )
    score_aggs = [F.max(name).alias(name) for name in rollups.SCORE_COLUMNS]
    streaming_dtypes = (
        rollups.activity_from_blocks(blocks, *score_aggs).drop(*ENROLMENT_KEY).dtypes
    )

    def finalise_rows(df: DataFrame) -> DataFrame:
        df = df.withColumn("n_evaluaciones", F.nullifzero("n_evaluaciones"))
        return cleaning.fill_activity(df).select(ANALYTIC_COLUMNS)

    def build_initial_rows() -> DataFrame:
        static_columns = [
            name for name in ANALYTIC_COLUMNS if name not in dict(streaming_dtypes)
        ]
        df = out.store("enrolments", analytic_rows(inputs, static_columns))
        return finalise_rows(
            df.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in streaming_dtypes}
            )
        )

    table = BatchedTable.starting_with(
        out.child(ANALYTIC_TABLE), build_initial_rows, ENROLMENT_KEY
    )
    enrolments = out.load("enrolments")

    def process_batch(batch_no: int, batch_df: DataFrame) -> None:
        totals = rollups.activity_from_blocks(batch_df, *score_aggs)
        table.write(batch_no, finalise_rows(enrolments.join(totals, ENROLMENT_KEY)))

    _run_stream_by_enrolment(blocks, process_batch, out, pace)
    return table.read()


def _read_submission_events(inputs: Inputs, pace: Pace) -> DataFrame:
    submissions = inputs.stream(SUBMISSIONS, pace.files_per_batch)
    return rollups.with_course(submissions, inputs.read(ASSESSMENTS))


def _run_stream_by_enrolment(
    blocks: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    out: OutputFolder,
    pace: Pace,
) -> None:
    """Like ``run_stream``, but ``process_batch`` receives all blocks of each updated enrolment."""
    blocks_table = get_or_create_table(
        out.child("site_blocks"), blocks, rollups.BLOCK_KEY
    )

    def process_updated_enrolments(batch_no: int, batch_df: DataFrame) -> None:
        blocks_table.write(batch_no, batch_df)
        updated_keys = blocks_table.written(batch_no).select(ENROLMENT_KEY)
        process_batch(
            batch_no,
            join_null_safe(blocks_table.read(), updated_keys, ENROLMENT_KEY, "semi"),
        )

    run_stream(blocks, process_updated_enrolments, out, pace)


JOBS = (stream_activity_rollup, stream_assessment_rollup, stream_analytic_table)
