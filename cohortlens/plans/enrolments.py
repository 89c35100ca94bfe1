"""Jobs that aggregate the source tables to one row per enrolment and audit dropped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import ENROLMENT_PREDICTORS
from cohortlens.operators import cleaning, rollups, statistics
from cohortlens.operators.audit import count_rows_by_status
from cohortlens.operators.cleaning import ANALYTIC_COLUMNS, REGISTRATION_COLUMNS
from cohortlens.operators.rollups import ACTIVITY_COLUMNS, SCORE_COLUMNS
from cohortlens.runtime import run_in_parallel, materialise
from cohortlens.schema import (
    ASSESSMENTS,
    CLICKS,
    ENROLMENT_KEY,
    ENROLMENTS,
    REGISTRATIONS,
    SITES,
    SUBMISSIONS,
)
from cohortlens.sinks.catalog import create_analytic_view
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source, quote_identifier

ANALYTIC_TABLE = "analytic_table"
MISSING_VALUES = "missing_values"
VIEW_NAME = "v_tabla_analitica"


def analytic_table(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build and write the input table for all studies: one cleaned, labelled row per enrolment.

    Missing-value counts from before imputation are written alongside it.
    """
    out = OutputFolder.open(spark, out_dir, "analytic_table")
    return store_analytic_table(join_enrolment_sources(Inputs(spark, source)), out)


def analytic_view(
    spark: SparkSession, source: Source, name: str = VIEW_NAME
) -> DataFrame:
    """Create a SQL view of all uncleaned enrolments with targets, activity and mean score.

    The view is registered in the catalog and is visible to other sessions for the catalog's
    lifetime. JDBC sources use a temporary view instead, to avoid persisting credentials.
    """
    inputs = Inputs(spark, source)
    view = cleaning.join_on_enrolment_key(
        cleaning.with_targets(inputs.read(ENROLMENTS)),
        inputs.read(REGISTRATIONS).select(*ENROLMENT_KEY, "date_registration"),
        inputs.activity(),
        inputs.scores().select(*ENROLMENT_KEY, "score_medio"),
    )
    if inputs.locations.database:
        view.createOrReplaceTempView(name)
    else:
        spark.catalog.dropTempView(name)
        create_analytic_view(spark, quote_identifier(name), inputs.sql_relation)
    return view


def activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the click log into click, record and distinct site counts per enrolment."""
    return Inputs(spark, source).activity()


def approx_activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the click log per enrolment, using an approximate distinct count of sites."""
    return rollups.approx_activity_per_enrolment(Inputs(spark, source).read(CLICKS))


def assessment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean score, submission count and banked submission count per enrolment."""
    return Inputs(spark, source).scores()


def activity_type_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate site usage by student outcome and activity type."""
    inputs = Inputs(spark, source)
    enrolments = cleaning.labelled_enrolments(inputs.read(ENROLMENTS))
    return rollups.activity_per_outcome_and_type(
        inputs.read(CLICKS), inputs.read(SITES), enrolments
    )


def missing_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values in each numeric predictor before imputation."""
    joined = join_enrolment_sources(Inputs(spark, source), ENROLMENT_PREDICTORS.numeric)
    return cleaning.count_missing_values(joined.filter(cleaning.is_labelled()))


def dropped_rows_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows used in the analytic table, and the dropped rows by reason."""
    tables = (ENROLMENTS, REGISTRATIONS, CLICKS, SUBMISSIONS, ASSESSMENTS)
    return count_rows_by_status(*map(Inputs(spark, source).read, tables))


def join_enrolment_sources(
    inputs: Inputs, columns: Sequence[str] = ANALYTIC_COLUMNS
) -> DataFrame:
    """Join all cleaned enrolments to only the sources needed for ``columns``, without imputing."""
    readers = (
        (REGISTRATION_COLUMNS, lambda: inputs.read(REGISTRATIONS)),
        (ACTIVITY_COLUMNS, inputs.activity),
        (SCORE_COLUMNS, inputs.scores),
    )
    required_readers = [
        read for source_cols, read in readers if set(source_cols) & set(columns)
    ]
    enrolments, *source_dfs = run_in_parallel(
        inputs.spark, [lambda: inputs.read(ENROLMENTS), *required_readers]
    )
    return cleaning.join_on_enrolment_key(
        cleaning.clean_enrolments(enrolments), *source_dfs
    )


def analytic_rows(inputs: Inputs, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the analytic table, materialised for repeated reads."""
    labelled = join_enrolment_sources(inputs, columns).filter(cleaning.is_labelled())
    return _fill_missing(materialise(labelled.select(*columns)))


def store_analytic_table(joined: DataFrame, out: OutputFolder) -> DataFrame:
    """Filter ``joined`` to labelled rows, then write missing-value counts and the imputed table."""
    labelled = materialise(
        joined.filter(cleaning.is_labelled()).select(ANALYTIC_COLUMNS)
    )
    table, _ = run_in_parallel(
        out.spark,
        [
            lambda: out.store(ANALYTIC_TABLE, _fill_missing(labelled)),
            lambda: out.store(MISSING_VALUES, cleaning.count_missing_values(labelled)),
        ],
    )
    return table


def _fill_missing(labelled: DataFrame) -> DataFrame:
    if "date_registration" in labelled.columns:
        median_day = statistics.median(labelled, "date_registration")
        labelled = cleaning.fill_registration(labelled, median_day)
    return cleaning.fill_activity(labelled)


JOBS = (
    analytic_table,
    analytic_view,
    activity_rollup,
    approx_activity_rollup,
    assessment_rollup,
    activity_type_by_outcome,
    missing_profile,
    dropped_rows_audit,
)
