"""Jobs that prepare the second cohort, from its two tables or directly from raw workbooks."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.cleaning import label_cohort
from cohortlens.operators.rollups import activity_per_student
from cohortlens.schema import (
    ASSESSMENT_SHEET,
    CLICK_SHEET,
    COHORT_ASSESSMENTS,
    COHORT_CLICKS,
    WORKBOOKS,
)
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source
from cohortlens.sources.workbooks import Workbooks

WORKBOOK_REPORT = "workbook_report"


def cohort_activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the second cohort's click sheet to activity per student."""
    return activity_per_student(Inputs(spark, source).read(COHORT_CLICKS))


def cohort_table(spark: SparkSession, source: Source) -> DataFrame:
    """Label each second-cohort assessment as finished or not, and join its student's activity."""
    inputs = Inputs(spark, source)
    return label_cohort(inputs.read(COHORT_ASSESSMENTS), inputs.read(COHORT_CLICKS))


def workbook_ingest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write both sheets of all valid workbooks as typed tables, and report each file's status.

    Invalid files never fail the job, and a rerun overwrites the tables.
    """
    workbooks = read_workbooks(spark, source)
    out = OutputFolder.open(spark, out_dir, "workbook_ingest")
    outputs = {
        WORKBOOK_REPORT: workbooks.report(),
        COHORT_ASSESSMENTS.name: workbooks.sheet(ASSESSMENT_SHEET),
        COHORT_CLICKS.name: workbooks.sheet(CLICK_SHEET),
    }
    return out.store_all(outputs)[WORKBOOK_REPORT]


def workbook_sheet_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Read both sheets of all valid workbooks as typed rows with source metadata."""
    return read_workbooks(spark, source).rows()


def workbook_cohort_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the second cohort's labelled table from raw workbooks."""
    return label_workbooks(read_workbooks(spark, source))


def read_workbooks(spark: SparkSession, source: Source) -> Workbooks:
    return Workbooks.read(Inputs(spark, source).read(WORKBOOKS))


def label_workbooks(workbooks: Workbooks) -> DataFrame:
    """Return labelled assessment rows, with each student's clicks aggregated across all files."""
    return label_cohort(workbooks.sheet(ASSESSMENT_SHEET), workbooks.sheet(CLICK_SHEET))


JOBS = (
    cohort_activity_rollup,
    cohort_table,
    workbook_ingest,
    workbook_sheet_rows,
    workbook_cohort_table,
)
