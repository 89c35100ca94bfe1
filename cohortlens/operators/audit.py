"""Audit how many source rows are used or dropped by cleaning and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import clean_enrolments, is_labelled
from cohortlens.operators.combine import union_by_name
from cohortlens.runtime import create_local_df
from cohortlens.schema import (
    CLICKS,
    COURSE_KEY,
    ENROLMENT_KEY,
    ENROLMENTS,
    REGISTRATIONS,
    SUBMISSIONS,
    Table,
)

USED = "used"
NO_OUTCOME = "no_outcome"
NO_ENROLMENT = "no_enrolment"
UNKNOWN_ASSESSMENT = "unknown_assessment"
STATUSES_BY_TABLE = {
    ENROLMENTS: (USED, NO_OUTCOME),
    REGISTRATIONS: (USED, NO_OUTCOME, NO_ENROLMENT),
    CLICKS: (USED, NO_OUTCOME, NO_ENROLMENT),
    SUBMISSIONS: (USED, NO_OUTCOME, NO_ENROLMENT, UNKNOWN_ASSESSMENT),
}


def count_rows_by_status(
    enrolments: DataFrame,
    registrations: DataFrame,
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Count rows by source table and status (the ``fate`` column), including zero counts.

    A single aggregation by enrolment key counts all four tables and determines whether each key
    is enrolled and labelled. This avoids joining or shuffling raw click records.
    """
    course_lookup_df = assessments.select(
        "id_assessment", *COURSE_KEY, F.lit(True).alias("known")
    )
    enriched_submissions_df = submissions.join(
        course_lookup_df, "id_assessment", "left"
    )
    tagged_df = union_by_name(
        [
            _tag_with_table_name(
                clean_enrolments(enrolments),
                ENROLMENTS,
                is_labelled().alias("labelled"),
            ),
            _tag_with_table_name(registrations, REGISTRATIONS),
            _tag_with_table_name(clicks, CLICKS),
            _tag_with_table_name(
                enriched_submissions_df, SUBMISSIONS, F.isnull("known").alias("orphan")
            ),
        ]
    )
    table_names = [table.name for table in STATUSES_BY_TABLE]
    rows_per_table = F.map_from_arrays(
        F.lit(table_names),
        F.array(*(F.count_if(F.col("table_name") == name) for name in table_names)),
    )
    status = (
        F.when(F.col("orphan"), UNKNOWN_ASSESSMENT)
        .when(F.isnull("labelled"), NO_ENROLMENT)
        .when(F.col("labelled"), USED)
        .otherwise(NO_OUTCOME)
    )
    counts_df = (
        tagged_df.fillna({"orphan": False})
        .groupBy(*ENROLMENT_KEY, "orphan")
        .agg(F.max("labelled").alias("labelled"), rows_per_table.alias("rows"))
        .select(status.alias("fate"), F.explode("rows").alias("table_name", "n"))
    )
    zero_counts_df = create_local_df(
        enrolments.sparkSession,
        [
            (table.name, status, 0)
            for table, statuses in STATUSES_BY_TABLE.items()
            for status in statuses
        ],
        "table_name string, fate string, n bigint",
    )
    return (
        union_by_name([zero_counts_df, counts_df.filter(F.col("n") > 0)])
        .groupBy("table_name", "fate")
        .agg(F.sum("n").alias("n"))
    )


def _tag_with_table_name(df: DataFrame, table: Table, *extra_cols) -> DataFrame:
    return df.select(*ENROLMENT_KEY, F.lit(table.name).alias("table_name"), *extra_cols)
