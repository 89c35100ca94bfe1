"""Clean and label the raw data of both cohorts for modelling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import (
    AGE_BANDS,
    CLASS_TARGETS,
    DEPRIVATION_BANDS,
    ENROLMENT_PREDICTORS,
    MISSING_CATEGORY,
    OUTCOMES,
    PASSING_OUTCOMES,
)
from cohortlens.functions.text import ordinal_encode, strip
from cohortlens.operators.combine import left_join_skewed
from cohortlens.operators.rollups import (
    ACTIVITY_COLUMNS,
    SCORE_COLUMNS,
    activity_per_student,
)
from cohortlens.schema import ENROLMENT_KEY, ENROLMENTS

REGISTRATION_COLUMNS = ["date_registration", "date_unregistration"]
ANALYTIC_COLUMNS = [
    *ENROLMENTS.columns,
    *REGISTRATION_COLUMNS,
    *ACTIVITY_COLUMNS,
    *SCORE_COLUMNS,
    *CLASS_TARGETS,
    "imd_ord",
    "age_ord",
]


def with_targets(enrolments: DataFrame) -> DataFrame:
    """Add the binary pass target and the ordinal target (0 and null for an unknown outcome)."""
    outcome = F.col("final_result")
    return enrolments.withColumns(
        {
            "target_bin": F.when(outcome.isin(*PASSING_OUTCOMES), 1).otherwise(0),
            "target_ord": ordinal_encode(outcome, OUTCOMES),
        }
    )


def clean_enrolments(enrolments: DataFrame) -> DataFrame:
    """Trim categoricals, ordinal-encode bands (-1 if unknown) and add targets. Keeps all rows."""
    cleaned_categoricals = {
        name: F.coalesce(strip(F.col(name)), F.lit(MISSING_CATEGORY))
        for name in ("final_result", *ENROLMENT_PREDICTORS.categorical)
    }
    encoded_bands = {
        "imd_ord": _band_code("imd_band", DEPRIVATION_BANDS),
        "age_ord": _band_code("age_band", AGE_BANDS),
    }
    return with_targets(
        enrolments.withColumns({**cleaned_categoricals, **encoded_bands})
    )


def is_labelled() -> Column:
    """Return whether a cleaned enrolment has one of the four known outcomes."""
    return F.col("target_ord").isNotNull()


def labelled_enrolments(enrolments: DataFrame) -> DataFrame:
    """Clean the enrolments and keep those with a known outcome."""
    return clean_enrolments(enrolments).filter(is_labelled())


def filter_scored(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null mean score. Missing scores are never imputed."""
    return df.filter(F.col("score_medio").isNotNull())


def join_on_enrolment_key(enrolments: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Left join tables with one row per enrolment. All joins reuse the same key partitioning."""
    return reduce(lambda acc, df: acc.join(df, ENROLMENT_KEY, "left"), dfs, enrolments)


def fill_activity(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in any activity columns present, as no click records means no activity."""
    return df.fillna(0, [name for name in ACTIVITY_COLUMNS if name in df.columns])


def fill_registration(df: DataFrame, median_day: float | None) -> DataFrame:
    """Impute missing registration days with the median."""
    day = F.coalesce(F.col("date_registration").cast("double"), F.lit(median_day))
    return df.withColumn("date_registration", day)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the null count ``n_missing`` for each numeric predictor that has nulls."""
    counts = (
        F.count_if(F.isnull(name)).alias(name) for name in ENROLMENT_PREDICTORS.numeric
    )
    return (
        df.agg(*counts)
        .unpivot([], None, "variable", "n_missing")
        .filter("n_missing > 0")
    )


def finished_flag() -> Column:
    """Return the second cohort's target ``y``: 1 if 'finished', ignoring case and padding."""
    return (
        F.when(strip(F.col("status")).rlike(r"(?i)\Afinished\z"), 1)
        .otherwise(0)
        .alias("y")
    )


def label_cohort(assessments: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join second-cohort assessments to per-student activity and add the target."""
    activity = activity_per_student(clicks)
    return left_join_skewed(assessments, activity, ["guid_student_id"]).select(
        *assessments.drop("status").columns,
        *activity.drop("guid_student_id").columns,
        finished_flag(),
    )


def _band_code(column: str, bands: tuple[str, ...]) -> Column:
    return F.coalesce(ordinal_encode(strip(F.col(column)), bands), F.lit(-1))
