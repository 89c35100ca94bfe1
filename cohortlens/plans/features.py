"""Jobs that encode model features and create train/test splits."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import (
    CLASS_TARGETS,
    COHORT_PREDICTORS,
    COMPLETION,
    DEFAULTS,
    ENROLMENT_PREDICTORS,
    SCORE,
    Settings,
    Task,
)
from cohortlens.models.examples import Examples
from cohortlens.operators import cleaning
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.encoding import FeatureEncoder
from cohortlens.operators.splitting import class_quotas, split_column
from cohortlens.operators.statistics import unpivot_variables
from cohortlens.plans.cohort import cohort_table, label_workbooks, read_workbooks
from cohortlens.plans.enrolments import analytic_rows
from cohortlens.runtime import run_in_parallel, materialise
from cohortlens.schema import COHORT_ASSESSMENTS, ENROLMENT_KEY, ENROLMENTS
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source
from cohortlens.sources.workbooks import ROW_KEY, Workbooks

FEATURE_CATALOG = "feature_catalog"


def feature_catalog(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit the encoder and write feature positions, names, levels, means and standard deviations."""
    encoder = FeatureEncoder.fit(model_inputs(spark, source, ()), ENROLMENT_PREDICTORS)
    out = OutputFolder.open(spark, out_dir, "feature_catalog")
    return out.store(FEATURE_CATALOG, encoder.catalog(spark))


def feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each enrolment as a vector of numeric and one-hot encoded categorical features."""
    df = model_inputs(spark, source, CLASS_TARGETS)
    encoder = FeatureEncoder.fit(df, ENROLMENT_PREDICTORS)
    return df.select(*ENROLMENT_KEY, *CLASS_TARGETS, encoder.raw())


def scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each enrolment as a standardised feature vector for classification and clustering."""
    df = with_scaled_features(model_inputs(spark, source, CLASS_TARGETS))
    return df.select(*ENROLMENT_KEY, *CLASS_TARGETS, "features")


def cohort_features(spark: SparkSession, source: Source) -> DataFrame:
    """Encode and standardise the second-cohort predictors present in the input."""
    df = materialise(cohort_table(spark, source))
    encoder = FeatureEncoder.fit(df, COHORT_PREDICTORS)
    return df.select(*COHORT_ASSESSMENTS.key, COMPLETION.target, encoder.scaled())


def split_quotas(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each classification target can be stratified, and its test size per class."""
    inputs = Inputs(spark, source)
    enrolments = cleaning.labelled_enrolments(inputs.read(ENROLMENTS))
    cohort = inputs.read(COHORT_ASSESSMENTS).select(cleaning.finished_flag())
    labels = union_by_name(
        [
            unpivot_variables(enrolments, CLASS_TARGETS, data_type="int"),
            unpivot_variables(cohort, [COMPLETION.target], data_type="int"),
        ]
    )
    class_counts = (
        labels.groupBy("variable", "value").count().toDF("target", "label", "n_rows")
    )
    return class_quotas(class_counts, settings.test_share)


def stratified_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create a stratified train/test split of the enrolments for each classification target."""
    df = analytic_rows(Inputs(spark, source), [*ENROLMENT_KEY, *CLASS_TARGETS])
    split_fns = [
        partial(split_column, df, ENROLMENT_KEY, name, settings)
        for name in CLASS_TARGETS
    ]
    return df.withColumns(
        dict(zip(("split_bin", "split_ord"), run_in_parallel(spark, split_fns)))
    )


def holdout_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the enrolments that have a score into training and test sets for regression."""
    df = cleaning.filter_scored(
        analytic_rows(Inputs(spark, source), [*ENROLMENT_KEY, SCORE.target])
    )
    return df.withColumn("split", split_column(df, ENROLMENT_KEY, settings=settings))


def model_inputs(
    spark: SparkSession, source: Source, targets: Sequence[str]
) -> DataFrame:
    """Select the key columns, predictors and ``targets`` from the analytic table."""
    columns = [*ENROLMENT_KEY, *ENROLMENT_PREDICTORS.columns, *targets]
    return analytic_rows(Inputs(spark, source), columns)


def with_scaled_features(rows: DataFrame) -> DataFrame:
    """Add a ``features`` column, standardised over all rows, to a materialised analytic table."""
    return rows.select("*", FeatureEncoder.fit(rows, ENROLMENT_PREDICTORS).scaled())


def enrolment_examples(
    rows: DataFrame, task: Task, settings: Settings = DEFAULTS
) -> Examples:
    """Encode and split a materialised analytic table for one of the three main tasks."""
    return Examples.prepare(rows, ENROLMENT_KEY, task, ENROLMENT_PREDICTORS, settings)


def workbook_examples(workbooks: Workbooks, settings: Settings = DEFAULTS) -> Examples:
    """Encode and split the workbook rows, dropping predictors missing from every workbook."""
    df = materialise(label_workbooks(workbooks).drop(*workbooks.absent_columns()))
    return Examples.prepare(df, ROW_KEY, COMPLETION, COHORT_PREDICTORS, settings)


def task_examples(
    spark: SparkSession, source: Source, task: Task, settings: Settings = DEFAULTS
) -> Examples:
    """Build a task's examples, reading the second cohort from the workbook folder if one is set."""
    if task is not COMPLETION:
        return enrolment_examples(
            model_inputs(spark, source, [task.target]), task, settings
        )
    if Inputs(spark, source).locations.workbook_folder:
        return workbook_examples(read_workbooks(spark, source), settings)
    df = materialise(cohort_table(spark, source))
    return Examples.prepare(
        df, COHORT_ASSESSMENTS.key, task, COHORT_PREDICTORS, settings
    )


JOBS = (
    feature_catalog,
    feature_matrix,
    scaled_features,
    cohort_features,
    split_quotas,
    stratified_split,
    holdout_split,
)
