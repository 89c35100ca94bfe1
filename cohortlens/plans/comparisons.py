"""Jobs that compare a task's three models and report feature importances."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import (
    BOOSTING,
    COMPLETION,
    DEFAULTS,
    FOREST,
    MAIN_TASKS,
    OUTCOME,
    PASS_FAIL,
    SCORE,
    Settings,
    Task,
)
from cohortlens.models.comparison import compare_models
from cohortlens.models.examples import Examples
from cohortlens.models.linear import LinearModel
from cohortlens.models.supervised import fit_models
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.reporting import top_features
from cohortlens.plans.cohort import WORKBOOK_REPORT, read_workbooks
from cohortlens.plans.features import (
    enrolment_examples,
    model_inputs,
    task_examples,
    workbook_examples,
)
from cohortlens.runtime import run_in_parallel
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Source
from cohortlens.sources.workbooks import OK


def pass_fail_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare three pass/fail classifiers; write predictions, confusion matrix and importances."""
    return _build_scoreboard(spark, source, PASS_FAIL, out_dir, settings)


def outcome_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare three outcome classifiers; write predictions, confusion matrix and importances."""
    return _build_scoreboard(spark, source, OUTCOME, out_dir, settings)


def score_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare three regressors for the mean score; write predictions and importances."""
    return _build_scoreboard(spark, source, SCORE, out_dir, settings)


def cohort_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare three classifiers for second-cohort assessment completion; write predictions."""
    return _build_scoreboard(spark, source, COMPLETION, out_dir, settings)


def workbook_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the second-cohort study from raw workbooks, reporting and skipping invalid files."""
    workbooks = read_workbooks(spark, source)
    out = OutputFolder.open(spark, out_dir, "workbook_study")
    valid_files = out.store(WORKBOOK_REPORT, workbooks.report()).filter(
        F.col("status") == OK
    )
    examples = workbook_examples(workbooks, settings)
    finished_df = examples.rows.filter(F.col("y_true") == 1)
    scoreboard = compare_models(examples, out, settings).scoreboard()
    return scoreboard.select(
        "model",
        valid_files.agg(F.count("*")).scalar().alias("n_workbooks"),
        finished_df.agg(F.count("*")).scalar().alias("n_finished"),
        *scoreboard.drop("model").columns,
    )


def tree_importances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return normalised impurity-based feature importances for the main tasks' tree models."""

    def compute_importances(examples: Examples) -> DataFrame:
        models = fit_models(examples, [FOREST, BOOSTING], settings)
        return union_by_name(model.importances(spark) for model in models)

    return _run_for_main_tasks(spark, source, settings, compute_importances)


def coefficient_importances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return standardised feature coefficients, per class, for the main tasks' linear models."""

    def compute_coefficients(examples: Examples) -> DataFrame:
        return LinearModel.fit(examples, settings).coefficients(spark)

    return _run_for_main_tasks(spark, source, settings, compute_coefficients)


def top_importances(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the fifteen most important features of each main task's best model."""
    out = OutputFolder.open(spark, out_dir, "top_importances")

    def compute_importances(examples: Examples) -> DataFrame:
        return compare_models(
            examples, out.child(examples.task.name), settings
        ).importances()

    return top_features(
        _run_for_main_tasks(spark, source, settings, compute_importances)
    )


def _build_scoreboard(
    spark: SparkSession,
    source: Source,
    task: Task,
    out_dir: str | None,
    settings: Settings,
) -> DataFrame:
    out = OutputFolder.open(spark, out_dir, task.name)
    return compare_models(
        task_examples(spark, source, task, settings), out, settings
    ).scoreboard()


def _run_for_main_tasks(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    work: Callable[[Examples], DataFrame],
) -> DataFrame:
    """Run ``work`` for the three main tasks on one shared analytic table and union the results."""
    input_df = model_inputs(spark, source, [task.target for task in MAIN_TASKS])

    def run_task(task: Task) -> DataFrame:
        return work(enrolment_examples(input_df, task, settings))

    return union_by_name(
        run_in_parallel(spark, [partial(run_task, task) for task in MAIN_TASKS])
    )


JOBS = (
    pass_fail_study,
    outcome_study,
    score_study,
    cohort_study,
    workbook_study,
    coefficient_importances,
    tree_importances,
    top_importances,
)
