"""The end-to-end study pipeline, split into resumable stages that each persist their results."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import files
from cohortlens.domain import (
    COMPLETION,
    DEFAULTS,
    MAIN_TASKS,
    PASS_FAIL,
    TASKS,
    Settings,
    Task,
)
from cohortlens.models.comparison import Comparison, compare_models
from cohortlens.operators import reporting
from cohortlens.operators.combine import union_by_name
from cohortlens.plans import summary
from cohortlens.plans.database import table_inventory, validate_database
from cohortlens.plans.enrolments import ANALYTIC_TABLE, MISSING_VALUES, analytic_table
from cohortlens.plans.exploration import explore
from cohortlens.plans.features import enrolment_examples, task_examples
from cohortlens.plans.segments import sweep
from cohortlens.runtime import run_in_parallel, create_local_df
from cohortlens.schema import (
    ANALYTIC_SOURCES,
    COHORT_ASSESSMENTS,
    COHORT_CLICKS,
    WORKBOOKS,
    Table,
)
from cohortlens.sinks.document import read_document, write_document
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source

CLEANING = "cleaning"
EXPLORATION = "exploration"
MODELS = "models"
SECOND_COHORT = "second_cohort"
REPORT = "report"

# Maps each stage to all of its upstream stages, including transitive dependencies.
STAGES = {
    CLEANING: (),
    EXPLORATION: (CLEANING,),
    MODELS: (CLEANING,),
    SECOND_COHORT: (),
    REPORT: (CLEANING, EXPLORATION, MODELS, SECOND_COHORT),
}
BEST_MODELS_SCHEMA = "task string, n_train bigint, n_test bigint, metric string, best_model string, value double"


def full_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all stages for both cohorts, overwriting existing outputs; return the metric report."""
    study = Study(source, OutputFolder.open(spark, out_dir, "full_study"), settings)
    study.run()
    return study.result(REPORT, "metrics")


def staged_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the source, run any pending stages and return the best model for each task.

    If validation fails, skip training and return an empty DataFrame.
    """
    out = OutputFolder.open(spark, out_dir, "staged_study")
    validation_folder = out.child("validation")
    validation_folder.store("tables", table_inventory(spark, source))
    if validate_database(spark, source, validation_folder.root).first().n_problems:
        return create_local_df(spark, [], BEST_MODELS_SCHEMA)
    study = Study(source, out, settings)
    study.resume()
    return study.result(REPORT, "best_models")


def study_stage(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    stage: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a single stage of the study in ``out_dir`` and return the status of every stage."""
    study = Study(source, OutputFolder(spark, out_dir), settings)
    study.run_stage(stage)
    statuses = [(name, study.is_done(name)) for name in STAGES]
    return create_local_df(spark, statuses, "stage string, done boolean")


def summary_json_export(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the study, write its JSON summary and return it flattened to one row per leaf."""
    study = Study(
        source, OutputFolder.open(spark, out_dir, "summary_json_export"), settings
    )
    study.run()
    return read_document(spark, study.summary_path, summary.MAX_DEPTH)


@dataclass(frozen=True)
class Study:
    """A study pipeline that reads ``source`` and writes each stage to a subfolder of ``out``.

    Stages share only their persisted results, so each can run in a separate Spark session.
    """

    source: Source
    out: OutputFolder
    settings: Settings = DEFAULTS

    @property
    def summary_path(self) -> str:
        return self.out.child(REPORT).path("summary.json")

    def result(self, stage: str, name: str) -> DataFrame:
        """Load one of a stage's output tables."""
        return self.out.child(stage).load(name)

    def comparison(self, task: Task) -> Comparison:
        """Return the persisted model comparison for a task."""
        stage = MODELS if task in MAIN_TASKS else SECOND_COHORT
        return Comparison(task, self.out.child(stage).child(task.name))

    def is_done(self, stage: str) -> bool:
        """Return whether the stage has completed for the current source version and settings."""
        spark = self.out.spark
        marker_path = self._marker(stage)
        done_state = self._done
        return (
            files.exists(spark, marker_path)
            and files.read_text(spark, marker_path) == done_state
        )

    def run(self) -> None:
        """Rerun every stage. Fail before overwriting any output if the source is unreadable."""
        inputs = Inputs(self.out.spark, self.source)
        run_in_parallel(
            inputs.spark,
            [partial(inputs.read, table) for table in _source_tables(inputs)],
        )
        self._invalidate(list(STAGES))
        self.resume()

    def resume(self) -> None:
        """Run the pending stages, executing independent ones in parallel."""
        pending = self._invalidate(
            [stage for stage in STAGES if not self.is_done(stage)]
        )

        def run_pending(*stages: str) -> None:
            steps = [
                partial(self._execute, stage) for stage in stages if stage in pending
            ]
            run_in_parallel(self.out.spark, steps)

        def run_main_cohort() -> None:
            run_pending(CLEANING)
            run_pending(MODELS, EXPLORATION)

        run_in_parallel(
            self.out.spark, [run_main_cohort, partial(run_pending, SECOND_COHORT)]
        )
        run_pending(REPORT)

    def run_stage(self, stage: str) -> None:
        """Run one stage and invalidate its downstream stages."""
        if unmet_deps := [dep for dep in STAGES[stage] if not self.is_done(dep)]:
            raise RuntimeError(
                f"stage {stage} needs the stages {unmet_deps} to be run first"
            )
        self._invalidate([stage])
        self._execute(stage)

    def _invalidate(self, stages: list[str]) -> list[str]:
        """Mark ``stages`` and their downstream stages as pending; return all affected stages."""
        affected = [
            stage for stage, deps in STAGES.items() if {stage, *deps} & set(stages)
        ]
        for stage in reversed(affected):
            self._mark(stage, "pending")
        return affected

    def _execute(self, stage: str) -> None:
        handlers = {
            CLEANING: self._clean,
            EXPLORATION: self._explore,
            MODELS: self._model,
            SECOND_COHORT: self._model_second_cohort,
            REPORT: self._report,
        }
        done_state = self._done
        handlers[stage](self.out.child(stage))
        self._mark(stage, done_state)

    def _clean(self, folder: OutputFolder) -> None:
        analytic_table(folder.spark, self.source, folder.root)

    def _explore(self, folder: OutputFolder) -> None:
        explore(self.result(CLEANING, ANALYTIC_TABLE), folder)

    def _model(self, folder: OutputFolder) -> None:
        analytic_df = self.result(CLEANING, ANALYTIC_TABLE)

        def compare(task: Task) -> None:
            examples = enrolment_examples(analytic_df, task, self.settings)
            compare_models(examples, folder.child(task.name), self.settings)

        sweep_k = partial(sweep, analytic_df, folder.child("kmeans"), self.settings)
        run_in_parallel(
            folder.spark, [*(partial(compare, task) for task in MAIN_TASKS), sweep_k]
        )

    def _model_second_cohort(self, folder: OutputFolder) -> None:
        examples = task_examples(folder.spark, self.source, COMPLETION, self.settings)
        compare_models(examples, folder.child(COMPLETION.name), self.settings)

    def _report(self, folder: OutputFolder) -> None:
        steps = (self._report_metrics, self._report_winners, self._report_summary)
        run_in_parallel(folder.spark, [partial(step, folder) for step in steps])

    def _report_metrics(self, folder: OutputFolder) -> None:
        silhouette_df = self.result(MODELS, "kmeans/ratings").select(
            F.lit("kmeans").alias("tarea"),
            F.format_string("k=%d", "k").alias("modelo"),
            F.lit("silhouette").alias("metrica"),
            F.col("silhouette").alias("valor"),
        )
        report_df = union_by_name(
            [reporting.metric_report(self._scores()), silhouette_df]
        )
        # The report is small (one row per model and metric), so write it as a single file.
        sorted_df = report_df.coalesce(1).sortWithinPartitions(
            "tarea", "modelo", "metrica"
        )
        folder.export_csv("metrics_csv", folder.store("metrics", sorted_df))

    def _report_winners(self, folder: OutputFolder) -> None:
        pass_fail = self.comparison(PASS_FAIL)
        best_df = self._scores().filter("is_best")
        best_models_df = best_df.select(
            "task",
            "n_train",
            "n_test",
            reporting.by_task(lambda task: F.lit(task.selection_metric)).alias(
                "metric"
            ),
            F.col("model").alias("best_model"),
            reporting.by_task(lambda task: F.col(task.selection_metric)).alias("value"),
        )
        cols = ["model", *summary.POSITIVE_CLASS_SCORES.values()]
        folder.store_all(
            {
                "best_models": best_models_df,
                "pass_fail_confusion": reporting.filter_by_tasks(
                    best_df, [PASS_FAIL]
                ).select(cols),
                "pass_fail_top_features": reporting.top_features(
                    pass_fail.importances()
                ),
            }
        )

    def _report_summary(self, _: OutputFolder) -> None:
        profile = summary.profile_leaves(
            self.result(EXPLORATION, "outcomes"),
            self.result(CLEANING, MISSING_VALUES),
            self.result(EXPLORATION, "describe"),
            self.result(EXPLORATION, "shape"),
        )
        results = [summary.comparison_leaves(self.comparison(task)) for task in TASKS]
        clusterings = summary.clustering_leaves(self.result(MODELS, "kmeans/ratings"))
        sections = [summary.OUTCOME_SECTION, summary.MISSING_SECTION]
        write_document(
            self.summary_path, union_by_name([profile, *results, clusterings]), sections
        )

    def _scores(self) -> DataFrame:
        return union_by_name(self.comparison(task).scores() for task in TASKS)

    @cached_property
    def _done(self) -> str:
        """Completion marker text, cached up front so a mid-run source change is detected later."""
        inputs = Inputs(self.out.spark, self.source)
        return f"done for source {inputs.version(_source_tables(inputs))} with {self.settings}"

    def _marker(self, stage: str) -> str:
        return self.out.child("_stages").path(stage)

    def _mark(self, stage: str, state: str) -> None:
        files.write_text(self.out.spark, self._marker(stage), state)


def _source_tables(inputs: Inputs) -> list[Table]:
    use_workbooks = inputs.locations.workbook_folder is not None
    cohort_tables = (
        [WORKBOOKS] if use_workbooks else [COHORT_ASSESSMENTS, COHORT_CLICKS]
    )
    return [*ANALYTIC_SOURCES, *cohort_tables]


JOBS = (full_study, staged_study, study_stage, summary_json_export)
