"""Cross-validation job for selecting the pass/fail classifier."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, ENROLMENT_PREDICTORS, PASS_FAIL, Settings
from cohortlens.models.examples import Examples
from cohortlens.models.supervised import fit_models
from cohortlens.operators import cleaning, metrics, reporting, statistics
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.encoding import FeatureEncoder
from cohortlens.operators.splitting import TEST, TRAIN, assign_folds
from cohortlens.plans.enrolments import join_enrolment_sources
from cohortlens.runtime import run_in_parallel, materialise
from cohortlens.schema import ENROLMENT_KEY
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source

N_FOLDS = 5


def cross_validated_selection(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the pass/fail classifier using five-fold cross-validation grouped by student.

    To prevent data leakage, a student's enrolments share one fold, and the imputation median,
    category levels and scaling are refitted on each training split. Per-fold scores for each model
    are written to ``fold_scores``. The result is empty if there are fewer students than folds.
    """
    out = OutputFolder.open(spark, out_dir, "cross_validated_selection")
    columns = [*ENROLMENT_KEY, *ENROLMENT_PREDICTORS.columns, PASS_FAIL.target]
    joined = join_enrolment_sources(Inputs(spark, source), columns).filter(
        cleaning.is_labelled()
    )
    labelled = materialise(cleaning.fill_activity(joined.select(columns)))
    folds = assign_folds(labelled, "id_student", N_FOLDS, settings.seed)
    rows = materialise(labelled.join(folds, "id_student"))
    fold_tasks = [
        partial(_predict_fold, rows, fold, out, settings) for fold in range(N_FOLDS)
    ]
    predictions = union_by_name(run_in_parallel(spark, fold_tasks))

    group_cols = ["model", "fold"]
    counts = metrics.confusion_counts(
        predictions.withColumnRenamed("y_true", "y_test"), group_cols
    )
    fold_scores = out.store("fold_scores", metrics.macro_scores(counts, group_cols))
    mean_scores = fold_scores.groupBy(F.lit(PASS_FAIL.name).alias("task"), "model").agg(
        F.avg("f1_macro").alias("cv_f1_macro")
    )
    ranked = F.broadcast(reporting.mark_best(mean_scores, ["task"], "cv_f1_macro"))
    return predictions.join(ranked, "model").select(
        *predictions.columns, "cv_f1_macro", "is_best"
    )


def _predict_fold(
    rows: DataFrame, fold: int, out: OutputFolder, settings: Settings
) -> DataFrame:
    is_train = F.col("fold") != fold
    median_day = statistics.median(rows.filter(is_train), "date_registration")
    rows = cleaning.fill_registration(rows, median_day)
    encoder = FeatureEncoder.fit(
        rows.filter(is_train), ENROLMENT_PREDICTORS, settings.max_features
    )
    split = F.when(is_train, TRAIN).otherwise(TEST)
    examples = Examples.of(rows, ENROLMENT_KEY, PASS_FAIL, encoder, split)
    predictions = (
        model.predict(examples.test).select(
            *ENROLMENT_KEY,
            F.lit(model.name).alias("model"),
            F.lit(fold).alias("fold"),
            "y_true",
            F.col("probabilities")[1].alias("probability"),
            "y_pred",
        )
        for model in fit_models(examples, PASS_FAIL.models, settings)
    )
    return out.store(f"predictions/fold_{fold}", union_by_name(predictions))


JOBS = (cross_validated_selection,)
