"""Jobs that evaluate pass/fail models per module and per cutoff day."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, ENROLMENT_PREDICTORS, PASS_FAIL, Settings
from cohortlens.models.comparison import predict_test_cases
from cohortlens.models.linear import LinearModel
from cohortlens.models.per_group import fit_per_group, predict_per_group
from cohortlens.operators import cleaning, metrics, rollups
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.splitting import TEST, TRAIN
from cohortlens.plans.enrolments import analytic_rows
from cohortlens.plans.features import enrolment_examples, task_examples
from cohortlens.runtime import run_in_parallel, materialise
from cohortlens.schema import CLICKS, ENROLMENT_KEY
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source

CUTOFF_DAYS = (30, 60, 90)
MODULE = "code_module"


def module_pass_fail_models(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and evaluate a logistic regression per module, using the global features and split.

    Modules with no test rows, or with only one class in their training set, are not evaluated.
    """
    out = OutputFolder.open(spark, out_dir, "module_pass_fail_models")
    examples = task_examples(spark, source, PASS_FAIL, settings)
    models = fit_per_group(
        examples.train, MODULE, len(examples.encoder.names), out, settings
    )
    test_df = examples.test.select(
        *ENROLMENT_KEY, F.col("y_true").alias("y_test"), "features"
    )
    predictions = out.store("predictions", predict_per_group(test_df, models, MODULE))
    counts = examples.rows.groupBy(MODULE).agg(
        F.count("*").alias("n_rows"),
        F.sum("y_true").alias("n_passed"),
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.count_if(F.col("split") == TEST).alias("n_test"),
    )
    return _with_metrics(counts, predictions, MODULE)


def early_pass_fail(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff_days: Sequence[int] = CUTOFF_DAYS,
) -> DataFrame:
    """Evaluate the logistic pass/fail model using only the clicks up to each cutoff day.

    The click log is read once, and all cutoffs use the same enrolments and train/test split.
    """
    inputs = Inputs(spark, source)
    out = OutputFolder.open(spark, out_dir, "early_pass_fail")
    static_columns = [
        c for c in ENROLMENT_PREDICTORS.columns if c not in rollups.ACTIVITY_COLUMNS
    ]
    activity_by_cutoff = rollups.activity_until(inputs.read(CLICKS), cutoff_days)
    enrolments, stored_activity = run_in_parallel(
        spark,
        [
            lambda: analytic_rows(
                inputs, [*ENROLMENT_KEY, *static_columns, PASS_FAIL.target]
            ),
            lambda: out.store(
                "activity", activity_by_cutoff, partition_by=["cutoff_day"]
            ),
        ],
    )

    def fit_predict(day: int) -> tuple[DataFrame, DataFrame]:
        activity = stored_activity.filter(F.col("cutoff_day") == day).drop("cutoff_day")
        df = materialise(
            cleaning.fill_activity(cleaning.join_on_enrolment_key(enrolments, activity))
        )
        examples = enrolment_examples(df, PASS_FAIL, settings)
        model = LinearModel.fit(examples, settings)
        counts = df.agg(
            F.lit(day).alias("cutoff_day"),
            F.coalesce(F.sum("vle_interacciones"), F.lit(0)).alias("n_interactions"),
            F.coalesce(F.sum("vle_total_clics"), F.lit(0)).alias("total_clicks"),
            F.lit(examples.n_train).cast("bigint").alias("n_train"),
            F.lit(examples.n_test).cast("bigint").alias("n_test"),
        )
        return counts, predict_test_cases(examples, model).withColumn(
            "cutoff_day", F.lit(day)
        )

    counts, predictions = zip(
        *run_in_parallel(spark, [partial(fit_predict, day) for day in cutoff_days])
    )
    return _with_metrics(
        union_by_name(counts),
        out.store("predictions", union_by_name(predictions)),
        "cutoff_day",
    )


def _with_metrics(counts: DataFrame, predictions: DataFrame, group: str) -> DataFrame:
    metrics_df = metrics.classifier_scores(predictions, [group])
    return counts.join(
        metrics_df.select(group, "accuracy", "f1_macro", "roc_auc"), group, "left"
    )


JOBS = (module_pass_fail_models, early_pass_fail)
