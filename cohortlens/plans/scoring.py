"""Jobs that save a pass/fail model with its preprocessing state and use it to score enrolments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import (
    CLASS_TARGETS,
    DEFAULTS,
    ENROLMENT_PREDICTORS,
    PASS_FAIL,
    Settings,
)
from cohortlens.models.linear import LinearModel
from cohortlens.models.stored import StoredModel
from cohortlens.operators import cleaning, rollups, statistics
from cohortlens.operators.encoding import FeatureEncoder
from cohortlens.operators.merging import upsert_rows
from cohortlens.plans.deliveries import QUARANTINE
from cohortlens.plans.enrolments import join_enrolment_sources
from cohortlens.plans.features import FEATURE_CATALOG, enrolment_examples
from cohortlens.runtime import materialise, create_local_df
from cohortlens.schema import (
    CLICKS,
    CSV_FILES,
    ENROLMENT_KEY,
    ENROLMENTS,
    REGISTRATIONS,
    STORED_MODELS,
)
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources import deliveries
from cohortlens.sources.inputs import Inputs, Source

FILL_VALUES = "fill_values"
CLASSIFIER = "classifier.json"


def batch_scoring(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all enrolments, including unlabelled ones, with a saved pass/fail model.

    Without ``model_dir``, a logistic regression is first trained on the labelled enrolments and
    saved to ``out_dir/model``. Scoring does not refit the model or its preprocessing.
    """
    out = OutputFolder.open(spark, out_dir, "batch_scoring")
    columns = [*ENROLMENT_KEY, *ENROLMENT_PREDICTORS.columns, *CLASS_TARGETS]
    enrolments = join_enrolment_sources(Inputs(spark, source), columns).select(columns)
    if model_dir is None:
        enrolments = materialise(enrolments)
        model_dir = out.path("model")
        _train(
            enrolments.filter(cleaning.is_labelled()),
            OutputFolder(spark, model_dir),
            settings,
        )
    return out.store("scores", _score(enrolments, OutputFolder(spark, model_dir)))


def stored_model_scoring(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Score incoming enrolments with the latest model in ``stored_models``, without refitting.

    Features combine existing and incoming registrations and clicks. Rejected lines are
    quarantined. Raises an error if no model has been stored.
    """
    inputs = Inputs(spark, source)
    out = OutputFolder.open(spark, out_dir, "stored_model_scoring")
    model = StoredModel.latest(inputs.read(STORED_MODELS))
    files = inputs.read(CSV_FILES)
    lines = materialise(
        deliveries.parse_lines(files, [ENROLMENTS, REGISTRATIONS, CLICKS])
    )
    get_incoming = partial(deliveries.latest_rows, lines)
    enrolments = cleaning.join_on_enrolment_key(
        cleaning.clean_enrolments(get_incoming(ENROLMENTS)),
        upsert_rows(
            inputs.read(REGISTRATIONS), get_incoming(REGISTRATIONS), ENROLMENT_KEY
        ),
        rollups.activity_per_enrolment(
            inputs.read(CLICKS).unionByName(get_incoming(CLICKS))
        ),
    )
    scores = _fill_missing(enrolments, model.registration_median).select(
        *ENROLMENT_KEY,
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        model.probability(ENROLMENT_PREDICTORS).alias("probability"),
    )
    scores = scores.withColumn("y_pred", (F.col("probability") > 0.5).cast("int"))
    return out.store_all(
        {"scores": scores, QUARANTINE: deliveries.rejected_lines(lines)}
    )["scores"]


def _train(
    labelled_df: DataFrame, model_folder: OutputFolder, settings: Settings
) -> None:
    spark = model_folder.spark
    median_day = statistics.median(labelled_df, "date_registration")
    examples = enrolment_examples(
        _fill_missing(labelled_df, median_day), PASS_FAIL, settings
    )
    LinearModel.fit(examples, settings).save(spark, model_folder.path(CLASSIFIER))
    model_folder.store_all(
        {
            FEATURE_CATALOG: examples.encoder.catalog(spark),
            FILL_VALUES: create_local_df(
                spark, [(median_day,)], "date_registration double"
            ),
        }
    )


def _score(enrolments: DataFrame, model_folder: OutputFolder) -> DataFrame:
    model = LinearModel.load(model_folder.spark, model_folder.path(CLASSIFIER))
    encoder = FeatureEncoder.from_catalog(model_folder.load(FEATURE_CATALOG))
    imputed_df = _fill_missing(
        enrolments, model_folder.load(FILL_VALUES).first().date_registration
    )
    is_labelled = cleaning.is_labelled().alias("labelled")
    return model.predict(
        imputed_df.select(*ENROLMENT_KEY, is_labelled, encoder.scaled())
    ).select(
        *ENROLMENT_KEY,
        "labelled",
        F.col("probabilities")[1].alias("probability"),
        "y_pred",
    )


def _fill_missing(enrolments: DataFrame, median_day: float | None) -> DataFrame:
    return cleaning.fill_registration(cleaning.fill_activity(enrolments), median_day)


JOBS = (batch_scoring, stored_model_scoring)
