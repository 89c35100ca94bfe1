"""The structure of the study's JSON summary. Downstream consumers depend on these keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import MAIN_TASKS
from cohortlens.functions.numeric import REPORTED_DECIMALS
from cohortlens.models.comparison import Comparison
from cohortlens.operators.combine import union_by_name
from cohortlens.sinks.document import to_leaves

PROFILE, RESULTS = "eda", "resultados"
OUTCOME_SECTION = (PROFILE, "distribucion_final_result")
MISSING_SECTION = (PROFILE, "missing_imputados")
MAX_DEPTH = 6

# Mappings from JSON key to source column.
STATISTICS = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "q25",
    "50%": "q50",
    "75%": "q75",
    "max": "max_value",
}
POSITIVE_CLASS_SCORES = {
    "TP": "tp",
    "FP": "fp",
    "TN": "tn",
    "FN": "fn",
    "precision": "precision",
    "recall": "recall",
    "f1_score": "f1_score",
}
BEST_MODEL_FIELDS = {"mejor": "model", "n_train": "n_train", "n_test": "n_test"}


def profile_leaves(
    outcomes_df: DataFrame,
    missing_df: DataFrame,
    stats_df: DataFrame,
    shape_df: DataFrame,
) -> DataFrame:
    """Return JSON leaves for the analytic table's profile, rounded to four decimal places."""
    variable = F.col("variable")
    row_count_df = outcomes_df.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    statistics = [(key, _rounded(column)) for key, column in STATISTICS.items()]
    return union_by_name(
        [
            to_leaves(row_count_df, [PROFILE], [("n_filas", "n")]),
            to_leaves(outcomes_df, OUTCOME_SECTION, [(F.col("final_result"), "n")]),
            to_leaves(missing_df, MISSING_SECTION, [(variable, "n_missing")]),
            to_leaves(stats_df, [PROFILE, "describe", variable], statistics),
            to_leaves(
                shape_df, [PROFILE, "kurtosis"], [(variable, _rounded("kurtosis"))]
            ),
            to_leaves(shape_df, [PROFILE, "skew"], [(variable, _rounded("skew"))]),
        ]
    )


def comparison_leaves(comparison: Comparison) -> DataFrame:
    """Return unrounded leaves for a task's split sizes, best model, metrics and importances."""
    task = comparison.task
    scores_df = comparison.scores()
    section = [RESULTS, task.name]
    model_path = [*section, "metricas", F.col("model")]
    dfs = [
        to_leaves(scores_df.filter("is_best"), section, BEST_MODEL_FIELDS.items()),
        to_leaves(scores_df, model_path, task.metrics.items()),
    ]
    if task.is_binary:
        dfs.append(
            to_leaves(
                scores_df, [*model_path, "f1_manual"], POSITIVE_CLASS_SCORES.items()
            )
        )
    if task in MAIN_TASKS:
        feature_fields = [(F.col("feature"), "importance")]
        dfs.append(
            to_leaves(
                comparison.importances(), [*section, "importancias"], feature_fields
            )
        )
    return union_by_name(dfs)


def clustering_leaves(scores_df: DataFrame) -> DataFrame:
    """Return JSON leaves with the silhouette score for each cluster count ``k``."""
    section = [RESULTS, "no_supervisado", F.col("k")]
    return to_leaves(scores_df, section, [("k", "k"), ("silhouette", "silhouette")])


def _rounded(column: str) -> Column:
    return F.bround(column, REPORTED_DECIMALS)
