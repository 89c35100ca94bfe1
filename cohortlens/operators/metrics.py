"""Per-group evaluation metrics for DataFrames with ``y_test``, ``y_pred`` and ``y_score``.

Classification metrics are derived from ``confusion_counts``, so the input is scanned once and
large groups are reduced to a few confusion matrix cells before the first shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.moments import is_non_constant
from cohortlens.functions.numeric import (
    is_finite,
    safe_ratio,
    rounded_ratio,
    sum_if,
    to_decimal,
)
from cohortlens.operators.combine import join_null_safe, union_by_name
from cohortlens.operators.ranking import with_ranks
from cohortlens.operators.statistics import SKETCH_ACCURACY
from cohortlens.runtime import materialise

CONFUSION_COLUMNS = ["tp", "fp", "tn", "fn"]

# Number of evenly spaced quantiles that approximate each class's scores when estimating AUC.
SCORE_QUANTILES = 1000

# Maximum scored cases in a group ranked by a single task. It must also fit an average partition.
SMALL_GROUP_CASES = 100_000
# Maximum number of large-group keys to broadcast when separating small groups from large ones.
BROADCAST_GROUPS = 100_000
# Above this many cases per distinct score, it is cheaper to aggregate ties before shuffling.
CASES_PER_SCORE = 2
# Selects the smallest HyperLogLog sketch, which is accurate enough for the CASES_PER_SCORE check.
DISTINCT_SCORES_ERROR = 0.3


def complete_cases(predictions: DataFrame) -> DataFrame:
    """Keep rows where both ``y_test`` and ``y_pred`` are finite."""
    return predictions.filter(is_finite(F.col("y_test")) & is_finite(F.col("y_pred")))


def confusion_counts(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of complete cases for each observed (true, predicted) label pair."""
    cases = complete_cases(predictions)
    return cases.groupBy(*group, "y_test", "y_pred").agg(F.count("*").alias("n"))


def confusion_grid(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Expand ``confusion_counts`` to a square matrix per group, filling missing cells with 0."""
    labels = counts.select(
        *group, F.explode(F.array("y_test", "y_pred")).alias("y_test")
    )
    labels = labels.distinct()
    cells = join_null_safe(labels, labels.withColumnRenamed("y_test", "y_pred"), group)
    return (
        union_by_name([counts, cells.withColumn("n", F.lit(0))])
        .groupBy(*group, "y_test", "y_pred")
        .agg(F.sum("n").alias("n"))
    )


def macro_scores(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute accuracy and macro-averaged metrics over all true and predicted labels.

    MLlib's evaluator weights labels by support, which hides poor results on minority classes.
    """
    y_true = F.col("y_test")
    y_pred = F.col("y_pred")
    label = F.col("label")
    per_label = (
        counts.withColumn("label", F.explode(F.array_distinct(F.array(y_true, y_pred))))
        .groupBy(*group, "label")
        .agg(
            sum_if(y_true == label, F.col("n")).alias("actual"),
            sum_if(y_pred == label, F.col("n")).alias("predicted"),
            sum_if(y_true == y_pred, F.col("n")).alias("correct"),
        )
    )
    actual = F.col("actual")
    predicted = F.col("predicted")
    correct = F.col("correct")
    return per_label.groupBy(*group).agg(
        F.sum(actual).alias("n"),
        F.avg(safe_ratio(correct, predicted)).alias("precision_macro"),
        F.avg(safe_ratio(correct, actual)).alias("recall_macro"),
        F.avg(safe_ratio(2 * correct, actual + predicted)).alias("f1_macro"),
        safe_ratio(F.sum(correct), F.sum(actual)).alias("accuracy"),
    )


def one_vs_rest_scores(
    counts: DataFrame, group: Sequence[str], pos_labels: Column
) -> DataFrame:
    """Compute confusion counts and rounded precision, recall and F1 for each of ``pos_labels``."""
    is_positive = F.col("y_test") == F.col("positive_label")
    predicted_positive = F.col("y_pred") == F.col("positive_label")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        counts.withColumn("positive_label", F.explode(pos_labels))
        .groupBy(*group, "positive_label")
        .agg(
            sum_if(is_positive & predicted_positive, F.col("n")).alias("tp"),
            sum_if(~is_positive & predicted_positive, F.col("n")).alias("fp"),
            sum_if(~is_positive & ~predicted_positive, F.col("n")).alias("tn"),
            sum_if(is_positive & ~predicted_positive, F.col("n")).alias("fn"),
        )
        .withColumns(
            {
                "precision": rounded_ratio(tp, tp + fp),
                "recall": rounded_ratio(tp, tp + fn),
                "f1_score": rounded_ratio(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def error_scores(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE and R squared.

    R squared is null for a single case. For a constant target it is 1 for a perfect fit, else 0.
    """
    y_true = F.col("y_test").cast("double")
    error = y_true - F.col("y_pred")
    mse = F.avg(error * error)
    raw_r2 = 1 - F.try_divide(mse, F.var_pop(y_true))
    r2 = F.when(is_non_constant(y_true), raw_r2).otherwise((mse == 0).cast("double"))
    return (
        complete_cases(predictions)
        .groupBy(*group)
        .agg(
            F.count("*").alias("n"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.when(F.count("*") > 1, r2).alias("r2"),
        )
    )


def exact_roc_auc(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, which is null unless ``y_test`` has exactly two classes.

    Groups with no valid scores are kept with ``n_scored`` 0. Each small group is shuffled once and
    ranked in a single task. The rest are pre-aggregated and ranked across range partitions.
    """
    is_valid = is_finite(F.col("y_test")) & is_finite(F.col("y_score"))
    n_distinct = F.approx_count_distinct(
        F.when(is_valid, F.col("y_score")), DISTINCT_SCORES_ERROR
    )
    totals = F.count_if(is_valid).alias("n_scored"), n_distinct.alias("n_distinct")
    group_sizes = materialise(predictions.groupBy(*group).agg(*totals))
    cases = predictions.filter(is_valid).select(*group, "y_test", "y_score")
    small_df, remaining_df = _split_by_group_size(cases, group_sizes, group)
    aucs = [group_sizes.filter(F.col("n_scored") == 0).select(*group, "n_scored")]
    if small_df is not None:
        aucs.append(
            _auc_from_ranks(
                small_df.withColumn("n", F.lit(1)), group, small_groups=True
            )
        )
    if remaining_df is not None:
        counts = remaining_df.groupBy(cases.columns).agg(F.count("*").alias("n"))
        aucs.append(_auc_from_ranks(counts, group))
    return union_by_name(aucs).withColumnRenamed("area", "roc_auc")


def estimated_roc_area(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC for 0/1 labels from one quantile sketch per class, without a full sort.

    Each class's quantiles have a rank error of at most 0.06%, so the AUC is accurate to 0.0012
    for any score distribution. Fixed-width bins cannot guarantee that bound.
    """
    y_true = F.col("y_test")
    midpoints = ", ".join(
        f"{(i + 0.5) / SCORE_QUANTILES}D" for i in range(SCORE_QUANTILES)
    )
    quantiles = F.percentile_approx(
        "y_score", F.expr(f"array({midpoints})"), SKETCH_ACCURACY
    )
    size_cols = ["n_positive", "n_negative"]
    counts = (
        predictions.filter(
            ((y_true == 0) | (y_true == 1)) & F.col("y_score").between(0, 1)
        )
        .groupBy(*group, "y_test")
        .agg(F.count("*").alias("n"), quantiles.alias("scores"))
        .groupBy(*group)
        .agg(
            sum_if(y_true == 1, F.col("n")).alias("n_positive"),
            sum_if(y_true == 0, F.col("n")).alias("n_negative"),
            F.collect_list(F.struct("y_test", "scores")).alias("both_classes"),
        )
        .select(*group, *size_cols, F.inline("both_classes"))
        .withColumn("y_score", F.explode("scores"))
        .groupBy(*group, *size_cols, "y_test", "y_score")
        .agg(F.count("*").alias("n"))
    )
    aucs = _auc_from_ranks(counts, [*group, *size_cols])
    return aucs.select(*group, *size_cols, F.col("area").alias("auc_estimate"))


def classifier_scores(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``macro_scores`` and ``roc_auc`` per group. Scans ``predictions`` several times."""
    macro = macro_scores(confusion_counts(predictions, group), group)
    # Groups without scores get a null AUC from the left join.
    aucs = exact_roc_auc(predictions.filter(F.isnotnull("y_score")), group)
    return join_null_safe(macro, aucs.drop("n_scored"), group)


def _split_by_group_size(
    cases: DataFrame, group_sizes: DataFrame, group: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``cases`` into hash-partitioned small groups and the rest. An unused side is None."""
    n_partitions = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cases_per_partition = (
        group_sizes.agg(F.sum("n_scored")).first()[0] or 0
    ) // n_partitions
    is_small = F.col("n_scored") <= min(SMALL_GROUP_CASES, cases_per_partition)
    totals = (sum_if(is_small, F.col(name)) for name in ("n_scored", "n_distinct"))
    n_large, n_cases, n_distinct = group_sizes.agg(
        F.count_if(~is_small), *totals
    ).first()
    if not 0 < n_cases <= CASES_PER_SCORE * n_distinct or n_large > BROADCAST_GROUPS:
        return None, cases
    # Hash partitioning is uneven, so target half of a task's capacity on average.
    n_tasks = math.ceil(2 * n_cases / SMALL_GROUP_CASES)
    if not n_large:
        return cases.repartition(n_tasks, *group), None
    large_keys = F.broadcast(group_sizes.filter(~is_small).select(*group))
    small_df, large_df = (
        join_null_safe(cases, large_keys, group, how) for how in ("anti", "semi")
    )
    return small_df.repartition(n_tasks, *group), large_df


def _auc_from_ranks(
    counts: DataFrame, group: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute AUC from the positives' mid-ranks (Mann-Whitney U), avoiding pairwise comparisons."""
    n, y_true = F.col("n"), F.col("y_test")
    ranks = to_decimal(n) * to_decimal(F.col("below") + F.col("through"))
    ranked = with_ranks(counts, group, "y_score", small_groups).withColumn(
        "ranks", ranks
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    group_window = Window.partitionBy(*group).rowsBetween(*unbounded_frame)
    if small_groups:
        # Match the ranking window's sort order so both windows are evaluated in one pass.
        group_window = group_window.orderBy("y_score")
    else:
        totals = (F.sum(name).alias(name) for name in ("n", "ranks"))
        ranked = ranked.groupBy(*group, "y_test").agg(*totals)
    class_flags = {
        "is_positive": y_true == F.max(y_true).over(group_window),
        "is_negative": y_true == F.min(y_true).over(group_window),
    }
    n_positive, n_negative = (sum_if(F.col(name), n) for name in class_flags)
    positive_ranks = sum_if(F.col("is_positive"), F.col("ranks"))
    doubled_u = positive_ranks - to_decimal(n_positive) * to_decimal(n_positive)
    n_pairs = n_positive.cast("double") * n_negative
    auc = F.try_divide(doubled_u.cast("double"), 2 * n_pairs)
    # A single class counts as both positive and negative, and a third class as neither.
    has_two_classes = n_positive + n_negative == F.sum(n)
    return (
        ranked.withColumns(class_flags)
        .groupBy(*group)
        .agg(F.sum(n).alias("n_scored"), F.when(has_two_classes, auc).alias("area"))
    )
