"""Fit and apply a separate binary logistic regression model per group.

Distributed training suits a large group but is inefficient for thousands of small ones, so groups
are split by size. All small groups are fitted in a single shuffle, each within one task, while
each large group is fitted across the cluster. Both paths use the same solver.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, Settings
from cohortlens.functions.moments import is_non_constant
from cohortlens.functions.numeric import linear_function
from cohortlens.models import solvers
from cohortlens.operators.combine import left_join_skewed, union_by_name
from cohortlens.runtime import (
    run_in_parallel,
    materialise,
    create_local_df,
    repartition_full_width,
)
from cohortlens.sinks.folder import OutputFolder

# Maximum group size (rows times features) to fit in a single task: 8 MB of doubles.
VALUES_PER_TASK = 1_000_000


def fit_per_group(
    train: DataFrame,
    group: str,
    n_features: int,
    staging: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit ``weights`` (intercept first) for each group whose 0/1 ``y_true`` has both classes."""
    schema = f"{group} {dict(train.dtypes)[group]}, weights array<double>"
    is_large = F.col("n") * n_features > VALUES_PER_TASK
    groups_df = materialise(
        train.groupBy(group)
        .agg(
            F.count("*").alias("n"),
            is_non_constant(F.col("y_true")).alias("has_both_classes"),
        )
        .filter("has_both_classes")
        .select(group, F.when(is_large, F.monotonically_increasing_id()).alias("part"))
    )
    # Write each large group to its own partition, so that its scans prune all other groups.
    train_df = train.select(group, "y_true", "features").join(groups_df, group)
    train_df = staging.store("train_rows", train_df, partition_by=["part"])

    def fit_weights(aggregator: solvers.Aggregator) -> list[float]:
        _, weights = solvers.logistic_regression(
            aggregator, n_features, settings.solver_iterations
        )
        return weights.tolist()

    def fit_local(group_rows: pa.Table) -> pa.Table:
        weights = fit_weights(solvers.make_local_aggregator(group_rows))
        return pa.table({group: group_rows[group][:1], "weights": [weights]})

    def fit_distributed(group_key: object, part_id: int) -> tuple:
        return group_key, fit_weights(
            solvers.make_distributed_aggregator(
                train_df.filter(F.col("part") == part_id)
            )
        )

    small_groups = repartition_full_width(
        train_df.filter(F.isnull("part")), group
    ).groupBy(group)
    large_group_fits = [
        partial(fit_distributed, *row) for row in groups_df.dropna().collect()
    ]
    return union_by_name(
        [
            small_groups.applyInArrow(fit_local, schema),
            create_local_df(
                staging.spark, run_in_parallel(staging.spark, large_group_fits), schema
            ),
        ]
    )


def predict_per_group(rows: DataFrame, models: DataFrame, group: str) -> DataFrame:
    """Replace ``features`` with ``y_score`` and ``y_pred``, dropping rows that have no model."""
    margin = linear_function(F.col("weights"), F.col("features"))
    return (
        left_join_skewed(rows, models, [group])
        .filter(F.isnotnull("weights"))
        .select(
            *rows.drop("features").columns, (1 / (1 + F.exp(-margin))).alias("y_score")
        )
        .withColumn("y_pred", (F.col("y_score") > 0.5).cast("int"))
    )
