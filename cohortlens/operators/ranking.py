"""Compute exact ranks and quantiles without shuffling a large group into a single task.

Spark's ``percentile`` keeps a group's distinct values in one buffer, and a window sorts a whole
group in one task. This module aggregates to value counts first, range-partitions the counts,
ranks each partition independently, and offsets the ranks by the totals of preceding partitions.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.combine import join_null_safe
from cohortlens.runtime import materialise

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Up to this many distinct values across all groups, Spark's percentile is safe and faster.
VALUES_PER_BUFFER = 200_000


def with_ranks(
    counts: DataFrame, group: Sequence[str], value: str, small_groups: bool = False
) -> DataFrame:
    """Rank ``counts`` by ``value`` within each group, where each row represents ``n`` cases.

    Adds per-group case counts: ``below`` (smaller value), ``through`` (smaller or equal value) and
    ``total``. Set ``small_groups`` to skip range partitioning when every group fits in one task.
    """
    if small_groups:
        offset_counts = counts.withColumns(
            {"_offset": F.lit(None), "_total": F.lit(None)}
        )
        partition_window = Window.partitionBy(*group)
    else:
        offset_counts = _with_slice_offsets(counts, group, value)
        partition_window = Window.partitionBy(*group, "_slice")
    rank_window = partition_window.orderBy(value)
    tie_count = F.sum("n").over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    cumulative_count = F.coalesce("_offset", F.lit(0)) + F.sum("n").over(rank_window)
    return offset_counts.select(
        *counts.columns,
        (cumulative_count - tie_count).alias("below"),
        cumulative_count.alias("through"),
        F.coalesce("_total", F.sum("n").over(partition_window)).alias("total"),
    )


def exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    fractions: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute linearly interpolated quantiles, one column per fraction. Omits all-null groups."""
    non_null = rows.filter(F.col(value).isNotNull())
    counts = materialise(non_null.groupBy(*group, value).agg(F.count("*").alias("n")))
    if counts.count() <= VALUES_PER_BUFFER:
        quantile = partial(F.percentile, frequency=F.col("n"))
    else:
        counts, quantile = with_ranks(counts, group, value), _quantile_from_ranks
    value_col = F.col(value).cast("double")
    return counts.groupBy(*group).agg(
        *(
            quantile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def _with_slice_offsets(
    counts: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Add the partition ID ``_slice``, plus the rank offset and total of multi-partition groups."""
    partitioned = materialise(
        counts.repartitionByRange(*group, value).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_keys = [*group, "_slice"]
    group_window = Window.partitionBy(*group)
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = (
        partitioned.groupBy(join_keys)
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "_offset", F.sum("n").over(group_window.orderBy("_slice")) - F.col("n")
        )
        .withColumn("_total", F.sum("n").over(group_window))
        .filter(F.col("_total") > F.col("n"))
        .drop("n")
    )
    return join_null_safe(partitioned, F.broadcast(offsets), join_keys)


def _quantile_from_ranks(value: Column, fraction: float) -> Column:
    position = (F.col("total") - 1) * fraction
    lower = F.min(F.when(F.col("through") > F.floor(position), value))
    upper = F.min(F.when(F.col("through") > F.ceil(position), value))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
