"""Joins and unions that several operators share."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import materialise


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of all ``tables``; a column that one of them lacks is null there."""
    return reduce(
        lambda top, rest: top.unionByName(rest, allowMissingColumns=True), tables
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, group: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on grouping columns, in which null is a value like any other."""
    renamed = {name: f"_right_{name}" for name in group}
    same_group = [
        F.col(name).eqNullSafe(F.col(other)) for name, other in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), same_group, how).drop(
        *renamed.values()
    )


def left_join_skewed(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join ``rows``, in which one key may dominate, to an aggregate with one row per key.

    Adaptive execution splits a skewed partition only if both join inputs come straight from a
    shuffle, which a fresh aggregate does not. Stored first, it is either broadcast by its
    measured size or joined with the hot key split over many tasks.
    """
    return rows.join(materialise(per_key), list(key), "left")
