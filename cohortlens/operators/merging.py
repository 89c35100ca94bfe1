"""Deduplication, upserts and change detection by primary key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.combine import join_null_safe

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key according to ``order``."""
    return _deduplicate_by_key(rows, key, order, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``."""
    return _deduplicate_by_key(rows, key, order, F.max_by)


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by ``key``.

    The existing rows are not shuffled as long as the incoming keys are small enough to broadcast.
    """
    return join_null_safe(existing, incoming.select(*key), key, "anti").unionByName(
        incoming
    )


def detect_changes(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the new or changed ``incoming`` rows, with the change type in ``action``."""
    values = F.struct(*incoming.drop(*key).columns)
    return (
        incoming.join(existing.select(*key, values.alias("_stored")), list(key), "left")
        .filter(~values.eqNullSafe(F.col("_stored")))
        .select(
            *incoming.columns,
            F.when(F.isnull("_stored"), INSERTED).otherwise(UPDATED).alias("action"),
        )
    )


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Keep one row per key. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    selected_row = agg_func(F.struct(*rows.drop(*key).columns), F.struct(*order)).alias(
        "_chosen"
    )
    return (
        rows.groupBy(*key)
        .agg(selected_row)
        .select(*key, "_chosen.*")
        .select(*rows.columns)
    )
