"""Build feature vectors: numeric predictors, then one-hot categoricals (first level dropped).

MLlib's indexer orders levels by frequency and drops the last, and its scaler divides by the
sample standard deviation. This encoder orders levels by code point, uses the population standard
deviation, preserves feature names, and is fitted in a single aggregation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import MAX_FEATURES, MISSING_CATEGORY, Predictors
from cohortlens.functions.moments import population_stddev
from cohortlens.functions.numeric import finite_or_null
from cohortlens.runtime import create_local_df

# The last digits of a distributed sum depend on row order. Round them off so that a value halfway
# between two others always falls on the same side of a tree's split threshold.
SIGNIFICANT_DIGITS = 12

# Up to this many indicators, a column's one-hot vectors are precomputed and looked up by index.
# Slicing generates far more code, and the JVM doesn't JIT-compile very long methods.
MAX_INLINE_INDICATORS = 32

CATALOG_SCHEMA = "position int, feature string, source_column string, level string, mean double, std double"

Value = Column | float


class Feature(NamedTuple):
    """A feature vector entry: a numeric column or the indicator for one categorical ``level``."""

    feature: str
    source_column: str
    level: str | None
    mean: float | None
    std: float | None

    def standardise(self, value: Value) -> Value:
        return (value - self.mean) / self.std if self.std else 0.0


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted levels, means and standard deviations. An unseen level sets no indicator."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, predictors: Predictors, max_features: int = MAX_FEATURES
    ) -> "FeatureEncoder":
        """Fit an encoder on the ``predictors`` present in ``df``.

        Levels are collected to the driver, so exceeding ``max_features`` raises ``ValueError``.
        """
        numeric = [name for name in predictors.numeric if name in df.columns]
        categorical = [name for name in predictors.categorical if name in df.columns]
        profile = _profile(df, numeric, categorical, max_features)
        moments = {row.column: _round_moments(row.mean, row.std) for row in profile}
        features = [
            Feature(name, name, None, *moments.get(name, (None, None)))
            for name in numeric
        ]
        for name in categorical:
            level_counts = {row.level: row.n for row in profile if row.column == name}
            features += _indicators(
                name, predictors.prefixes.get(name, name), level_counts
            )
        return cls(tuple(features))

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> "FeatureEncoder":
        """Restore an encoder from a stored ``catalog``."""
        entries = sorted(catalog.select("position", *Feature._fields).collect())
        return cls(tuple(Feature(*entry[1:]) for entry in entries))

    @property
    def names(self) -> list[str]:
        return [entry.feature for entry in self.features]

    @property
    def n_numeric(self) -> int:
        """The number of numeric features, which precede the indicators."""
        return sum(entry.level is None for entry in self.features)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the encoding as a DataFrame with one row per feature."""
        entries = ((position, *entry) for position, entry in enumerate(self.features))
        return create_local_df(spark, entries, CATALOG_SCHEMA)

    def raw(self) -> Column:
        """Return the unscaled feature vector, with missing numeric values filled with 0."""
        return self._vector(lambda _, value: value)

    def scaled(self) -> Column:
        """Return the standardised feature vector. Constant features are set to 0."""
        return self._vector(Feature.standardise)

    def _vector(self, transform: Callable[[Feature, Value], Value]) -> Column:
        """Build one expression per source column, so generated code doesn't grow with levels."""
        parts = []
        for column, entries in groupby(self.features, _category_of):
            entries = list(entries)
            if column is None:
                values = (
                    transform(entry, _fill_numeric(entry.source_column))
                    for entry in entries
                )
                parts.append(F.array(*map(F.lit, values)))
            else:
                levels = F.lit([entry.level for entry in entries])
                index = F.array_position(levels, _fill_category(column)).cast("int")
                off, on = (
                    [transform(entry, flag) for entry in entries] for flag in (0.0, 1.0)
                )
                parts.append(_one_hot_array(index, off, on))
        return F.concat(*parts).alias("features")


def _category_of(entry: Feature) -> str | None:
    return None if entry.level is None else entry.source_column


def _one_hot_array(index: Column, off: list[float], on: list[float]) -> Column:
    """Return ``off`` with the element at 1-based ``index`` taken from ``on``; 0 changes nothing."""
    off, on = list(map(F.lit, off)), list(map(F.lit, on))
    if len(off) <= MAX_INLINE_INDICATORS:
        vectors = (F.array(*off[:i], on[i], *off[i + 1 :]) for i in range(len(off)))
        return F.array(F.array(*off), *vectors)[index]
    off, on = F.array(*off), F.array(*on)
    slices = (
        F.slice(off, 1, index - 1),
        F.slice(on, index, 1),
        F.slice(off, index + 1, F.size(off)),
    )
    return F.when(index > 0, F.concat(*slices)).otherwise(off)


def _profile(
    df: DataFrame, numeric: list[str], categorical: list[str], max_features: int
) -> list[Row]:
    """Collect the moments of each numeric column and the row count of each categorical level."""

    def to_struct(name: str, level: Column, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column"), level.alias("level"), value.alias("value")
        )

    structs = [
        to_struct(name, F.lit(None).cast("string"), _fill_numeric(name))
        for name in numeric
    ]
    structs += [
        to_struct(name, _fill_category(name), F.lit(1.0)) for name in categorical
    ]
    profile = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("column", "level")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            population_stddev(F.col("value")).alias("std"),
        )
        .take(max_features + 1)
    )
    if len(profile) > max_features:
        raise ValueError(
            f"the columns {categorical} need more than max_features={max_features}"
        )
    return profile


def _indicators(
    column: str, prefix: str, level_counts: dict[str, int]
) -> list[Feature]:
    total = sum(level_counts.values())
    return [
        Feature(
            f"{prefix}_{level}",
            column,
            level,
            n / total,
            math.sqrt(n * (total - n)) / total,
        )
        for level, n in sorted(level_counts.items())[1:]
    ]


def _round_moments(mean: float, std: float) -> tuple[float, float]:
    decimals = SIGNIFICANT_DIGITS - math.ceil(math.log10(std or abs(mean) or 1))
    return round(mean, decimals), round(std, decimals)


def _fill_numeric(column: str) -> Column:
    return F.coalesce(finite_or_null(F.col(column).cast("double")), F.lit(0.0))


def _fill_category(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(MISSING_CATEGORY))
