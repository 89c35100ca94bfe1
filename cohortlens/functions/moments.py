"""Moment and correlation aggregates, with defined results for very small and constant samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(value: Column) -> Column:
    """Check whether any values differ. Rounding can give a constant column a non-zero variance."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation (divisor n - 1), or null for fewer than two values."""
    return _guard_statistic(value, 2, F.stddev_samp(value))


def population_stddev(value: Column) -> Column:
    """Return the population standard deviation (divisor n)."""
    return _guard_statistic(value, 1, F.stddev_pop(value))


def sample_skewness(value: Column) -> Column:
    """Return bias-corrected skewness, or null if n < 3. Spark's built-in is uncorrected."""
    n = F.count(value).cast("double")
    return _guard_statistic(
        value, 3, F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2)
    )


def sample_kurtosis(value: Column) -> Column:
    """Return bias-corrected excess kurtosis, or null if n < 4. Spark's built-in is uncorrected."""
    n = F.count(value).cast("double")
    corrected = F.try_divide(
        ((n + 1) * F.kurtosis(value) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    return _guard_statistic(value, 4, corrected)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either side is constant.

    Spark's ``corr`` raises an error on a constant column in ANSI mode.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(is_non_constant(x) & is_non_constant(y), clip_correlation(r))


def clip_correlation(r: Column) -> Column:
    """Clip a correlation to [-1, 1], since rounding error can push it out of range."""
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def _guard_statistic(value: Column, min_count: int, statistic: Column) -> Column:
    return F.when(
        F.count(value) >= min_count,
        F.when(is_non_constant(value), statistic).otherwise(0.0),
    )
