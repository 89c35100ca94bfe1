"""Numeric column expressions: parsing, safe division and vector arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("bigint", "int", "smallint", "tinyint", "double")
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
REPORTED_DECIMALS = 4


def is_finite(value: Column) -> Column:
    """Check that ``value`` is finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain numeric string as ``data_type``, returning null if invalid or out of range.

    Stricter than a cast, which also accepts padding, exponents and literals such as 'Infinity'.
    """
    if data_type == "double":
        return F.when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts as decimals to avoid floating-point error, rounding half-even to four places."""
    quotient = F.try_divide(to_decimal(numerator), to_decimal(denominator))
    return F.coalesce(F.bround(quotient, REPORTED_DECIMALS).cast("double"), F.lit(0.0))


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return count.cast("decimal(18,0)")


def sum_if(condition: Column, count: Column) -> Column:
    """Sum ``count`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))


def linear_function(weights: Column, features: Column) -> Column:
    """Return the intercept ``weights[0]`` plus the dot product of ``weights[1:]`` and ``features``."""
    return _array_sum(
        F.zip_with(weights, F.array_prepend(features, 1.0), lambda w, x: w * x)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
