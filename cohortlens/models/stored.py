"""Logistic regression models saved as table rows by earlier runs, scored with column expressions."""

import math
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.domain import Predictors
from cohortlens.functions.numeric import finite_or_null


@dataclass(frozen=True)
class StoredModel:
    """A row of ``schema.STORED_MODELS``. Null, undefined and infinite terms are treated as 0."""

    model_id: int
    registration_median: float | None
    intercept: float
    features: Sequence[Row]

    @classmethod
    def latest(cls, models: DataFrame) -> "StoredModel":
        row = models.orderBy(F.desc("model_id")).first()
        if row is None:
            raise LookupError("there is no stored model to score with")
        return cls(**row.asDict())

    def probability(self, predictors: Predictors) -> Column:
        """Return the probability of class 1. Features not in ``predictors`` take the value 0."""
        terms = []
        indicators_by_column = defaultdict(list)
        constant = self.intercept if math.isfinite(self.intercept) else 0.0
        for feature in self.features:
            if (
                feature is None
                or None in (feature.coefficient, feature.mean)
                or not feature.std
            ):
                continue
            if feature.level is None and feature.source_column in predictors.numeric:
                value = F.coalesce(
                    F.col(feature.source_column).cast("double"), F.lit(0.0)
                )
                terms.append(
                    F.coalesce(finite_or_null(_term(feature, value)), F.lit(0.0))
                )
            elif (
                feature.level is not None
                and feature.source_column in predictors.categorical
            ):
                indicators_by_column[feature.source_column].append(feature)
            else:
                constant += _finite_term(feature, 0)
        terms += [
            _category_terms(column, indicators)
            for column, indicators in indicators_by_column.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(constant))))


def _category_terms(column: str, indicators: Sequence[Row]) -> Column:
    """Return a column's summed indicator terms as a single lookup, regardless of cardinality."""

    def sum_terms(level: str | None) -> float:
        total = sum(
            _finite_term(feature, feature.level == level) for feature in indicators
        )
        return math.copysign(min(abs(total), sys.float_info.max), total)

    levels = sorted({feature.level for feature in indicators})
    level_index = F.array_position(F.lit(levels), F.col(column)).cast("int")
    return F.lit([sum_terms(level) for level in (None, *levels)])[level_index]


def _term(feature: Row, value: Column | float) -> Column | float:
    return feature.coefficient * (value - feature.mean) / feature.std


def _finite_term(feature: Row, value: float) -> float:
    term = _term(feature, value)
    return term if math.isfinite(term) else 0.0
