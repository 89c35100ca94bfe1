"""Common interface for fitted classifiers and regressors: predictions and feature importances."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import Task
from cohortlens.runtime import create_local_df


@dataclass(frozen=True)
class FittedModel(ABC):
    """A named model fitted for one task. ``classes`` lists the classes seen in training."""

    task: Task
    name: str
    feature_names: Sequence[str]
    classes: Sequence[int]

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``y_pred`` and, for a classifier, all class ``probabilities``.

        Classes not seen in training get probability 0. If the training set was empty, both columns
        are null.
        """
        passthrough = df.drop("features").columns
        if not self.classes:
            estimates = [F.lit(None).cast("double")]
        elif self.task.is_classification and len(self.classes) == 1:
            estimates = [F.lit(1.0)]
        else:
            df, estimates = self._estimate(df)
        if not self.task.is_classification:
            return df.select(*passthrough, estimates[0].alias("y_pred"))
        by_class = dict(zip(self.classes, estimates))
        probs = F.array(
            *(by_class.get(label, F.lit(0.0)) for label in range(self.task.n_classes))
        )
        df = df.select(
            *passthrough, F.when(F.lit(bool(by_class)), probs).alias("probabilities")
        )
        return df.withColumn("y_pred", self._most_probable(F.col("probabilities")))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the model's feature importances, one row per feature."""
        rows = (
            (self.task.name, self.name, feature, value)
            for feature, value in zip(self.feature_names, self._importances().tolist())
        )
        schema = "task string, model string, feature string, importance double"
        return create_local_df(spark, rows, schema)

    @abstractmethod
    def _estimate(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return ``df`` with any helper columns, and the prediction or per-class probabilities."""

    @abstractmethod
    def _importances(self) -> np.ndarray:
        """Return one non-negative importance per feature."""

    def _most_probable(self, probabilities: Column) -> Column:
        """Return the most probable class, breaking ties by the lowest label."""
        if self.task.is_binary:
            return (probabilities[1] > 0.5).cast("int")
        return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast(
            "int"
        )
