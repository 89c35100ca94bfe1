"""Linear and logistic regression models, scored with column expressions and saved as JSON."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import files
from cohortlens.domain import DEFAULTS, TASKS, Settings
from cohortlens.functions.numeric import linear_function
from cohortlens.models import solvers
from cohortlens.models.examples import Examples
from cohortlens.models.fitted import FittedModel
from cohortlens.runtime import create_local_df

NO_CLASS = -1


@dataclass(frozen=True)
class LinearModel(FittedModel):
    """A fitted linear or logistic regression model.

    ``weights`` has one row per class, or a single row for regression. Each row holds the
    intercept followed by the coefficients.
    """

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, settings: Settings = DEFAULTS) -> "LinearModel":
        """Fit the task's linear model on the training set."""
        task = examples.task
        feature_names = examples.encoder.names
        classes = examples.train_classes
        aggregator = solvers.make_distributed_aggregator(
            examples.train.withColumn("y_true", examples.label)
        )
        if not examples.can_learn:
            weights = np.zeros((1, len(feature_names) + 1))
        elif task.is_classification:
            weights = solvers.logistic_regression(
                aggregator,
                len(feature_names),
                settings.solver_iterations,
                len(classes),
                not task.is_binary,
            )
        else:
            weights = np.atleast_2d(
                solvers.fit_least_squares(aggregator, len(feature_names))
            )
        return cls(task, task.linear_model, feature_names, classes, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        fields = json.loads(files.read_text(spark, path))
        task = {task.name: task for task in TASKS}[fields["task"]]
        return cls(**{**fields, "task": task, "weights": np.array(fields["weights"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing file."""
        fields = {
            **vars(self),
            "task": self.task.name,
            "weights": self.weights.tolist(),
        }
        files.write_text(spark, path, json.dumps(fields))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient and its absolute value per class and standardised feature."""
        records = (
            (self.task.name, label, feature, value, abs(value))
            for label, values in self._coefficients_by_class().items()
            for feature, value in zip(self.feature_names, values.tolist())
        )
        schema = "task string, class_label int, feature string, coefficient double"
        return create_local_df(spark, records, f"{schema}, importance double")

    def _estimate(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        margins = [
            linear_function(F.lit(weights), F.col("features"))
            for weights in self.weights
        ]
        if not self.task.is_classification:
            return rows, margins
        odds = F.transform(
            "_margins", lambda margin: F.exp(margin - F.array_max("_margins"))
        )
        rows = rows.withColumn("_margins", F.array(*margins)).withColumn("_odds", odds)
        class_odds = [F.col("_odds")[i] for i in range(len(self.classes))]
        return rows, [value / sum(class_odds) for value in class_odds]

    def _importances(self) -> np.ndarray:
        """Return the absolute coefficients of the class with the lowest label."""
        by_class = self._coefficients_by_class()
        return (
            np.abs(by_class[min(by_class)])
            if by_class
            else np.zeros(len(self.feature_names))
        )

    def _coefficients_by_class(self) -> dict[int, np.ndarray]:
        coefficients = self.weights[:, 1:]
        if self.task.is_binary:
            return dict(zip([1], coefficients[-1:]))
        return dict(
            zip(
                self.classes if self.task.is_classification else [NO_CLASS],
                coefficients,
            )
        )
