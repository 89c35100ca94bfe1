"""Random forests and gradient-boosted trees, trained with MLlib or, for large inputs, on binned data."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import BOOSTING, DEFAULTS, FOREST, Settings
from cohortlens.models.binned import ensembles
from cohortlens.models.examples import Examples
from cohortlens.models.fitted import FittedModel
from cohortlens.models.mllib import run_fits, build_tree_features

# MLlib trains all trees of a forest in lockstep, with serial work between steps. The trees are
# independent, so train small subforests concurrently to keep the cores busy.
TREES_PER_SUBFOREST = 25

# MLlib needs no Python workers but costs much more per row. Larger training sets use the binned
# implementation, with the same model sizes and loss functions but its own quantiles and seeded draws.
MAX_ROWS_FOR_MLLIB = 50_000


@dataclass(frozen=True)
class Ensemble(FittedModel):
    """A model made of one or more MLlib tree ensembles, its ``members``."""

    members: Sequence[Model]
    n_numeric: int

    @classmethod
    def _of(cls, examples: Examples, name: str, members: Sequence[Model]) -> "Ensemble":
        encoder = examples.encoder
        classes = examples.train_classes
        return cls(
            examples.task, name, encoder.names, classes, members, encoder.n_numeric
        )

    def _member_outputs(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Add each member's prediction or class probability array, computing each only once."""
        passthrough_cols = rows.drop("features").columns
        outputs = []
        rows = rows.withColumn(
            "features", build_tree_features(self.n_numeric, len(self.feature_names))
        )
        for i, member in enumerate(self.members):
            output_col = f"_member_{i}"
            if self.task.is_classification:
                member.setProbabilityCol(output_col).setRawPredictionCol(
                    ""
                ).setPredictionCol("")
                outputs.append(vector_to_array(output_col))
            else:
                member.setPredictionCol(output_col)
                outputs.append(F.col(output_col))
            rows = member.transform(rows)
        rows = rows.select(*passthrough_cols, F.array(*outputs).alias("_outputs"))
        return rows, [F.col("_outputs")[i] for i in range(len(outputs))]

    def _importances(self) -> np.ndarray:
        """Return normalised impurity-based feature importances, or all 0 if no tree has a split."""
        importances = np.zeros(len(self.feature_names))
        for member in self.members:
            importances += member.getNumTrees * member.featureImportances.toArray()
        return importances / (importances.sum() or 1)


class Forest(Ensemble):
    """A random forest trained as subforests. The prediction is the mean over all trees."""

    @classmethod
    def fit(cls, examples: Examples, settings: Settings = DEFAULTS) -> FittedModel:
        if _exceeds_mllib_limit(examples):
            return _fit_binned_forest(examples, settings)
        if examples.task.is_classification:
            make_estimator = partial(
                RandomForestClassifier, impurity="gini", featureSubsetStrategy="sqrt"
            )
        else:
            make_estimator = partial(
                RandomForestRegressor, impurity="variance", featureSubsetStrategy="all"
            )
        rng = random.Random(settings.seed)
        estimators = [
            make_estimator(
                numTrees=min(TREES_PER_SUBFOREST, settings.forest_trees - tree_offset),
                maxDepth=settings.forest_depth,
                maxBins=settings.tree_bins,
                bootstrap=True,
                cacheNodeIds=True,
                seed=rng.getrandbits(31),
            )
            for tree_offset in range(0, settings.forest_trees, TREES_PER_SUBFOREST)
        ]
        members = _fit_members(
            examples, [(estimator, F.col("label")) for estimator in estimators]
        )
        return cls._of(examples, FOREST, members)

    def _estimate(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        rows, outputs = self._member_outputs(rows)
        tree_counts = [member.getNumTrees for member in self.members]

        def weighted_mean(values: list[Column]) -> Column:
            return sum(
                value * n_trees for value, n_trees in zip(values, tree_counts)
            ) / sum(tree_counts)

        if not self.task.is_classification:
            return rows, [weighted_mean(outputs)]
        return rows, [
            weighted_mean([output[i] for output in outputs])
            for i in range(len(self.classes))
        ]


class Boosting(Ensemble):
    """Gradient-boosted trees. MLlib's classifier is binary, so multiclass tasks use one-vs-rest.

    MLlib gives the first tree weight 1 and applies the learning rate from the second tree onwards.
    """

    @classmethod
    def fit(cls, examples: Examples, settings: Settings = DEFAULTS) -> FittedModel:
        if _exceeds_mllib_limit(examples):
            return _fit_binned_boosting(examples, settings)
        task = examples.task
        classes = examples.train_classes
        make_estimator = partial(
            GBTClassifier if task.is_classification else GBTRegressor,
            lossType="logistic" if task.is_classification else "squared",
            maxIter=settings.boosting_stages,
            maxDepth=settings.boosting_depth,
            maxBins=settings.tree_bins,
            stepSize=settings.learning_rate,
            subsamplingRate=1.0,
            seed=settings.seed,
        )
        label = F.col("label")
        targets = (
            [label == i for i in range(len(classes))] if len(classes) > 2 else [label]
        )
        members = _fit_members(
            examples, [(make_estimator(), target) for target in targets]
        )
        return cls._of(examples, BOOSTING, members)

    def _estimate(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        rows, outputs = self._member_outputs(rows)
        if not self.task.is_classification:
            return rows, outputs
        if len(outputs) == 1:
            return rows, [outputs[0][0], outputs[0][1]]
        one_vs_rest_probs = [output[1] for output in outputs]
        return rows, [prob / sum(one_vs_rest_probs) for prob in one_vs_rest_probs]


def _exceeds_mllib_limit(examples: Examples) -> bool:
    return examples.can_learn and examples.n_train > MAX_ROWS_FOR_MLLIB


def _fit_binned_forest(examples: Examples, settings: Settings) -> FittedModel:
    task = examples.task
    feature_names = examples.encoder.names
    classes = examples.train_classes
    spark = examples.rows.sparkSession
    train = examples.binned_rows(settings.tree_bins)
    trees = ensembles.grow_forest(spark, train, _n_classes(examples), settings)
    weights = [1.0] * len(trees)
    return ensembles.BinnedForest(
        task, FOREST, feature_names, classes, train.binning, [trees], weights
    )


def _fit_binned_boosting(examples: Examples, settings: Settings) -> FittedModel:
    task = examples.task
    feature_names = examples.encoder.names
    classes = examples.train_classes
    train = examples.binned_rows(settings.tree_bins)
    weights = ensembles.stage_weights(settings)
    members = ensembles.fit_boosted_trees(train, _n_classes(examples), settings)
    return ensembles.BinnedBoosting(
        task, BOOSTING, feature_names, classes, train.binning, members, weights
    )


def _n_classes(examples: Examples) -> int:
    return len(examples.train_classes) if examples.task.is_classification else 0


def _fit_members(
    examples: Examples, member_specs: list[tuple[Estimator, Column]]
) -> list[Model]:
    """Fit each estimator to its target, an expression over the training set's ``label`` column."""
    if not examples.can_learn:
        return []
    train_df = examples.tree_rows()
    fits = [
        partial(estimator.fit, train_df.withColumn("label", target.cast("double")))
        for estimator, target in member_specs
    ]
    return run_fits(train_df, fits)
