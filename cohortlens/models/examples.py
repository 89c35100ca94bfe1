"""Encoded training and test data shared by all models of one task."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, Predictors, Settings, Task
from cohortlens.models.binned.rows import BinnedRows
from cohortlens.models.mllib import repartition_for_fit, build_tree_features
from cohortlens.operators.encoding import FeatureEncoder
from cohortlens.operators.splitting import TEST, TRAIN, split_column
from cohortlens.runtime import run_in_parallel, materialise

# Beyond this precision a mean depends on row order, which must not affect tie-breaking in trees.
TARGET_DECIMALS = 9


@dataclass(frozen=True)
class Examples:
    """A dataset whose ``rows`` hold the key, ``split``, ``y_true`` and standardised ``features``.

    For regression tasks, all rows are treated as class 0.
    """

    task: Task
    key: Sequence[str]
    encoder: FeatureEncoder
    rows: DataFrame
    n_train: int
    n_test: int
    train_classes: tuple[int, ...]
    test_classes: tuple[int, ...]
    _laying_out: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )
    _binned: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: Sequence[str],
        task: Task,
        predictors: Predictors,
        settings: Settings = DEFAULTS,
    ) -> "Examples":
        """Encode and split the rows of a stored ``df`` that have a non-null target.

        Levels and scaling are fitted on all these rows, unless ``settings.encode_from_train``
        is set.
        """
        df = df.filter(F.col(task.target).isNotNull())
        stratify = task.target if task.is_classification else None
        compute_split = partial(split_column, df, key, stratify, settings)
        fit_encoder = partial(
            FeatureEncoder.fit,
            predictors=predictors,
            max_features=settings.max_features,
        )
        if settings.encode_from_train:
            split = compute_split()
            encoder = fit_encoder(df.filter(split == TRAIN))
        else:
            split, encoder = run_in_parallel(
                df.sparkSession, [compute_split, partial(fit_encoder, df)]
            )
        return cls.of(df, key, task, encoder, split)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        task: Task,
        encoder: FeatureEncoder,
        split: Column,
    ) -> "Examples":
        """Build examples from all rows of ``df`` using the given ``encoder`` and ``split``."""
        target = F.col(task.target).alias("y_true")
        encoded_df = materialise(
            df.select(*key, split.alias("split"), target, encoder.scaled())
        )
        label = F.col("y_true") if task.is_classification else F.lit(0)
        counts = encoded_df.groupBy("split", label.alias("label")).count().collect()
        train = {
            label: n for split_name, label, n in sorted(counts) if split_name == TRAIN
        }
        test = {
            label: n for split_name, label, n in sorted(counts) if split_name == TEST
        }
        n_train = sum(train.values())
        n_test = sum(test.values())
        return cls(
            task, key, encoder, encoded_df, n_train, n_test, tuple(train), tuple(test)
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TEST)

    @property
    def can_learn(self) -> bool:
        """Whether the training set is non-empty and, for classification, has multiple classes."""
        return len(self.train_classes) > (1 if self.task.is_classification else 0)

    @property
    def label(self) -> Column:
        """The training label: a contiguous 0-based class index or the rounded regression target."""
        if not self.task.is_classification:
            return F.bround("y_true", TARGET_DECIMALS).alias("label")
        classes = F.lit(list(self.train_classes)).cast("array<int>")
        return (F.array_position(classes, F.col("y_true")) - 1).alias("label")

    def tree_rows(self) -> DataFrame:
        """Return training ``features`` and ``label``, repartitioned once for all tree models."""
        with self._laying_out:
            return self._tree_rows

    def binned_rows(self, n_bins: int) -> BinnedRows:
        """Return the training rows with up to ``n_bins`` bins per feature, cached for all trees."""
        with self._laying_out:
            if n_bins not in self._binned:
                train_df = self.train.select(*self.key, "features", self.label)
                binned = BinnedRows.of(
                    train_df, self.key, self.n_train, self.encoder, n_bins
                )
                self._binned[n_bins] = binned
            return self._binned[n_bins]

    @cached_property
    def _tree_rows(self) -> DataFrame:
        vector = build_tree_features(self.encoder.n_numeric, len(self.encoder.features))
        return repartition_for_fit(
            self.train, self.key, self.n_train, vector, self.label
        )
