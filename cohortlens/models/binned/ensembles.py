"""Forests and boosted trees on binned rows, with MLlib's impurities, losses and tree weights."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import Settings
from cohortlens.matrices import to_lists, to_matrix
from cohortlens.models.binned.histograms import (
    ClassCounts,
    TreeGrower,
    ActiveTrees,
    HistogramLayout,
    TargetSums,
)
from cohortlens.models.binned.joint import JointColumns
from cohortlens.models.binned.routes import TreeRouter
from cohortlens.models.binned.rows import BinnedRows, Binning
from cohortlens.models.binned.tallies import CategoryBundles, ClassCountAccumulator
from cohortlens.models.binned.tree import Tree, take_unchecked
from cohortlens.models.fitted import FittedModel
from cohortlens.runtime import PICKLED_STORAGE_LEVEL, run_in_parallel

TREES_PER_PASS = 25
# Process each block in chunks that fit in the CPU cache.
ROWS_PER_CHUNK = 16_384
# Batch trees up to this many open nodes in total, so they reuse a chunk while it is in cache.
NODES_PER_BATCH = 1_024
# Up to this many additions per row, counting all features is cheaper than selecting sampled ones.
MAX_ADDITIONS_FOR_ALL_FEATURES = 7
# Margins are cached every few stages; each pass adds the outputs of the trees grown since then.
STAGES_PER_CACHE = 5
STAGES_PER_CHECKPOINT = 50
# Bootstrap sample counts per row come from the quantiles of a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)])
_POISSON_TABLE_SIZE = 2**16


@dataclass(frozen=True)
class BinnedEnsemble(FittedModel):
    """A model that outputs a weighted sum of tree predictions for each of its ``members``."""

    binning: Binning
    members: Sequence[Sequence[Tree]]
    weights: Sequence[float]

    def _sums(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        binning, weights = self.binning, self.weights
        members = df.sparkSession.sparkContext.broadcast(
            [[vars(tree) for tree in trees] for trees in self.members]
        )

        def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_trees = [
                [Tree(**fields) for fields in trees] for trees in members.value
            ]
            for batch in batches:
                bins = binning.bins(binning.codes(to_matrix(batch["features"])))
                sums = np.hstack(
                    [_weighted_sum(trees, weights, bins) for trees in all_trees]
                )
                yield batch.append_column("_sums", to_lists(sums)).drop_columns(
                    "features"
                )

        schema = (
            df.withColumn("_sums", F.lit(None).cast("array<double>"))
            .drop("features")
            .schema
        )
        n_sums = sum(trees[0].values.shape[1] for trees in self.members)
        return df.mapInArrow(add_sums, schema), [
            F.col("_sums")[n] for n in range(n_sums)
        ]


class BinnedForest(BinnedEnsemble):
    """Random forest that averages the predictions of trees fitted on bootstrap samples."""

    def _estimate(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        df, sums = self._sums(df)
        return df, [total / sum(self.weights) for total in sums]

    def _importances(self) -> np.ndarray:
        return _normalize_gains(
            sum(_normalize_gains(tree.gains) for tree in self.members[0])
        )


class BinnedBoosting(BinnedEnsemble):
    """Gradient-boosted trees, using one-vs-rest for multiclass classification."""

    def _estimate(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        df, margins = self._sums(df)
        if not self.task.is_classification:
            return df, margins
        one_vs_rest_probs = [1 / (1 + F.exp(-2 * margin)) for margin in margins]
        if len(margins) == 1:
            return df, [1 - one_vs_rest_probs[0], one_vs_rest_probs[0]]
        return df, [prob / sum(one_vs_rest_probs) for prob in one_vs_rest_probs]

    def _importances(self) -> np.ndarray:
        return _normalize_gains(
            sum(
                _normalize_gains(sum(tree.gains for tree in trees))
                for trees in self.members
            )
        )


def grow_forest(
    spark: SparkSession, train: BinnedRows, n_classes: int, settings: Settings
) -> list[Tree]:
    """Train a random forest and return its trees. Set ``n_classes`` to 0 for regression."""
    binning = train.binning
    seed = settings.seed % 2**64

    def build_layout(tree_id: int, tree: Tree) -> HistogramLayout:
        if not n_classes:
            return TargetSums(binning, tree.n_open)
        return ClassCounts(
            binning, tree.n_open, n_classes, (seed, tree_id, tree.depth, 1)
        )

    def sum_targets(active_trees: ActiveTrees, block: tuple) -> Iterator[np.ndarray]:
        block_id, codes, labels = block
        chunks = [
            (chunk, codes[:, chunk].copy()) for chunk in _chunk_slices(len(labels))
        ]
        chunks = [
            (chunk, chunk_codes, binning.bins(chunk_codes))
            for chunk, chunk_codes in chunks
        ]
        poisson_table = _build_poisson_table()
        router = TreeRouter(binning, codes)
        for tree_id, (tree, layout) in active_trees.items():
            rng = np.random.PCG64((seed, tree_id, block_id, 2))
            histogram = layout.empty()
            route = router.route(tree)
            for chunk, chunk_codes, bins in chunks:
                rows, weights = _bootstrap(rng, poisson_table, bins.shape[1])
                packed_targets = _pack_weighted_targets(
                    weights, take_unchecked(labels[chunk], rows)
                )
                layout.add(
                    histogram,
                    chunk_codes.take(rows, axis=1),
                    route(chunk, bins, rows),
                    packed_targets,
                )
            yield histogram

    def count_classes(active_trees: ActiveTrees, block: tuple) -> Iterator[np.ndarray]:
        block_id, codes, labels = block
        n_slots = _max_histogram_nodes(active_trees) * n_classes
        joint = JointColumns(binning.n_codes, n_slots, len(labels))
        if not joint.is_compact(MAX_ADDITIONS_FOR_ALL_FEATURES, n_slots):
            yield from count_classes_for_sampled_features(active_trees, block)
            return
        poisson_table, labels = _build_poisson_table(), labels.astype(
            np.min_scalar_type(n_classes)
        )
        chunks = [(chunk, codes[:, chunk]) for chunk in _chunk_slices(len(labels))]
        chunks = [
            (chunk, binning.bins(chunk_codes), joint.numbers(chunk_codes))
            for chunk, chunk_codes in chunks
        ]
        router = TreeRouter(binning, codes)
        for tree_id, (tree, layout) in active_trees.items():
            rng = np.random.PCG64((seed, tree_id, block_id, 2))
            route = router.route(tree)
            counts = joint.empty((tree.n_open + 1) * n_classes, np.int32)
            for chunk, bins, joint_codes in chunks:
                rows, weights = _bootstrap(rng, poisson_table, bins.shape[1])
                slots = route(chunk, bins, rows) * n_classes + take_unchecked(
                    labels[chunk], rows
                )
                joint.add(
                    counts,
                    [take_unchecked(column, rows) for column in joint_codes],
                    slots,
                    weights,
                )
            yield layout.of_codes(joint.by_code(counts))

    def count_classes_for_sampled_features(
        active_trees: ActiveTrees, block: tuple
    ) -> Iterator[np.ndarray]:
        block_id, codes, labels = block
        bundles = CategoryBundles(binning, _max_histogram_nodes(active_trees))
        router = TreeRouter(binning, codes)
        labels = labels.astype(np.min_scalar_type(n_classes))
        chunks = [(chunk, codes[:, chunk]) for chunk in _chunk_slices(len(labels))]
        chunks = [
            (chunk, binning.bins(chunk_codes), bundles.starts(chunk_codes))
            for chunk, chunk_codes in chunks
        ]
        poisson_table = _build_poisson_table()
        trees_per_batch = max(NODES_PER_BATCH // bundles.n_places, 1)
        for start in range(0, len(active_trees), trees_per_batch):
            tree_states = [
                (
                    router.route(tree),
                    ClassCountAccumulator(layout, bundles),
                    np.random.PCG64((seed, tree_id, block_id, 2)),
                )
                for tree_id, (tree, layout) in list(active_trees.items())[
                    start : start + trees_per_batch
                ]
            ]
            for chunk, bins, bundle_offsets in chunks:
                for route, accumulator, rng in tree_states:
                    rows, weights = _bootstrap(rng, poisson_table, bins.shape[1])
                    node_indices = route(chunk, bins, rows)
                    accumulator.add(
                        bins,
                        bundle_offsets,
                        rows,
                        node_indices,
                        take_unchecked(labels[chunk], rows),
                        weights,
                    )
            yield from (accumulator.histogram() for _, accumulator, _ in tree_states)

    grower = TreeGrower(
        build_layout, count_classes if n_classes else sum_targets, long_passes=True
    )

    def grow_tree_batch(start: int) -> list[Tree]:
        tree_ids = range(settings.forest_trees)[start : start + TREES_PER_PASS]
        roots = dict.fromkeys(tree_ids, Tree.root(binning, n_classes or 1))
        return grower.grow(train.blocks, roots, settings.forest_depth)

    jobs = [
        partial(grow_tree_batch, start)
        for start in range(0, settings.forest_trees, TREES_PER_PASS)
    ]
    return list(chain.from_iterable(run_in_parallel(spark, jobs)))


def stage_weights(settings: Settings) -> list[float]:
    return [1.0] + [settings.learning_rate] * (settings.boosting_stages - 1)


def fit_boosted_trees(
    train: BinnedRows, n_classes: int, settings: Settings
) -> list[Sequence[Tree]]:
    """Fit one tree sequence per boosted class, or one for regression, sharing each data pass."""
    binning = train.binning
    weights = stage_weights(settings)
    classes = list(range(n_classes)) if n_classes > 2 else [1 if n_classes else None]
    roots = dict.fromkeys(range(len(classes)), Tree.root(binning, 1))

    def compute_margins(
        uncached_stages: list, start_stage: int, member: int, bins: np.ndarray
    ) -> np.ndarray:
        trees = [Tree(**fields[member]) for fields in uncached_stages]
        return np.ravel(_weighted_sum(trees, weights[start_stage:], bins))

    def build_histograms(
        uncached_stages: list, start_stage: int, active_trees: ActiveTrees, block: tuple
    ) -> list[np.ndarray]:
        _, codes, labels, cached_margins = block
        joint = JointColumns(
            binning.n_codes, _max_histogram_nodes(active_trees), len(labels)
        )
        histograms = [
            joint.empty(tree.n_open + 1, complex) for tree, _ in active_trees.values()
        ]
        for chunk in _chunk_slices(len(labels)):
            bins = binning.bins(codes[:, chunk])
            joint_codes = joint.numbers(codes[:, chunk])
            for histogram, (member, (tree, _)) in zip(histograms, active_trees.items()):
                targets = (
                    2.0 * (labels[chunk] == classes[member]) - 1
                    if n_classes
                    else labels[chunk]
                )
                if uncached_stages or start_stage:
                    margins = cached_margins[member, chunk] + compute_margins(
                        uncached_stages, start_stage, member, bins
                    )
                    targets = _negative_gradient(targets, margins, n_classes > 0)
                joint.add(
                    histogram,
                    joint_codes,
                    tree.of_leaves(tree.places(), bins),
                    _pack_weighted_targets(1, targets),
                )
        return [joint.by_code(histogram).T.ravel() for histogram in histograms]

    def update_margins(uncached_stages: list, start_stage: int, block: tuple) -> tuple:
        block_id, codes, labels, cached_margins = block
        margins = cached_margins.copy()
        for chunk in _chunk_slices(len(labels)):
            bins = binning.bins(codes[:, chunk])
            for member in range(len(classes)):
                margins[member, chunk] += compute_margins(
                    uncached_stages, start_stage, member, bins
                )
        return block_id, codes, labels, margins

    def build_layout(_: int, tree: Tree) -> HistogramLayout:
        return TargetSums(binning, tree.n_open)

    blocks = train.blocks.map(
        lambda block: (*block, np.zeros((len(classes), len(block[2]))))
    )
    grower, stages, uncached_stages, n_cached = (
        TreeGrower(build_layout, build_histograms),
        [],
        [],
        0,
    )
    for stage in range(settings.boosting_stages):
        previous_blocks = blocks
        if stage - n_cached == STAGES_PER_CACHE:
            blocks = blocks.map(partial(update_margins, uncached_stages, n_cached))
            blocks, uncached_stages, n_cached = (
                blocks.persist(PICKLED_STORAGE_LEVEL),
                [],
                stage,
            )
            if stage % STAGES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
        stages.append(
            grower.grow(
                blocks, roots, settings.boosting_depth, uncached_stages, n_cached
            )
        )
        uncached_stages = [*uncached_stages, [vars(tree) for tree in stages[-1]]]
        if blocks is not previous_blocks:
            previous_blocks.unpersist()
    blocks.unpersist()
    return list(zip(*stages))


def _max_histogram_nodes(active_trees: ActiveTrees) -> int:
    return 1 + max(tree.n_open for tree, _ in active_trees.values())


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table from uniform 16-bit values to Poisson counts, with zeros first."""
    return np.searchsorted(
        _POISSON_CDF, (np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE
    ).astype(np.uint8)


def _bootstrap(
    rng: np.random.PCG64, poisson_table: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return sampled row indices and their counts. Each 64-bit random value covers four rows."""
    random_values = rng.random_raw(math.ceil(n_rows / 4)).view(np.uint16)[:n_rows]
    rows = np.flatnonzero(random_values >= int(poisson_table.searchsorted(np.uint8(1))))
    return rows, take_unchecked(
        poisson_table, take_unchecked(random_values, rows)
    ).astype(np.int32)


def _negative_gradient(
    targets: np.ndarray, margins: np.ndarray, use_log_loss: bool
) -> np.ndarray:
    """Return the negative gradient of squared error, or of twice the log loss for -1/1 targets."""
    if use_log_loss:
        return 4 * targets / (1 + np.exp(2 * targets * margins))
    return 2 * (targets - margins)


def _pack_weighted_targets(
    weights: np.ndarray | int, targets: np.ndarray
) -> np.ndarray:
    packed_targets = np.empty(len(targets), complex)
    packed_targets.real, packed_targets.imag = weights, weights * targets
    return packed_targets


def _weighted_sum(
    trees: Sequence[Tree], weights: Sequence[float], bins: np.ndarray
) -> np.ndarray:
    return sum(
        tree.of_leaves(weight * tree.values, bins)
        for tree, weight in zip(trees, weights)
    )


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, n_rows, ROWS_PER_CHUNK)
    ]


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)
