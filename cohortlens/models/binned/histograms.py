"""Histogram layouts, aggregation and split finding for the open nodes of decision trees."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD

from cohortlens.models.binned.rows import Binning
from cohortlens.models.binned.tree import Splits, Tree, take_unchecked
from cohortlens.models.mllib import FitLimiter
from cohortlens.runtime import pickle_once

# Above this total size, histograms are shuffled by tree and only their splits are collected.
MAX_COLLECT_BYTES = 2**21
BYTES_PER_TASK = 2**26
# Relative differences between means below this tolerance are treated as rounding error.
NOISE_TOLERANCE = 1e-10


class HistogramLayout(ABC):
    """Cell layout of one tree's histogram. Node 0 holds the rows outside any open node."""

    def __init__(
        self, binning: Binning, n_open: int, shape: tuple[int, ...], dtype: type
    ):
        self.binning = binning
        self.n_open = n_open
        self._shape = shape
        self._dtype = dtype
        self.n_bytes = math.prod(shape) * np.dtype(dtype).itemsize

    def empty(self) -> np.ndarray:
        return np.zeros(self._shape, self._dtype)

    def total(self, packed_histograms: Iterable[tuple[np.ndarray, ...]]) -> np.ndarray:
        """Sum ``packed`` histograms into one dense histogram."""
        cells = np.zeros(math.prod(self._shape), np.promote_types(self._dtype, float))
        for bitmap, weights, *sums in packed_histograms:
            indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
            np.add.at(
                cells,
                indices,
                weights + 1j * sums[0] if sums else weights.astype(float),
            )
        return cells.reshape(self._shape)

    @abstractmethod
    def _by_feature(self, histogram: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the nodes that evaluate each feature, with weights and sums by bin and node."""

    def best_splits(self, histogram: np.ndarray, n_outputs: int) -> Splits:
        """Return the split that reduces squared error the most for each open node.

        For one-hot class labels, this is equivalent to Gini impurity. Ties are broken by the
        lowest feature index, then the lowest cut.
        """
        stats = list(self._by_feature(histogram))
        n_bins = self.binning.n_bins
        candidates = []
        for width in np.unique(n_bins):
            feature_ids = np.flatnonzero(n_bins == width)
            parts = zip(*(stats[feature] for feature in feature_ids))
            nodes, weights, sums = (np.concatenate(part, axis=-1) for part in parts)
            features = feature_ids.repeat(
                [len(stats[feature][0]) for feature in feature_ids]
            )
            candidates.append((features, nodes, *_find_best_splits(weights, sums)))
        features, nodes, gains, cuts, means = map(np.concatenate, zip(*candidates))

        indices = np.full((len(stats), self.n_open), -1)
        node_ids = np.arange(self.n_open)
        indices[features, nodes] = np.arange(len(nodes))
        best = indices[
            np.where(indices >= 0, gains[indices], -1).argmax(axis=0), node_ids
        ]
        last = indices[-1 - (indices[::-1] >= 0).argmax(axis=0), node_ids]
        means[best, 0] = means[last, 0]
        return Splits(gains[best], features[best], cuts[best], means[best])


def _find_best_splits(weights: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the best gain, its cut, and the parent, left and right means per column of bins."""
    columns = np.arange(weights.shape[1])
    with np.errstate(invalid="ignore"):
        parent = (sums.sum(axis=1) / weights.sum(axis=0)).T
    if len(weights) == 1:
        return (
            np.zeros(len(columns)),
            np.zeros_like(columns),
            np.stack([parent] * 3, axis=1),
        )
    n_left = weights[:-1].cumsum(0)
    n_right = weights[:0:-1].cumsum(0)[::-1]
    left = sums[:, :-1].cumsum(1) / np.maximum(n_left, 1)
    right = sums[:, :0:-1].cumsum(1)[:, ::-1] / np.maximum(n_right, 1)
    squared_diffs = ((left - right) ** 2).sum(axis=0)
    squared_diffs *= squared_diffs > NOISE_TOLERANCE**2 * (left**2).sum(axis=0)
    gains = squared_diffs * n_left * n_right / np.maximum(n_left + n_right, 1)
    cuts = gains.argmax(axis=0)
    means = np.stack(
        [parent, left[:, cuts, columns].T, right[:, cuts, columns].T], axis=1
    )
    return np.fmax(gains[cuts, columns], 0), cuts, means


class TargetSums(HistogramLayout):
    """Layout for target sums, in which every node evaluates all features.

    Each cell is a complex number: total weight in the real part, target sum in the imaginary part.
    """

    def __init__(self, binning: Binning, n_open: int):
        super().__init__(
            binning, n_open, ((n_open + 1) * binning.n_codes.sum(),), complex
        )

    def add(
        self,
        histogram: np.ndarray,
        codes: np.ndarray,
        open_ids: np.ndarray,
        values: np.ndarray,
    ) -> None:
        widths = self.binning.n_codes
        node_offsets = open_ids * widths.sum()
        for column_codes, column_offset in zip(codes, widths.cumsum() - widths):
            np.add.at(histogram[column_offset:], node_offsets + column_codes, values)

    def _by_feature(self, histogram: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        nodes = np.arange(self.n_open)
        by_code = histogram.reshape(self.n_open + 1, -1)[1:].T.copy()
        for column, cells in enumerate(
            np.split(by_code, self.binning.n_codes.cumsum()[:-1])
        ):
            if column < len(self.binning.thresholds):
                yield nodes, cells.real, cells.imag[None]
            else:
                for indicator_bins in _to_indicator_bins(cells):
                    yield nodes, indicator_bins.real, indicator_bins.imag[None]


class ClassCounts(HistogramLayout):
    """Layout for class counts, in which each node samples sqrt(n_features) using ``seed``."""

    def __init__(
        self, binning: Binning, n_open: int, n_classes: int, seed: tuple[int, ...]
    ):
        random_keys = np.random.default_rng(seed).random(
            (n_open + 1, len(binning.n_bins))
        )
        n_sampled = math.ceil(math.sqrt(random_keys.shape[1]))
        self.tried = np.sort(random_keys.argsort(axis=1)[:, :n_sampled]).T.copy()
        widths = binning.n_bins[self.tried]
        self.starts = widths.cumsum().reshape(widths.shape) - widths
        super().__init__(binning, n_open, (n_classes, widths.sum()), np.int32)

    def of_codes(self, counts: np.ndarray) -> np.ndarray:
        """Build the histogram from ``counts`` indexed by code and (node, class) slot."""
        histogram = self.empty()
        n_numeric = len(self.binning.thresholds)
        by_code = counts.reshape(len(counts), self.n_open + 1, -1)
        column_counts = np.split(by_code, self.binning.n_codes.cumsum()[:-1])
        feature_counts = column_counts[:n_numeric]
        for cells in column_counts[n_numeric:]:
            feature_counts.extend(_to_indicator_bins(cells))
        for feature, by_bin in enumerate(feature_counts):
            positions, nodes = np.nonzero(self.tried == feature)
            cells = self.starts[positions, nodes, None] + np.arange(len(by_bin))
            histogram[:, cells] = by_bin[:, nodes].T
        return histogram

    def _by_feature(self, histogram: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for feature, n_bins in enumerate(self.binning.n_bins):
            positions, nodes = np.nonzero(self.tried[:, 1:] == feature)
            cells = self.starts[positions, nodes + 1] + np.arange(n_bins)[:, None]
            counts = histogram.take(cells, axis=1)
            yield nodes, counts.sum(axis=0), counts


def _to_indicator_bins(cells: np.ndarray) -> np.ndarray:
    """Convert a categorical column's per-code ``cells`` into two bins per one-hot indicator."""
    return np.stack([cells.sum(axis=0) - cells[1:], cells[1:]], axis=1)


def packed(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compress a histogram to a bitmap of non-empty cells, their integer weights and any sums.

    This saves space because the histograms of deep nodes are sparse.
    """
    is_nonempty = histogram.real.ravel() > 0
    cells = take_unchecked(histogram, np.flatnonzero(is_nonempty))
    weights = cells.real.astype(np.min_scalar_type(int(cells.real.max(initial=0))))
    sums = [cells.imag.copy()] if np.iscomplexobj(cells) else []
    return np.packbits(is_nonempty), weights, *sums


# Trees that still have open nodes, keyed by tree ID.
ActiveTrees = Mapping[int, tuple[Tree, HistogramLayout]]

# There is one SparkContext per process, so all forests share this task budget.
_LONG_PASS_BUDGET = FitLimiter()


def collect_in_turn(results: RDD, n_tasks: int) -> list:
    """Collect a long-running pass, submitting it only when needed to keep the cores busy.

    Spark schedules jobs in FIFO order. Without throttling, a model that needs hundreds of short,
    sequential passes would wait for every tree batch of every forest before each pass.
    """
    capacity = max(results.context.defaultParallelism, n_tasks) + n_tasks
    return _LONG_PASS_BUDGET.run(results.collect, n_tasks, capacity)


class TreeGrower:
    """Grows trees one level per pass. ``count`` computes a block's histogram for each tree."""

    def __init__(
        self,
        make_layout: Callable[[int, Tree], HistogramLayout],
        count: Callable[..., Iterable[np.ndarray]],
        long_passes: bool = False,
    ):
        def count_block(
            specs: Mapping[int, dict], context: tuple, block: tuple
        ) -> Iterator[tuple]:
            trees = {i: Tree(**spec) for i, spec in specs.items()}
            active_trees = {
                i: (tree, make_layout(i, tree)) for i, tree in trees.items()
            }
            histograms = count(*context, active_trees, block)
            return zip([(i, block[0]) for i in active_trees], map(packed, histograms))

        def find_splits(
            specs: Mapping[int, dict], n_outputs: int, histograms: Iterable
        ) -> Iterator:
            for i, parts in groupby(histograms, lambda entry: entry[0][0]):
                layout = make_layout(i, Tree(**specs[i]))
                yield i, tuple(
                    layout.best_splits(layout.total(h for _, h in parts), n_outputs)
                )

        self._layout = make_layout
        self._split = find_splits
        self._long_passes = long_passes
        self._count_in_task = pickle_once(count_block)
        self._split_in_task = pickle_once(find_splits)

    def grow(
        self, blocks: RDD, trees: Mapping[int, Tree], depth: int, *context
    ) -> list[Tree]:
        """Grow ``trees`` by up to ``depth`` levels.

        ``count`` receives the plain data in ``context``, the active trees and a block.
        """
        for _ in range(max(depth, 1)):
            if not (
                active_trees := {i: tree for i, tree in trees.items() if tree.n_open}
            ):
                break
            splits = self._best_splits(blocks, active_trees, context)
            if depth == 0:
                splits = [
                    (i, split._replace(gain=0 * split.gain)) for i, split in splits
                ]
            trees = {**trees, **{i: trees[i].grown(split) for i, split in splits}}
        return list(trees.values())

    def _best_splits(
        self, blocks: RDD, trees: Mapping[int, Tree], context: tuple
    ) -> list[tuple[int, Splits]]:
        """Find each tree's splits, summing histograms in block order for reproducible rounding."""
        (n_outputs,) = {tree.values.shape[1] for tree in trees.values()}
        specs = {i: {**vars(tree), "values": None} for i, tree in trees.items()}
        n_blocks = blocks.getNumPartitions()
        collect = (
            partial(collect_in_turn, n_tasks=n_blocks)
            if self._long_passes
            else RDD.collect
        )
        histograms = blocks.flatMap(partial(self._count_in_task, specs, context))
        total_bytes = n_blocks * sum(
            self._layout(i, tree).n_bytes for i, tree in trees.items()
        )
        if total_bytes <= MAX_COLLECT_BYTES:
            results = self._split(
                specs, n_outputs, sorted(collect(histograms), key=itemgetter(0))
            )
        else:
            n_tasks = min(math.ceil(total_bytes / BYTES_PER_TASK), len(specs))
            by_tree = histograms.repartitionAndSortWithinPartitions(
                n_tasks, itemgetter(0)
            )
            splits = by_tree.mapPartitions(
                partial(self._split_in_task, specs, n_outputs)
            )
            results = collect(splits)
            splits.cleanShuffleDependencies()
        return [(i, Splits(*fields)) for i, fields in results]
