"""Encode training rows as blocks of small integers: numeric bins and categorical levels."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.matrices import to_matrix
from cohortlens.operators.encoding import FeatureEncoder
from cohortlens.runtime import PICKLED_STORAGE_LEVEL, ensure_checkpoint_dir

# Each block emits its own histograms, so blocks are as large as a task can comfortably hold.
MIN_ROWS_PER_BLOCK = 400_000
MAX_VALUES_PER_BLOCK = 32_000_000
SMALL_CLUSTER_BLOCKS = 12
# Number of quantiles per bin that each partition uses to summarise a feature.
QUANTILES_PER_BIN = 32


class Binning:
    """Bin ``thresholds`` per numeric feature and number of ``indicators`` per categorical column.

    The first axis of ``bins`` is the feature. For ``codes`` it is the source column, because at
    most one of a categorical column's one-hot indicators is set.
    """

    def __init__(self, thresholds: Sequence[np.ndarray], indicators: Sequence[int]):
        self.thresholds = thresholds
        self.indicators = indicators
        self.n_bins = np.array(
            [len(edges) + 1 for edges in thresholds] + [2] * sum(indicators)
        )
        self.n_codes = np.array([*map(len, thresholds), *indicators]) + 1
        self.dtype = np.min_scalar_type(self.n_codes.max())

    def codes(self, features: np.ndarray) -> np.ndarray:
        columns = [
            np.searchsorted(edges, x) for edges, x in zip(self.thresholds, features.T)
        ]
        ends = len(columns) + np.cumsum(self.indicators, dtype=int)
        for n, end in zip(self.indicators, ends):
            columns.append((features[:, end - n : end] > 0) @ np.arange(1, n + 1))
        return np.array(columns, self.dtype)

    def bins(self, codes: np.ndarray) -> np.ndarray:
        numeric, categorical = np.split(codes, [len(self.thresholds)])
        levels = (
            np.arange(1, n + 1, dtype=self.dtype)[:, None] for n in self.indicators
        )
        return np.vstack(
            [numeric, *(level == code for level, code in zip(levels, categorical))]
        )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data. Each partition of ``blocks`` holds (partition ID, codes, labels)."""

    binning: Binning
    blocks: RDD

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        n_rows: int,
        encoder: FeatureEncoder,
        n_bins: int,
    ) -> "BinnedRows":
        """Bin ``features`` and checkpoint them with ``label`` in blocks.

        Partitioning and row order depend only on the data.
        """
        categories = groupby(
            entry.source_column for entry in encoder.features[encoder.n_numeric :]
        )
        n_blocks = max(
            min(math.ceil(n_rows / MIN_ROWS_PER_BLOCK), SMALL_CLUSTER_BLOCKS),
            math.ceil(n_rows * len(encoder.features) / MAX_VALUES_PER_BLOCK),
        )
        numeric_df = df.select(
            *key, F.slice("features", 1, encoder.n_numeric).alias("numbers")
        )
        binning = Binning(
            (
                _compute_bin_thresholds(numeric_df.repartition(n_blocks, *key), n_bins)
                if encoder.n_numeric
                else []
            ),
            [len(list(levels)) for _, levels in categories],
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = binning.codes(to_matrix(batch["features"])).T
                buffers = [None, pa.py_buffer(codes.tobytes())]
                packed = pa.Array.from_buffers(
                    pa.binary(codes[0].nbytes), len(codes), buffers
                )
                yield batch.select([*key, "label"]).append_column(
                    "codes", packed.cast(pa.binary())
                )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = batch["codes"].to_pylist()
                labels = batch["label"].to_numpy()
                yield pa.record_batch(
                    {"codes": [b"".join(codes)], "labels": [labels.tobytes()]}
                )

        def to_block(
            partition_id: int, batches: Iterable[tuple[bytes, bytes]]
        ) -> Iterator[tuple]:
            if fields := [b"".join(field) for field in zip(*batches)]:
                codes = np.frombuffer(fields[0], binning.dtype)
                labels = np.frombuffer(fields[1])
                yield partition_id, codes.reshape(len(labels), -1).T.copy(), labels

        df = df.select(*key, F.col("label").cast("double"), "features")
        blocks = (
            df.mapInArrow(encode, f"{df.drop('features').schema.toDDL()}, codes binary")
            .repartition(n_blocks, *key)
            .sortWithinPartitions(*key, "label", "codes")
            .select("codes", "label")
            .mapInArrow(pack, "codes binary, labels binary")
            .rdd.mapPartitionsWithIndex(to_block)
        )
        ensure_checkpoint_dir(df.sparkSession)
        blocks.persist(PICKLED_STORAGE_LEVEL).checkpoint()
        blocks.count()
        return cls(binning, blocks)


def _compute_bin_thresholds(df: DataFrame, n_bins: int) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature in ``numbers``."""

    def compute_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature, parts in enumerate(
            zip(*(to_matrix(batch["numbers"]).T for batch in batches))
        ):
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            ends = _bin_ends(counts, n_bins * QUANTILES_PER_BIN)
            sizes = np.diff(counts.cumsum()[ends], prepend=0)
            yield pa.record_batch(
                {
                    "feature": np.full_like(ends, feature),
                    "value": values[ends],
                    "n": sizes,
                }
            )

    def compute_edges(quantiles: pa.Table) -> pa.Table:
        values, inverse = np.unique(quantiles["value"].to_numpy(), return_inverse=True)
        ends = _bin_ends(np.bincount(inverse, quantiles["n"].to_numpy()), n_bins)[:-1]
        edges = (values[ends] + values[ends + 1]) / 2
        return pa.table({"feature": quantiles["feature"][:1], "borders": [edges]})

    edges_df = (
        df.select("numbers")
        .mapInArrow(compute_quantiles, "feature bigint, value double, n bigint")
        .groupBy("feature")
        .applyInArrow(compute_edges, "feature bigint, borders array<double>")
    )
    return [np.array(edges) for _, edges in sorted(edges_df.collect())]


def _bin_ends(counts: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the index of the last value in each bin.

    With at most ``n_bins`` distinct values, each gets its own bin regardless of frequency.
    """
    if len(counts) <= n_bins:
        return np.arange(len(counts))
    cumulative, ends = counts.cumsum(), [-1]
    midpoints = cumulative - counts / 2
    while ends[-1] < len(counts) - 1:
        n_binned = cumulative[ends[-1]] if ends[-1] >= 0 else 0
        target_rank = n_binned + (cumulative[-1] - n_binned) / (n_bins + 1 - len(ends))
        ends.append(max(np.searchsorted(midpoints, target_rank) - 1, ends[-1] + 1))
    return np.array(ends[1:])
