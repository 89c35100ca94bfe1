"""Helpers for running seeded MLlib fits on the same data concurrently and reproducibly."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from threading import Condition

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import T, run_in_parallel, materialise

# A fit runs hundreds of short Spark jobs, so each task needs enough rows to justify its overhead.
# As data grows, first add partitions to use a small cluster's cores, then fill them to the maximum.
MIN_ROWS_PER_PARTITION = 20_000
MAX_ROWS_PER_PARTITION = 400_000
SMALL_CLUSTER_PARTITIONS = 8

# On small inputs a fit spends most of its time between tasks, so several can share a core.
FITS_PER_CORE = 3


class FitLimiter:
    """Limits concurrent fits by their total number of partitions."""

    def __init__(self):
        self._partitions = 0
        self._changed = Condition()

    def run(self, fit: Callable[[], T], n_partitions: int, capacity: int) -> T:
        """Wait for free capacity, then run ``fit``. A fit that exceeds ``capacity`` runs alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: self._partitions <= max(capacity - n_partitions, 0)
            )
            self._partitions += n_partitions
        try:
            return fit()
        finally:
            with self._changed:
                self._partitions -= n_partitions
                self._changed.notify_all()


# There is one SparkContext per process, so all studies, tasks and models share this limiter.
_FIT_LIMITER = FitLimiter()


def build_tree_features(n_numeric: int, n_features: int) -> Column:
    """Convert standardised ``features`` to a vector with 0/1 indicators and binary ML attributes.

    MLlib picks split thresholds for numeric features from a sample, which may miss rare categories.
    """
    values = F.transform(
        "features",
        lambda x, i: F.when(i < n_numeric, x).otherwise(_binarise_indicator(x)),
    )
    attrs = [{"idx": index} for index in range(n_features)]
    attrs_by_type = {"numeric": attrs[:n_numeric], "binary": attrs[n_numeric:]}
    non_empty_attrs = {
        attr_type: group for attr_type, group in attrs_by_type.items() if group
    }
    ml_attr = {"attrs": non_empty_attrs, "num_attrs": n_features}
    return array_to_vector(values).alias("features", metadata={"ml_attr": ml_attr})


def repartition_for_fit(
    rows: DataFrame, key: Sequence[str], n_rows: int, *columns: Column
) -> DataFrame:
    """Materialise ``columns`` with partitioning and row order that depend only on the data.

    MLlib's random draws depend on partition and row position. A deterministic layout makes a
    seeded fit reproducible on any cluster, even after an executor is lost.
    """
    n_partitions = max(
        min(math.ceil(n_rows / MIN_ROWS_PER_PARTITION), SMALL_CLUSTER_PARTITIONS),
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
        1,
    )
    partitioned_df = rows.repartition(n_partitions, *key).sortWithinPartitions(*key)
    return materialise(partitioned_df.select(*columns))


def run_fits(rows: DataFrame, fits: Iterable[Callable[[], T]]) -> list[T]:
    """Run ``fits`` on materialised ``rows`` with enough concurrency to keep all cores busy.

    Each fit caches its own copy of the data, so all calls share one concurrency limit, however
    they are nested. A fit must not call this function itself.
    """
    spark = rows.sparkSession
    n_partitions = max(rows.rdd.getNumPartitions(), 1)
    capacity = FITS_PER_CORE * spark.sparkContext.defaultParallelism
    return run_in_parallel(
        spark, [partial(_FIT_LIMITER.run, fit, n_partitions, capacity) for fit in fits]
    )


def _binarise_indicator(standardised_indicator: Column) -> Column:
    return (standardised_indicator > 0).cast("double")
