"""K-means segmentation of standardised feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, Settings
from cohortlens.matrices import to_lists, to_matrix
from cohortlens.models.lloyd import CONVERGENCE_TOLERANCE, run_kmeans, run_lloyd
from cohortlens.models.mllib import repartition_for_fit, run_fits

# MLlib scans the data once per run and iteration. Above this row count it only initialises the
# centres, and all runs then share one scan per iteration.
MOST_ROWS_FOR_SEPARATE_STARTS = 50_000
# MLlib's initialisation caches a copy of the data per run and scans it several times.
# Above this row count the runs are initialised together with k-means++, sharing those scans too.
MAX_ROWS_FOR_SEPARATE_INIT = 250_000


@dataclass(frozen=True)
class Segmentation:
    """Fitted cluster centres, sorted by coordinates so that equal fits get the same segment IDs."""

    centres: Sequence[np.ndarray]

    def assign(
        self,
        rows: DataFrame,
        segment_col: str = "segment",
        distance_col: str = "distance",
    ) -> DataFrame:
        """Add the index of the centre nearest to ``features`` and the distance to that centre."""
        distances = F.col("_distances")
        min_distance = F.array_min(distances)
        segment_id = (F.array_position(distances, min_distance) - 1).cast("int")
        distances_df = rows.withColumn("_distances", self._distances(F.col("features")))
        return distances_df.withColumns(
            {segment_col: segment_id, distance_col: min_distance}
        ).drop("_distances")

    def _distances(self, features: Column) -> Column:
        """Compute the Euclidean distance to each centre with a vectorised Arrow UDF.

        Spark would interpret a native array aggregation element by element, for every centre.
        """
        if not len(self.centres):
            return F.array().cast("array<double>")
        coordinates = np.array(self.centres).T[..., None]

        @F.arrow_udf("array<double>")
        def compute_distances(vectors: pa.Array) -> pa.Array:
            sq_diffs = (
                (values - coords) ** 2
                for values, coords in zip(to_matrix(vectors).T, coordinates)
            )
            return to_lists(np.sqrt(sum(sq_diffs)).T)

        return compute_distances(features)


def fit_segmentations(
    rows: DataFrame,
    key: Sequence[str],
    k_values: Sequence[int],
    settings: Settings = DEFAULTS,
) -> dict[int, Segmentation]:
    """Run k-means with several seeds for each of ``k_values`` and keep the lowest-cost fit per k."""
    n_rows = rows.count()
    if n_rows == 0:
        return dict.fromkeys(k_values, Segmentation([]))
    starts = [
        (k, settings.seed + i) for k in k_values for i in range(settings.kmeans_starts)
    ]
    if n_rows > MAX_ROWS_FOR_SEPARATE_INIT and starts:
        arrays = repartition_for_fit(rows, key, n_rows, F.col("features"))
        runs = run_kmeans(arrays, starts, settings.kmeans_iterations)
    else:
        vectors = repartition_for_fit(
            rows, key, n_rows, array_to_vector("features").alias("features")
        )
        runs = _run_with_mllib_init(vectors, n_rows, starts, settings.kmeans_iterations)
    return {
        k: _select_best_run([run for start, run in zip(starts, runs) if start[0] == k])
        for k in k_values
    }


def _run_with_mllib_init(
    vectors: DataFrame, n_rows: int, starts: Sequence[tuple[int, int]], rounds: int
) -> list[tuple[float, np.ndarray]]:
    share_scans = n_rows > MOST_ROWS_FOR_SEPARATE_STARTS and bool(starts)
    mllib_iterations = 0 if share_scans else rounds
    runs = run_fits(
        vectors,
        [
            partial(_fit_mllib_kmeans, vectors, *start, mllib_iterations)
            for start in starts
        ],
    )
    if share_scans:
        arrays = vectors.select(vector_to_array("features").alias("features"))
        runs = run_lloyd(arrays, [centres for _, centres in runs], rounds)
    return runs


def _fit_mllib_kmeans(
    vectors: DataFrame, k: int, seed: int, rounds: int
) -> tuple[float, np.ndarray]:
    model = KMeans(k=k, seed=seed, maxIter=rounds, tol=CONVERGENCE_TOLERANCE).fit(
        vectors
    )
    return model.summary.trainingCost, np.array(model.clusterCenters())


def _select_best_run(runs: Sequence[tuple[float, np.ndarray]]) -> Segmentation:
    _, centres = min(runs, key=lambda run: run[0])
    return Segmentation(sorted(centres, key=lambda centre: centre.round(6).tolist()))
