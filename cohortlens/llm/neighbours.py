"""Approximate nearest neighbour search by inner product, using a balanced inverted file (IVF) index.

Only the centroids and a graph over them are held in memory (Chen et al., "SPANN", 2021). Each
vector is assigned to the posting list of its nearest centroid and, if it lies near a boundary, is
replicated to a few more. A query searches the graph and probes the lists whose centroids are within
a pruning ratio of the nearest centroid's distance. That ratio is calibrated against the exact
neighbours of a sample of the queries.

Vectors are augmented with one extra coordinate so that they all have the same norm, which reduces
maximum inner product search to nearest neighbour search by distance. Scores are always computed on
the original vectors, in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import list_array, lengths_to_offsets, find_key_runs
from cohortlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from cohortlens.llm.corpus import prepare_lookup_table
from cohortlens.llm.top_matches import (
    MATCH_SCHEMA,
    Vectors,
    block_matches,
    rank_matches,
    partition_top_k,
)
from cohortlens.matrices import tile_slices, squared_norms, to_matrix
from cohortlens.runtime import materialise, create_local_df, repartition_full_width

BEAM_WIDTH = 32


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. One posting list is built per ``list_size`` vectors, up to ``max_lists``.

    The centroids are fitted on at most ``sample_size`` vectors, but all vectors are indexed. Each
    is stored in up to ``replicas`` lists within ``boundary_ratio`` times the distance to its
    nearest centroid. The pruning ratio is calibrated so that a sample of ``trial_queries`` queries
    reaches ``target_recall``.

    A list's vectors are hashed into segments of about ``segment_size``, and its queries into groups
    of about ``query_group_size``. Every group is scored against every segment, so neither setting
    affects the results.
    """

    list_size: int = 128
    max_lists: int = 8192
    sample_size: int = 65_536
    replicas: int = 8
    boundary_ratio: float = 1.1
    segment_size: int = 4096
    query_group_size: int = 32_768
    trial_queries: int = 256
    target_recall: float = 0.96


@dataclass(frozen=True)
class IvfRouter:
    """Routes vectors and queries to posting lists. ``radius`` is the maximum vector norm."""

    graph: CentroidGraph
    radius: float

    def postings(self, settings: IndexSettings, vectors: np.ndarray) -> pa.ListArray:
        augmented = _augment_vectors(vectors, self.radius)
        list_ids = self.graph.postings(
            augmented, settings.replicas, settings.boundary_ratio
        )
        return _select_list_ids(list_ids, list_ids >= 0)

    def probes(
        self, ratio: float, k: int, primary_counts: np.ndarray, queries: np.ndarray
    ) -> pa.ListArray:
        """Return the lists within ``ratio``, plus any more needed to cover ``k`` other vectors."""
        distances = self.graph.search(
            _augment_queries(queries), ratio, max(BEAM_WIDTH, k + 1)
        )
        list_ids = np.argsort(distances, kind="stable")
        distances = np.take_along_axis(distances, list_ids, axis=1)
        needs_more = (
            np.cumsum(primary_counts[list_ids], axis=1) - primary_counts[list_ids] <= k
        )
        return _select_list_ids(
            list_ids, (distances <= ratio * distances[:, :1]) | needs_more
        )


@dataclass(frozen=True)
class VectorIndex:
    """``vectors`` with their posting ``lists``. ``n_own`` holds list sizes, excluding replicas."""

    vectors: DataFrame
    router: IvfRouter
    n_own: np.ndarray
    settings: IndexSettings

    @property
    def dimension(self) -> int:
        return self.router.graph.centroids.shape[1] - 1


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and matches all
    other vectors if there are fewer than ``k``. Ties are broken by the smaller id. A row is dropped
    if its id or vector is null, if the vector is zero or contains a null or non-finite value, or if
    its dimension is not the most common one. Duplicate ids count once, with their best score. Other
    columns are ignored, and empty input produces empty output.
    """
    index = build_index(vectors, settings)
    return search(index, queries, k) if index else _empty_matches(queries)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Build an index of all valid vectors, or return None if there are none."""
    vectors = _filter_valid_vectors(vectors)
    stats = (
        vectors.groupBy(F.size("embedding").alias("dimension"))
        .agg(F.count("*").alias("n"), F.sqrt(F.max(_squared_norm())).alias("radius"))
        .orderBy(F.desc("n"), "dimension")
        .first()
    )
    if stats is None:
        return None
    vectors = vectors.filter(F.size("embedding") == stats.dimension)
    sample = _augment_vectors(
        _sample_vectors(vectors, stats.n, settings.sample_size).matrix, stats.radius
    )
    n_lists = min(math.ceil(stats.n / settings.list_size), settings.max_lists)
    router = IvfRouter(
        CentroidGraph(fit_balanced_centroids(sample, n_lists)), stats.radius
    )
    indexed = materialise(
        vectors.withColumn("lists", _assign_lists(partial(router.postings, settings)))
    )
    primary_lists = indexed.select(F.col("lists")[0].alias("list"))
    return VectorIndex(
        indexed,
        router,
        _list_sizes(primary_lists, len(router.graph.centroids)),
        settings,
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float | None = None
) -> DataFrame:
    """Search the index as in ``nearest_neighbours``. Passing ``ratio`` skips calibration."""
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    if not (n_queries := queries.count()):
        return _empty_matches(queries)
    if ratio is None:
        ratio = calibrate_pruning_ratio(
            index, _sample_vectors(queries, n_queries, index.settings.trial_queries), k
        )
    # Sort each tile's vectors first, so they can be buffered while its queries are streamed.
    sorted_tiles = repartition_full_width(
        build_search_tiles(index, queries, k, ratio), "key"
    ).sortWithinPartitions("key", "asks")
    matches = sorted_tiles.mapInArrow(
        lambda batches: partition_top_k(_iter_search_blocks(batches), k), MATCH_SCHEMA
    )
    return rank_matches(matches, k)


def build_search_tiles(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Split the search for valid ``queries`` into tiles with bounded vector and query counts.

    Rows with the same ``key`` form a tile: one segment of a posting list and one group of that
    list's queries. ``asks`` is true for the query rows.
    """
    n_lists = len(index.n_own)
    settings = index.settings

    def assign_buckets(
        df: DataFrame, bucket_size: int, bucket_col: str
    ) -> tuple[DataFrame, Column]:
        entries = df.withColumn("list", F.explode("lists"))
        bucket_counts = np.maximum(-(-_list_sizes(entries, n_lists) // bucket_size), 1)
        n_buckets = F.expr(f"array({', '.join(map(str, bucket_counts))})")[
            F.col("list")
        ].cast("long")
        return (
            entries.withColumn(bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets)),
            n_buckets,
        )

    def explode_bucket_ids(n_buckets: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_buckets - 1))

    probes = _assign_lists(partial(index.router.probes, ratio, k, index.n_own))
    routed = materialise(queries.withColumn("lists", probes))
    vector_rows, n_segments = assign_buckets(
        _drop_excess_duplicates(index.vectors, k), settings.segment_size, "segment"
    )
    query_rows, n_groups = assign_buckets(routed, settings.query_group_size, "group")
    vector_rows = vector_rows.withColumn(
        "group", explode_bucket_ids(n_groups)
    ).withColumn("asks", F.lit(False))
    query_rows = query_rows.withColumn(
        "segment", explode_bucket_ids(n_segments)
    ).withColumn("asks", F.lit(True))
    tile_key = (F.col("group") * n_segments + F.col("segment")) * n_lists + F.col(
        "list"
    )
    return vector_rows.unionByName(query_rows).select(
        tile_key.alias("key"), "asks", "vec_id", "embedding"
    )


def calibrate_pruning_ratio(
    index: VectorIndex, sample_queries: Vectors, k: int
) -> float:
    """Return the smallest pruning ratio that reaches the target recall on ``sample_queries``."""
    ground_truth = F.broadcast(exact_neighbours(index, sample_queries, k))
    pairs = (
        index.vectors.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("lists"))
    )
    distances = index.router.graph.distances(_augment_queries(sample_queries.matrix))
    ratios = dict(
        zip(
            sample_queries.ids.tolist(),
            distances / distances.min(axis=1, keepdims=True),
        )
    )
    required_ratios = [
        ratios[query_id][list_ids].min() for query_id, _, list_ids in pairs.collect()
    ] or [1.0]
    return float(
        np.quantile(required_ratios, index.settings.target_recall, method="higher")
    ) * (1 + 1e-9)


def exact_neighbours(index: VectorIndex, queries: Vectors, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries with one brute-force scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partition_top_k(
            ((queries, Vectors.of(batch)) for batch in batches if len(batch)), k
        )

    return rank_matches(
        index.vectors.drop("lists").mapInArrow(scan_partition, MATCH_SCHEMA), k
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, matches: DataFrame, k: int
) -> float:
    """Estimate the recall of ``matches`` on a query sample drawn independently of calibration."""
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    if not (n_queries := queries.count()):
        return 1.0
    eval_queries = _sample_vectors(
        queries, n_queries, index.settings.trial_queries, seed=1
    )
    ground_truth = materialise(exact_neighbours(index, eval_queries, k))
    n_hits = matches.join(
        F.broadcast(ground_truth), ["query_id", "vec_id"], "semi"
    ).count()
    return n_hits / n_true if (n_true := ground_truth.count()) else 1.0


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Ties are broken by the smaller id, so only the first ``k`` identical vectors can match, plus one
    more if the query is itself among them. This avoids an all-pairs comparison within a large group
    of duplicates.
    """
    vectors = vectors.withColumn("digest", F.xxhash64("embedding"))
    # Spark applies the rank limit in each task before the shuffle, so a large group causes no skew.
    id_rank = F.dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = vectors.select(
        "digest", F.col("vec_id").alias("last_id"), id_rank.alias("place")
    )
    cutoff_ids = ranked.filter(F.col("place") == k + 1).drop("place").distinct()
    return (
        vectors.join(prepare_lookup_table(cutoff_ids), "digest", "left")
        .filter(F.col("last_id").isNull() | (F.col("vec_id") <= F.col("last_id")))
        .drop("digest", "last_id")
    )


def _list_sizes(entries: DataFrame, n_lists: int) -> np.ndarray:
    sizes = np.zeros(n_lists, int)
    for list_id, size in entries.groupBy("list").count().collect():
        sizes[list_id] = size
    return sizes


def _iter_search_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Vectors, Vectors]]:
    current_key, vector_batches = None, []
    for batch in batches:
        keys = batch["key"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        for run in find_key_runs(2 * keys + is_query):
            if keys[run.start] != current_key:
                current_key, vector_batches = keys[run.start], []
            if not is_query[run.start]:
                vector_batches.append(batch[run])
            elif vector_batches:
                yield Vectors.of(batch[run]), Vectors.of(
                    pa.Table.from_batches(vector_batches)
                )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # A null component makes the norm null, and Spark orders NaN above infinity.
    has_valid_norm = _squared_norm().between(math.ulp(0), np.finfo(float).max)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & has_valid_norm
    )


def _squared_norm() -> Column:
    return F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, seed: int = 0
) -> Vectors:
    """Collect the ``sample_size`` rows with the smallest hashes. A prefilter limits data transfer."""
    unit_hash = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(unit_hash <= (2 * sample_size + 64) / n_rows)
        .orderBy(unit_hash)
        .limit(sample_size)
        .toArrow()
    )
    return Vectors.of(
        sample if len(sample) else vectors.orderBy(unit_hash).limit(1).toArrow()
    )


def _assign_lists(route_fn) -> Column:
    @F.arrow_udf("array<int>")
    def route_embeddings(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings).astype(np.float64)
        return pa.concat_arrays(
            [route_fn(matrix[tile]) for tile in tile_slices(len(matrix))]
        )

    return route_embeddings("embedding")


def _select_list_ids(list_ids: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    return list_array(
        list_ids[mask].astype(np.int32), lengths_to_offsets(mask.sum(axis=1))
    )


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - squared_norms(scaled), 0))])


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(queries / np.sqrt(squared_norms(queries))[:, None], ((0, 0), (0, 1)))


def _empty_matches(queries: DataFrame) -> DataFrame:
    return rank_matches(create_local_df(queries.sparkSession, [], MATCH_SCHEMA), 1)
