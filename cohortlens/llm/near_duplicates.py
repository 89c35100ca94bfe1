"""Cluster near-duplicate documents using HyperMinHash and locality-sensitive hashing (LSH).

Identical shingle sets are first collapsed into one node. Nodes that match on a band of registers
share a bucket, and every pair in a bucket is a candidate. Candidate pairs are never materialised,
and a pair is skipped only if it cannot affect the clusters:

1. Each node is compared with one hub (the most central node in its buckets) and a block of other
   nodes assigned to that hub. If this connects it to the hub, it takes the hub as its label. This
   resolves a group of near-identical documents of any size in linear time.
2. Buckets with multiple labels remain unresolved. Nodes with too many unique shingles to match any
   other node are pruned from them, which eliminates pages that share only boilerplate.
3. Remaining nodes whose label differs from their hub's are compared with all other nodes in their
   group, in tiles of bounded size.

Each comparison estimates Jaccard similarity from the registers, then verifies it on the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import hyperminhash
from cohortlens.llm.arrays import binary_array, flatten_bytes, list_array, iter_chunks
from cohortlens.llm.components import connected_components
from cohortlens.llm.corpus import prepare_lookup_table, text_or_empty
from cohortlens.llm.hyperminhash import (
    ShingleSets,
    estimate_jaccard,
    candidate_threshold,
)
from cohortlens.matrices import to_lists
from cohortlens.runtime import materialise

SET_COLUMNS = "node long, n_shingles long, digest binary"
# Fixed overhead added to each node's shingle count, which bounds the number of nodes per block.
NODE_WEIGHT = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if their ``words``-word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. A tile holds two blocks of about ``block_weight`` shingles each. The block
    weight does not affect results.
    """

    words: int = 5
    percent: int = 75
    block_weight: int = 250_000


def near_duplicate_classes(
    documents: DataFrame, alike: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle width
    yields one shingle. Shingles are compared by 64-bit hash. The component id is the smallest id in
    the connected component, and that document is kept. Every edge is verified on the full shingle
    sets of untruncated texts. The false negative rate is about one in a million at the threshold
    and lower above it.

    Null, empty and blank texts never match. Rows with a null id never match either, and are kept
    with a null component. Rows sharing an id count as one document that can match on any of its
    texts, and all of them are returned. Other columns are ignored, and empty input yields empty
    output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty()).toDF(
        "node", "text"
    )
    sketches = materialise(
        texts.mapInArrow(
            partial(_compute_band_batches, alike), f"{SET_COLUMNS}, bands array<long>"
        )
    )
    nodes = materialise(
        sketches.filter(F.col("node").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.first("bands").alias("bands"),
            F.count("*").alias("n"),
        )
    )
    components = connected_components(_links(texts, nodes, alike))
    clusters = (
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select("digest", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
    return sketches.join(prepare_lookup_table(clusters), "digest", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, alike: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_classes``, with all their columns.

    If several rows share a kept id, only the one whose text sorts last is retained.
    """
    duplicate_ids = materialise(
        near_duplicate_classes(documents, alike)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
        .filter(~F.col("kept") | (F.col("n") > 1))
    )
    unique_rows = documents.join(
        prepare_lookup_table(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    shared_ids = prepare_lookup_table(duplicate_ids.filter("kept").select("doc_id"))
    shared_id_rows = documents.join(shared_ids, "doc_id", "semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    deduped_rows = shared_id_rows.select(
        F.struct("*").alias("row"), row_number.alias("place")
    ).filter("place = 1")
    return unique_rows.unionByName(deduped_rows.select("row.*"))


def _links(texts: DataFrame, nodes: DataFrame, alike: SimilarityConfig) -> DataFrame:
    """Return edges with the same connected components as the graph of verified matches."""
    members = materialise(_bucket_members(nodes, alike))
    candidate_texts = texts.join(
        prepare_lookup_table(members.select("node").distinct()), "node", "semi"
    )
    schema = f"{SET_COLUMNS}, registers binary, shingles array<long>"
    sets = materialise(
        candidate_texts.distinct().mapInArrow(
            partial(_compute_shingle_batches, alike), schema
        )
    )

    hub_edges = materialise(_compare(_group_by_hub(members), sets, alike))
    labels = hub_edges.groupBy("other").agg(F.min("node")).toDF("node", "label")
    unresolved_nodes = materialise(_group_unresolved_buckets(members, labels))
    sets = sets.join(
        prepare_lookup_table(unresolved_nodes.select("node").distinct()), "node", "semi"
    )
    sets = sets.join(
        prepare_lookup_table(_find_unmatchable_sets(sets, alike)),
        ["node", "digest"],
        "anti",
    )
    return hub_edges.union(_compare(unresolved_nodes, sets, alike))


def _bucket_members(nodes: DataFrame, alike: SimilarityConfig) -> DataFrame:
    """Return ``band``, ``node`` and ``hub`` for each member of a bucket with multiple nodes."""
    # If one extra shingle puts a set below the threshold, it can only match identical sets.
    can_match = 100 * F.col("n_shingles") >= alike.percent * (F.col("n_shingles") + 1)
    node_bands = nodes.filter(can_match).select(
        "node", F.explode("bands").alias("band")
    )
    buckets = (
        node_bands.groupBy("band")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialise(
        node_bands.join(prepare_lookup_table(buckets), "band")
        .withColumn("company", F.sum("size").over(Window.partitionBy("node")))
        .drop("size")
    )
    centrality = F.struct("company", F.bitwise_not("node"))
    hubs = members.groupBy("band").agg(F.max_by("node", centrality).alias("hub"))
    return members.join(prepare_lookup_table(hubs), "band").drop("company")


def _group_by_hub(members: DataFrame) -> DataFrame:
    """Assign each node to the comparison group (``arena``) of its most frequent hub.

    The hub is the group's only query node (``challenges``), so it is compared with every member.
    """
    hub_assignments = (
        members.groupBy("node")
        .agg(F.mode("hub", deterministic=True).alias("arena"))
        .filter(F.col("node") != F.col("arena"))
    )
    group_members = hub_assignments.select(
        "arena", F.explode(F.array("node", "arena")).alias("node")
    ).distinct()
    role_columns = {
        "label": F.col("node"),
        "challenges": F.col("node") == F.col("arena"),
    }
    return group_members.withColumns(role_columns)


def _group_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign the nodes of buckets with multiple labels to comparison groups (``arena``).

    Buckets whose hubs share a label form one group, so a node is shuffled once per group rather
    than once per band. Nodes whose label differs from the hub's are query nodes (``challenges``).
    """
    members = members.join(prepare_lookup_table(labels), "node", "left")
    members = members.withColumn("label", F.coalesce("label", "node"))
    hub_label = F.max(F.when(F.col("node") == F.col("hub"), F.col("label")))
    unresolved_buckets = (
        members.groupBy("band")
        .agg(hub_label.alias("arena"), (F.min("label") < F.max("label")).alias("open"))
        .filter("open")
    )
    group_members = members.join(
        prepare_lookup_table(unresolved_buckets), "band"
    ).select("arena", "node", "label")
    return group_members.distinct().withColumn(
        "challenges", F.col("label") != F.col("arena")
    )


def _find_unmatchable_sets(sets: DataFrame, alike: SimilarityConfig) -> DataFrame:
    """Return sets with too many unique shingles to reach the threshold against any other set."""
    set_id = F.xxhash64("node", "digest")
    unique_shingle_counts = (
        sets.select(set_id.alias("owner"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("owner")
        .agg(F.count("*").alias("own"))
    )
    size = F.col("n_shingles")
    return (
        sets.select("node", "digest", size, set_id.alias("owner"))
        .join(unique_shingle_counts, "owner")
        .filter(100 * (size - F.col("own")) < alike.percent * size)
        .select("node", "digest")
    )


def _compare(
    entrants: DataFrame, sets: DataFrame, alike: SimilarityConfig
) -> DataFrame:
    """Compare each group's query nodes with all its members and return the resulting edges.

    In ``entrants``, ``arena`` identifies the group and ``challenges`` flags query nodes. Nodes
    without a shingle set are skipped. Query and non-query nodes are hashed into separate blocks.
    Each tile pairs a query block with a later block, so two non-query blocks are never paired.
    """
    is_query = F.col("challenges")
    weight = F.least(F.col("n_shingles") + NODE_WEIGHT, F.lit(alike.block_weight))
    block_count_exprs = [
        F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / alike.block_weight
        ).alias(name)
        for name, condition in {"n_front": is_query, "n_back": ~is_query}.items()
    ]
    sizes = sets.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles"))
    entrants = materialise(entrants.join(sizes, "node"))
    block_counts = (
        entrants.groupBy("arena").agg(*block_count_exprs).filter(F.col("n_front") > 0)
    )
    n_query_blocks = F.col("n_front")
    n_other_blocks = F.col("n_back")
    relative_block_id = F.pmod(
        F.xxhash64("node"), F.when(is_query, n_query_blocks).otherwise(n_other_blocks)
    )
    block_id = relative_block_id + F.when(is_query, 0).otherwise(n_query_blocks)
    # Intra-block pairs are compared in a block's first tile, so only a sole block is self-paired.
    paired_blocks = F.filter(
        F.sequence(
            F.lit(0), n_query_blocks + F.when(is_query, n_other_blocks).otherwise(0) - 1
        ),
        lambda other_block: (other_block != F.col("block"))
        | (n_query_blocks + n_other_blocks == 1),
    )
    tiles = (
        entrants.join(prepare_lookup_table(block_counts), "arena")
        .withColumn("block", block_id)
        .join(sets.drop("digest"), "node")
        .select("*", F.posexplode(paired_blocks).alias("turn", "partner"))
        .select(
            F.struct(
                "arena", F.least("block", "partner"), F.greatest("block", "partner")
            )
            .cast("struct<arena:long,front:long,back:long>")
            .alias("tile"),
            *["block", "turn", "node", "label", "registers", "shingles"],
        )
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _connect_tile(tile, alike.percent), "node long, other long"
    )


def _connect_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Merge the labels of matching nodes, skipping pairs that are already connected.

    Each merge keeps the label that appears first in the sorted tile. Returns an edge for each
    relabelled node, with its id in ``other`` and its new label in ``node``.
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    labels = tile["label"].to_numpy()
    _, first_rows, label_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_rows[label_indices]
    shingles = tile["shingles"].combine_chunks()
    sets = ShingleSets(
        shingles.values.to_numpy().view(np.uint64),
        shingles.offsets.to_numpy().astype(np.int64),
    )
    register_bytes, _ = flatten_bytes(tile["registers"].combine_chunks())
    registers = register_bytes.view(np.uint16).reshape(len(tile), -1)
    block_ids = tile["block"].to_numpy()
    tile_indices = tile["turn"].to_numpy()
    candidate_starts = np.where(
        tile_indices == 0,
        np.arange(len(tile)),
        block_ids.searchsorted(block_ids, "right"),
    )
    for row, start in enumerate(candidate_starts):
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        for matched_row in _filter_similar_candidates(
            sets, registers, row, candidates, threshold_pct
        ):
            min_root, max_root = sorted((roots[row], roots[matched_row]))
            roots[roots == max_root] = min_root
    edges = pa.table({"node": labels[roots], "other": tile["node"]})
    return edges.filter(labels[roots] != labels)


def _filter_similar_candidates(
    sets: ShingleSets,
    registers: np.ndarray,
    row: int,
    candidates: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Filter ``candidates`` by set size, then estimated similarity, then exact similarity."""
    sizes = sets.sizes
    size = sizes[row]
    candidate_sizes = sizes[candidates]
    candidates = candidates[
        (100 * candidate_sizes >= threshold_pct * size)
        & (100 * size >= threshold_pct * candidate_sizes)
    ]
    if len(candidates):
        estimates = estimate_jaccard(
            registers[row], size, registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimates >= candidate_threshold(threshold_pct / 100, size)
        ]
    if len(candidates):
        n_shared = sets.shared(row, candidates)
        candidates = candidates[
            100 * n_shared >= threshold_pct * (size + sizes[candidates] - n_shared)
        ]
    return candidates


def _compute_band_batches(
    alike: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = hyperminhash.band_width(alike.percent / 100)
    probe_order = hyperminhash.densification_order()
    for chunk in iter_chunks(batches, "text"):
        sets = hyperminhash.build_shingle_sets(chunk["text"], alike.words)
        bands = hyperminhash.band_keys(
            hyperminhash.compute_registers(sets), width, probe_order
        )
        yield _build_set_batch(chunk, sets, bands=to_lists(bands))


def _compute_shingle_batches(
    alike: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        sets = hyperminhash.build_shingle_sets(chunk["text"], alike.words)
        register_offsets = np.arange(len(chunk) + 1) * hyperminhash.BUCKETS
        registers = binary_array(
            hyperminhash.compute_registers(sets).ravel(), register_offsets
        )
        shingles = list_array(sets.hashes.view(np.int64), sets.offsets)
        yield _build_set_batch(chunk, sets, registers=registers, shingles=shingles)


def _build_set_batch(
    chunk: pa.RecordBatch, sets: ShingleSets, **extra_columns
) -> pa.RecordBatch:
    digests = pa.array(
        [xxhash.xxh3_128_digest(sets.of(row)) for row in range(len(chunk))]
    )
    return pa.record_batch(
        {
            "node": chunk["node"],
            "n_shingles": sets.sizes,
            "digest": digests,
            **extra_columns,
        }
    )
