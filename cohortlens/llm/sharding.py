"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must stay together are processed largest first, using a heap to assign each to
the least-loaded shard. No single machine needs all groups. Heavy groups, of which there are at most
``MAX_HEAVY_GROUPS``, are scheduled first. The rest are hashed into buckets of bounded size (the
``lot`` column), and each bucket continues the schedule from its share of the heavy groups' loads.
With one bucket, this is the sequential algorithm.
"""

import heapq
import math
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.runtime import materialise

GROUPS_PER_BUCKET = 10_000
# A group is heavy if fewer than this many groups of its size fill a bucket's share of a shard.
HEAVY_GROUPS_PER_SHARE = 8
MAX_HEAVY_GROUPS = 500_000
HEAVY_BUCKET = -1
MIN_SALTS = 64


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    group: Column,
    size: Column,
    carry: Sequence[str | Column],
    row_id: str = "doc_id",
    groups_per_lot: int = GROUPS_PER_BUCKET,
) -> DataFrame:
    """Return each row's ``carry`` columns, ``size``, ``shard`` and ``slot`` (position in the shard).

    Rows with the same ``group`` value, including null, get consecutive slots in one shard. Slots
    are zero-based and contiguous. The result does not depend on the input partitioning, because
    ties in group size are broken by group value. A null or negative size counts as 0. Duplicate
    rows and rows with a null ``row_id`` each get their own slot, other columns are ignored, and
    empty input produces empty output. Only the ``carry`` columns are passed through the shuffle, so
    a long text costs only its digest.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    items = materialise(
        rows.select(
            F.struct(*carry).alias("carried"),
            F.col(row_id).alias("row_id"),
            F.struct(group.alias("value")).alias("group"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    n_rows, total_size = items.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()

    # Salt groups before numbering their rows to avoid skew, as one group may dominate the table.
    n_salts = max(n_rows // groups_per_lot, MIN_SALTS)
    items = items.withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(n_salts)))
    salted_groups = materialise(
        items.groupBy("group", "salt").agg(
            F.count("*").alias("n"), F.sum("size").alias("load")
        )
    )
    groups = salted_groups.groupBy("group").agg(
        F.sum("n").alias("n"), F.sum("load").alias("load")
    )
    assignments = _assign_groups(groups, total_size, n_shards, groups_per_lot)
    salted_assignments = salted_groups.join(assignments, "group").select(
        "group",
        "salt",
        "shard",
        (F.col("first") + _count_preceding_rows(["group"], "salt")).alias("first"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("group", "salt").orderBy("row_id", "size")
    )
    return items.join(salted_assignments, ["group", "salt"]).select(
        "carried.*", "size", "shard", (F.col("first") + row_number - 1).alias("slot")
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write each shard to ``shard=<n>`` in a new ``folder``, as Parquet files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def assign_least_loaded(
    sizes: Sequence[int], loads: Sequence[float], tie_break_order: Sequence[int]
) -> list[int]:
    """Greedily assign each size to the least-loaded shard, resolving ties by ``tie_break_order``."""
    heap = sorted(
        (loads[shard], priority, shard)
        for priority, shard in enumerate(tie_break_order)
    )
    shard_ids = []
    for size in sizes:
        load, priority, shard = heap[0]
        heapq.heapreplace(heap, (load + size, priority, shard))
        shard_ids.append(shard)
    return shard_ids


def _assign_groups(
    groups: DataFrame, total_size: int, n_shards: int, groups_per_lot: int
) -> DataFrame:
    """Assign each ``group`` a ``shard`` and a ``first`` slot."""
    groups = materialise(groups)
    n_buckets = max(1, math.ceil(groups.count() / groups_per_lot))
    is_heavy = F.col("load") > total_size // min(
        n_buckets * n_shards * HEAVY_GROUPS_PER_SHARE, MAX_HEAVY_GROUPS
    )
    heavy_sizes = sorted(
        groups.filter(is_heavy).select("load").toArrow()["load"].to_pylist(),
        reverse=True,
    )
    heavy_shard_ids = np.array(
        assign_least_loaded(heavy_sizes, [0] * n_shards, range(n_shards)), int
    )
    initial_loads = (
        np.bincount(heavy_shard_ids, heavy_sizes, n_shards) / n_buckets
    ).tolist()
    bucket_id = F.when(is_heavy, HEAVY_BUCKET).otherwise(
        F.pmod(F.xxhash64("group"), F.lit(n_buckets))
    )
    groups = groups.withColumn("lot", bucket_id)
    schema = groups.withColumns({"shard": F.lit(0), "first": F.col("n")}).schema
    assignments = materialise(
        groups.groupBy("lot").applyInArrow(
            lambda bucket: _assign_bucket(initial_loads, bucket), schema
        )
    )
    bucket_offsets = (
        assignments.groupBy("lot", "shard")
        .agg(F.sum("n").alias("n"))
        .select(
            "lot", "shard", _count_preceding_rows(["shard"], "lot").alias("lot_start")
        )
    )
    return assignments.join(bucket_offsets, ["lot", "shard"]).select(
        "group", "shard", (F.col("lot_start") + F.col("first")).alias("first")
    )


def _assign_bucket(initial_loads: list[float], groups: pa.Table) -> pa.Table:
    sort_keys = pa.table(
        {"load": groups["load"], "value": groups["group"].flatten()[0]}
    )
    sort_keys = sort_keys.append_column("row", pa.array(np.arange(len(groups))))
    groups = groups.take(
        sort_keys.sort_by([("load", "descending"), ("value", "ascending")])["row"]
    )
    bucket_id = groups["lot"][0].as_py()
    loads = [0] * len(initial_loads) if bucket_id == HEAVY_BUCKET else initial_loads
    # Vary the tie-break order for later buckets, so leftover load doesn't go to the same shards.
    tie_break_order = list(range(len(loads)))
    if bucket_id > 0:
        random.Random(bucket_id).shuffle(tie_break_order)
    shard_ids = assign_least_loaded(groups["load"].to_pylist(), loads, tie_break_order)
    shard_row_counts = [0] * len(loads)
    first_slots = []
    for shard, n_rows in zip(shard_ids, groups["n"].to_pylist()):
        first_slots.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    groups = groups.append_column("shard", pa.array(shard_ids, pa.int32()))
    return groups.append_column("first", pa.array(first_slots, pa.int64()))


def _count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("n").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("n")
