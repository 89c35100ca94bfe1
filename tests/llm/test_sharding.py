import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.sharding import assign_shards, write_shards
from tests.llm.support import NO_BROADCAST, make_documents
from tests.support import session_settings, collect_sorted

SCHEMA = "doc_id long, team string, weight long"


def assign(df, n_shards, **options):
    group, size = F.col("team"), F.col("weight")
    return assign_shards(
        df, n_shards, group=group, size=size, carry=["doc_id", "team"], **options
    )


def random_rows(n):
    rng = random.Random(3)
    return [
        (i, f"t{rng.randrange(n)}", int(rng.lognormvariate(4, 1))) for i in range(n)
    ]


def validate_and_get_shard_loads(assignments) -> Counter:
    slots_by_shard = defaultdict(list)
    positions_by_team = defaultdict(list)
    loads = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        positions_by_team[row.team].append((row.shard, row.slot))
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for positions in positions_by_team.values():
        shard, first_slot = min(positions)
        assert sorted(positions) == [
            (shard, first_slot + n) for n in range(len(positions))
        ]
    return loads


def test_single_batch_matches_sequential_greedy_assignment(spark):
    rows, sizes = random_rows(1500), Counter()
    for _, team, weight in rows:
        sizes[team] += weight
    loads, expected = [0] * 7, {}
    for team in sorted(sizes, key=lambda team: (-sizes[team], team)):
        expected[team] = loads.index(min(loads))
        loads[expected[team]] += sizes[team]
    assignments = assign(make_documents(spark, rows, SCHEMA), 7).collect()
    assert {row.team: row.shard for row in assignments} == expected
    assert validate_and_get_shard_loads(assignments) == dict(enumerate(loads))


def test_multiple_batches_balance_shards_around_hot_key(spark, tmp_path):
    rows = random_rows(4000) + [(i, "hot", 90) for i in range(4000, 6000)]
    df = make_documents(spark, rows, SCHEMA)
    with session_settings(spark, NO_BROADCAST):
        write_shards(
            assign(df.repartition(5), 8, groups_per_lot=1000), str(tmp_path / "shards")
        )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    hot_load, *other_loads = sorted(
        validate_and_get_shard_loads(stored_df.collect()).values(), reverse=True
    )
    assert hot_load == 2000 * 90
    assert max(other_loads) < 1.005 * min(other_loads)
    rerun_df = assign(df, 8, groups_per_lot=1000)
    assert collect_sorted(rerun_df) == collect_sorted(
        stored_df.select(rerun_df.columns)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, None, 5),
        (2, "a", -3),
        *[(3, "b", 5)] * 2,
        (4, "", 2**40),
    ]
    assignments = assign(make_documents(spark, rows, SCHEMA), 40).collect()
    assert len(assignments) == len(rows)
    assert validate_and_get_shard_loads(assignments) == {0: 2**40, 1: 10, 2: 5, 3: 0}


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign(make_documents(spark, [], SCHEMA), 3).collect() == []
    with pytest.raises(ValueError):
        assign(make_documents(spark, [], SCHEMA), 0)
