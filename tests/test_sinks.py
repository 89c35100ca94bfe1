"""Tests for the batched table and JSON document sinks."""

import json

import pytest
from pyspark.sql import functions as F

from cohortlens.runtime import create_local_df
from cohortlens.sinks.batches import SNAPSHOT_INTERVAL, BatchedTable
from cohortlens.sinks.document import to_leaves, read_document, write_document
from cohortlens.sinks.folder import OutputFolder
from tests.support import get_executed_plan, sort_rows, collect_sorted


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def rows(spark, *pairs):
    return create_local_df(spark, pairs, "id int, value string")


def test_append_is_idempotent_per_batch(spark, folder):
    table = BatchedTable(folder)
    for batch_id in (0, 1, 1):
        table.write(batch_id, rows(spark, (1, "a")))
    assert collect_sorted(table.read()) == [(1, "a")] * 2


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark, folder):
    table = BatchedTable(folder, ["id"])
    table.write(0, rows(spark, (1, "a"), (2, "b"), (None, "c")))
    table.write(1, rows(spark, (1, None), (3, "d"), (None, "e")))
    assert collect_sorted(table.read()) == [(1, None), (2, "b"), (3, "d"), (None, "e")]
    assert "hashpartitioning" not in get_executed_plan(table.read())
    table.write(2, rows(spark, (3, "f")))
    assert collect_sorted(table.read()) == [(1, None), (2, "b"), (3, "f"), (None, "e")]


def test_snapshot_supersedes_earlier_batches(spark, folder):
    table = BatchedTable(folder, ["id"])
    table.write(0, rows(spark, (1, "a"), (2, "b")))
    table.write(1, rows(spark, (3, "c")))
    table.write(SNAPSHOT_INTERVAL, rows(spark, (9, "from a failed attempt")))
    table.write(SNAPSHOT_INTERVAL, rows(spark, (2, "d")))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "d"), (3, "c")]
    assert all(
        f"batch={SNAPSHOT_INTERVAL}/" in path for path in table.read().inputFiles()
    )


def test_partially_written_batch_is_ignored(spark, folder, tmp_path):
    table = BatchedTable.starting_with(folder, lambda: rows(spark, (1, "a")), ["id"])
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"PAR1")
    assert (table.last_batch(), collect_sorted(table.read())) == (0, [(1, "a")])


def test_document_round_trip_preserves_types_nulls_and_special_character_keys(
    spark, tmp_path
):
    path = tmp_path / "document.json"
    name = 'Été "a/b"'
    schema = "name string, n int, x double, y double, z string"
    metrics_df = create_local_df(spark, [(name, 3, 1e-20 / 3, None, "12")], schema)
    leaves_df = to_leaves(
        metrics_df, ["top", F.col("name")], [(key, key) for key in "nxyz"]
    )
    write_document(str(path), leaves_df, sections=[["top", "nothing"]])
    values = {"n": 3, "x": 1e-20 / 3, "y": None, "z": "12"}
    assert json.loads(path.read_text("utf-8")) == {"top": {name: values, "nothing": {}}}
    assert collect_sorted(read_document(spark, str(path), depth=4)) == sort_rows(
        [
            (f"top/{name}/n", 3.0, None),
            (f"top/{name}/x", 1e-20 / 3, None),
            (f"top/{name}/y", None, None),
            (f"top/{name}/z", None, "12"),
        ]
    )
