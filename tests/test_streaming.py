"""Tests that streaming results match batch results regardless of batching, order and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.plans import enrolments_sql, evaluation_sql
from cohortlens.schema import CLICKS, CSV_FILES, SAVED_PREDICTIONS, SUBMISSIONS
from cohortlens.sinks import batches
from cohortlens.sinks.batches import BatchedTable
from cohortlens.sources.inputs import Locations
from cohortlens.streaming import click_files, click_files_sql, enrolments, predictions
from cohortlens.streaming.runner import STATE_STORE_DEFAULTS, Pace
from tests.odd_tables import CLICK_HEADER, EDGE_CASE_TABLES
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql,
    collect_sorted,
    write_tables,
)

STREAMED_TABLES = (CLICKS, SUBMISSIONS, CSV_FILES, SAVED_PREDICTIONS)
NUM_BATCHES = 3
JOBS = [
    pytest.param(job, sql, id=job.__name__)
    for job, sql in [
        (enrolments.stream_activity_rollup, enrolments_sql.ACTIVITY_ROLLUP),
        (enrolments.stream_assessment_rollup, enrolments_sql.ASSESSMENT_ROLLUP),
        (enrolments.stream_analytic_table, enrolments_sql.ANALYTIC_TABLE),
        (click_files.stream_click_file_load, click_files_sql.DAILY_COURSE_ACTIVITY),
        (predictions.stream_prediction_metrics, evaluation_sql.MACRO_METRICS),
    ]
]


def write_input_batch(data_dir: str, batch_index: int) -> None:
    """Write one batch of each streamed table's shuffled rows as a new Parquet file."""
    for table in STREAMED_TABLES:
        rows = random.Random(0).sample(
            EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
        )
        table_dir = Path(data_dir, f"{table.name}.parquet")
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows[batch_index::NUM_BATCHES]),
            table_dir / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize("job, sql", JOBS)
def test_stream_over_full_tables_matches_batch_result(spark, small_data, job, sql):
    assert_same_rows(job(spark, small_data), run_sql(small_data, sql))
    assert not spark.streams.active
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS)


@pytest.mark.parametrize("job, sql", JOBS)
def test_restart_processes_rows_exactly_once(spark, tmp_path, monkeypatch, job, sql):
    static_tables = {
        table: rows
        for table, rows in EDGE_CASE_TABLES.items()
        if table not in STREAMED_TABLES
    }
    data_dir = write_tables(tmp_path / "data", static_tables)
    original_write = BatchedTable.write
    # Use an interval of 2 so the interrupted and replayed batch is also a snapshot.
    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 2)

    def run_job():
        return job(spark, data_dir, str(tmp_path / "out"), Pace(files_per_batch=1))

    def fail_before_commit(table, batch_id, df):
        original_write(table, batch_id, df)
        raise InterruptedError

    write_input_batch(data_dir, 0)
    assert_same_rows(run_job(), run_sql(data_dir, sql))
    write_input_batch(data_dir, 1)
    write_input_batch(data_dir, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchedTable, "write", fail_before_commit)
        run_job()
    assert_same_rows(run_job(), run_sql(data_dir, sql))


@pytest.mark.parametrize(
    "job", [enrolments.stream_activity_rollup, enrolments.stream_analytic_table]
)
def test_plan_has_one_click_scan_one_aggregate_and_no_python_udfs(
    spark, odd_data, monkeypatch, job
):
    streams = []
    monkeypatch.setattr(
        enrolments, "run_stream", lambda updates_df, *_: streams.append(updates_df)
    )
    job(spark, odd_data)
    plan = streams[0]._jdf.queryExecution().analyzed().toString()
    assert (
        plan.count("Aggregate")
        == len(re.findall("StreamingRelation.*sum_click", plan))
        == 1
    )
    assert not re.search("Python|Arrow|Deduplicate", plan)


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    landing_dir.mkdir()
    args = (
        spark,
        Locations(csv_folder=str(landing_dir)),
        str(out_dir),
        Pace(interval="1 second"),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(click_files.stream_click_file_load, *args)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for student_id in (1, 2):
                staging_dir = tmp_path / f"delivery [{student_id}]"
                staging_dir.mkdir()
                lines = [CLICK_HEADER, f"{student_id},1,AA,J,5,3", "too,few"]
                (staging_dir / "student_vle.csv").write_text("\n".join(lines))
                staging_dir.rename(landing_dir / staging_dir.name)
                query.processAllAvailable()
            # The previous call's last trigger may have listed the directory before the file arrived.
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(future.result()) == [("AA", "J", 5, 6, 2, 2)]
    assert spark.read.parquet(str(out_dir / "quarantine")).count() == 2
