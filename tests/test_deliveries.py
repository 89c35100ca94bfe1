"""Tests for loading and merging CSV deliveries. The malformed lines are synthetic."""

import re

import pytest

from cohortlens.operators.rollups import ACTIVITY_COLUMNS, SCORE_COLUMNS
from cohortlens.plans import deliveries as jobs
from cohortlens.plans.deliveries_sql import DELIVERY_ANALYTIC_REFRESH, ENROLMENT_UPSERT
from cohortlens.plans.enrolments import activity_rollup
from cohortlens.runtime import create_local_df
from cohortlens.schema import (
    ASSESSMENTS,
    CLICKS,
    CSV_FILES,
    DATABASE_TABLES,
    ENROLMENTS,
    SUBMISSIONS,
)
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources import deliveries, raw_files
from cohortlens.sources.inputs import Inputs, Locations
from tests import odd_tables
from tests.odd_tables import CLICK_HEADER, EDGE_CASE_TABLES, make_csv_file
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    session_settings,
    collect_sorted,
    write_tables,
)

LONG_NOTE = 'a "long", long note ' * 20_000
EXPECTED_PARSE_RESULTS = {
    "1,AA,J,Quiz,-5,0.50": (1, "AA", "J", "Quiz", -5, 0.5),
    '"2","A,A"," J ","say ""hi""","",': (2, "A,A", " J ", 'say "hi"', None, None),
    '3,A"A,J\rJ,,007,-0': (3, 'A"A', "J\rJ", None, 7, -0.0),
    '4,AA,J,"'
    + LONG_NOTE.replace('"', '""')
    + '",1,1': (4, "AA", "J", LONG_NOTE, 1, 1.0),
    "9223372036854775807,,,,-2147483648,": (
        2**63 - 1,
        None,
        None,
        None,
        -(2**31),
        None,
    ),
    "5,AA,J,Quiz,1": "malformed",
    "5,AA,J,Quiz,1,1,": "malformed",
    '5,AA,J,"Quiz,1,1': "malformed",
    '5,AA,J,"Quiz" ,1,1': "malformed",
    '5,AA,J,Quiz,1,"': "malformed",
    " ": "malformed",
    "9223372036854775808,AA,J,Quiz,1,1": "bad_number",
    "5,AA,J,Quiz, 1,1": "bad_number",
    "5,AA,J,Quiz,+1,1": "bad_number",
    "5,AA,J,Quiz,1.0,1": "bad_number",
    "5,AA,J,Quiz,\N{ARABIC-INDIC DIGIT ONE},1": "bad_number",
    "5,AA,J,Quiz,1,1e2": "bad_number",
    "5,AA,J,Quiz,1,Infinity": "bad_number",
    "5,AA,J,Quiz,1," + "9" * 400: "bad_number",
    ",AA,J,Quiz,?,1": "bad_number",
    '"",AA,J,Quiz,1,1': "null_key",
    "01,BB,J,Quiz,1,1": "duplicate_key",
}


def parse(spark, table, *lines):
    files = [make_csv_file("d", table.name, ",".join(table.columns), *lines)]
    return deliveries.parse_lines(
        create_local_df(spark, files, CSV_FILES.ddl), [table]
    ).cache()


def stop(*_):
    raise InterruptedError


def test_every_line_is_loaded_or_rejected_with_reason(spark):
    lines_df = parse(spark, ASSESSMENTS, *EXPECTED_PARSE_RESULTS)
    rejected_rows = deliveries.rejected_and_duplicate_lines(
        lines_df, [ASSESSMENTS]
    ).collect()
    assert {row.line: row.reason for row in rejected_rows} == {
        line: result
        for line, result in EXPECTED_PARSE_RESULTS.items()
        if isinstance(result, str)
    }
    assert collect_sorted(deliveries.deduplicate_keep_first(lines_df, ASSESSMENTS)) == [
        result
        for result in EXPECTED_PARSE_RESULTS.values()
        if isinstance(result, tuple)
    ]


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    n_lines = 10 * deliveries.LINES_PER_CHUNK
    lines_df = parse(spark, CLICKS, *(f"{n},1,AA,J,1,1" for n in range(2, n_lines + 1)))
    assert lines_df.filter("cells[0] = line_no").count() == n_lines - 1
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_file_on_disk_is_read_in_splits_and_preserves_line_numbers(spark, tmp_path):
    n_blank_lines = raw_files.LINES_PER_PART + 5
    end_line = 6000
    lines = (
        "" if n % 10 == 0 else f"{n},1,AA,J,1,1"
        for n in range(n_blank_lines + 2, end_line)
    )
    contents = {
        "a+b/student_vle.csv": "\r\n".join(
            [*[""] * n_blank_lines, CLICK_HEADER, *lines]
        ),
        "c d/student_vle.csv": "",
        "c d/vle.csv": "\n\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    whole_files = [
        (f"file:{tmp_path}/{name}", name[4:-4], text) for name, text in contents.items()
    ]
    whole_files = create_local_df(spark, whole_files, CSV_FILES.ddl)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        splits_df = Inputs(spark, Locations(csv_folder=str(tmp_path))).read(CSV_FILES)
    assert splits_df.count() == 8
    assert collect_sorted(deliveries.file_names(splits_df)) == collect_sorted(
        deliveries.file_names(whole_files)
    )
    for step in (deliveries.check_headers, deliveries.parse_lines):
        assert collect_sorted(step(splits_df, DATABASE_TABLES)) == collect_sorted(
            step(whole_files, DATABASE_TABLES)
        )


def test_csv_load_writes_typed_source_tables_and_is_idempotent(spark, tmp_path):
    for delivery in ("d1", "d 2"):
        (tmp_path / "in" / delivery).mkdir(parents=True)
        content = (
            f"{odd_tables.BYTE_ORDER_MARK}{CLICK_HEADER}\r\n1,1,Été,J,1,3\r\nbad\r\n"
        )
        (tmp_path / "in" / delivery / "student_vle.csv").write_bytes(content.encode())
    source = Locations(csv_folder=str(tmp_path / "in"))
    out_dir = str(tmp_path / "out")
    first_result = collect_sorted(jobs.csv_database_load(spark, source, out_dir))
    assert ("student_vle", 2, 4, 2, 2, 0) in first_result
    assert (
        collect_sorted(jobs.csv_database_load(spark, source, out_dir)) == first_result
    )
    assert collect_sorted(activity_rollup(spark, out_dir)) == [(1, "Été", "J", 6, 2, 1)]
    for table in DATABASE_TABLES:
        assert (
            dict(spark.read.parquet(f"{out_dir}/{table.name}.parquet").dtypes)
            == table.columns
        )


def test_upsert_is_idempotent(spark, odd_data, tmp_path):
    jobs.enrolment_upsert(spark, odd_data, str(tmp_path))
    expected = [
        {**row, "action": "unchanged"} for row in run_sql(odd_data, ENROLMENT_UPSERT)
    ]
    assert_same_rows(jobs.enrolment_upsert(spark, odd_data, str(tmp_path)), expected)
    reasons_df = spark.read.parquet(str(tmp_path / "quarantine")).select("reason")
    assert collect_sorted(reasons_df) == [("bad_number",), ("null_key",)]


def test_interrupted_incremental_refresh_matches_full_refresh(
    spark, odd_data, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    first_delivery = [file for file in odd_tables.CSV_FILES if file[0].startswith("d1")]
    initial_data = write_tables(
        tmp_path / "earlier", {**EDGE_CASE_TABLES, CSV_FILES: first_delivery}
    )
    for data_dir in (initial_data, odd_data):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(jobs, "store_analytic_table", stop)
            jobs.delivery_analytic_refresh(spark, data_dir, out_dir)
        refreshed = records(jobs.delivery_analytic_refresh(spark, data_dir, out_dir))
        assert_same_rows(refreshed, run_sql(data_dir, DELIVERY_ANALYTIC_REFRESH))
    assert_same_rows(
        jobs.delivery_analytic_refresh(spark, odd_data, out_dir), refreshed
    )


def test_incremental_refresh_does_not_rescan_clicks_or_submissions(
    spark, tmp_path, monkeypatch
):
    def make_file(delivery, table, *lines):
        return make_csv_file(delivery, table.name, ",".join(table.columns), *lines)

    tables = {
        **EDGE_CASE_TABLES,
        ENROLMENTS: [(1, module, "J", *[None] * 8, "Pass") for module in ("AA", "BB")],
        ASSESSMENTS: [(1, "AA", "J", None, None, None)],
        SUBMISSIONS: [(1, 1, 0, 1, 10.0), (2, 1, 0, None, 20.0)],
        CLICKS: [(1, 7, "AA", "J", 0, 1), (1, None, "AA", "J", 0, None)],
    }
    initial_files = [make_file("d1", CLICKS, "1,7,AA,J,1,2")]
    incremental_files = [
        make_file("d2", CLICKS, "1,7,AA,J,1,4", "1,700,AA,J,1,8"),
        make_file("d2", ASSESSMENTS, "1,AA,J,Quiz,1,1", "2,AA,J,Quiz,1,1"),
        make_file("d2", SUBMISSIONS, "1,1,0,0,60"),
    ]
    module_change_files = [make_file("d3", ASSESSMENTS, "1,BB,J,Quiz,1,1")]
    original_store = OutputFolder.store
    scanned_files = []

    def store_spy(folder, name, rows, *args, **kwargs):
        scanned_files.extend(rows.inputFiles())
        return original_store(folder, name, rows, *args, **kwargs)

    def refresh(files):
        scanned_files.clear()
        data_dir = write_tables(
            tmp_path / str(len(files)), {**tables, CSV_FILES: files}
        )
        analytic_df = jobs.delivery_analytic_refresh(
            spark, data_dir, str(tmp_path / "out")
        )
        return collect_sorted(
            analytic_df.select("code_module", *ACTIVITY_COLUMNS, *SCORE_COLUMNS)
        )

    monkeypatch.setattr(OutputFolder, "store", store_spy)
    assert refresh(initial_files)[0] == ("AA", 3, 3, 1, 10.0, 1, 1)
    assert refresh(initial_files + incremental_files)[0] == ("AA", 15, 5, 2, 30.0, 3, 1)
    batches = re.findall(
        r"/(student_vle|student_assessment)/batch=(\d+)/", " ".join(scanned_files)
    )
    assert set(batches) == {("student_vle", "2"), ("student_assessment", "2")}
    assert refresh(initial_files + incremental_files + module_change_files) == [
        ("AA", 15, 5, 2, 20.0, 1, None),
        ("BB", 0, 0, 0, 35.0, 2, 1),
    ]
