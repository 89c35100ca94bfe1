"""Round-trip tests for workbook ingestion. The corrupt files are synthetic test data."""

import pytest

from cohortlens.plans import cohort
from cohortlens.plans.features import workbook_examples
from cohortlens.schema import WORKBOOKS
from cohortlens.sources.inputs import Locations
from cohortlens.sources.xlsx import Workbook
from tests.support import sort_rows, collect_sorted, make_workbook, write_tables

ASSESS = "Assesss_detail"
CLICK = "VLE_clickStream"
RICH_TEXT = (
    b't="inlineStr"><is><r><t>La</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is></c>'
)
STYLED_BLANK = b's="1"/>'

FULL_SHEETS = {
    "Notes": [["note"], ["not read"]],
    CLICK: [
        ["sum_clics", "guid_site_id", "guid_student_id"],
        [3, "s1", "a"],
        [3, "s1", "a"],
        ["4.0", "s2", "b"],
        [b"><v>1E+2</v></c>", None, "b"],
        [2**31, 17, " a"],
        [2.5, "s<&>", None],
    ],
    ASSESS: [
        "status weight guid_student_id assessment_type status num_of_prev_attempts".split(),
        [" Finished\r", 7.5, "a", RICH_TEXT, "ignored", "2"],
        [],
        [STYLED_BLANK, ""],
        ["open", "n/a", "b", None, None, b't="b"><v>1</v></c>'],
        [None, None, None, None, "only the repeated column"],
        ["finished", "1e3", "c", "Lab ", None, " 1"],
    ],
}
MINIMAL_SHEETS = {
    ASSESS: [["guid_student_id", "status"], ["a", "finished"]],
    CLICK: [["guid_student_id", "guid_site_id", "sum_clics"], ["c", "s9", "n/a"]],
}
FILES = {
    "full.xlsx": make_workbook(FULL_SHEETS),
    "bare.xlsx": make_workbook(MINIMAL_SHEETS, shared_strings=False),
    "empty.xlsx": b"",
    "cut.xlsx": make_workbook(FULL_SHEETS)[:-40],
    "broken_xml.xlsx": make_workbook(
        {**MINIMAL_SHEETS, CLICK: [*MINIMAL_SHEETS[CLICK], [b"><v>1</c>"]]}
    ),
    "one_sheet.xlsx": make_workbook(
        {ASSESS: MINIMAL_SHEETS[ASSESS], CLICK.lower(): MINIMAL_SHEETS[CLICK]}
    ),
    "renamed.xlsx": make_workbook(
        {**MINIMAL_SHEETS, ASSESS: [["guid_student_id", "Status"], ["a", "open"]]}
    ),
    "late_header.xlsx": make_workbook(
        {**MINIMAL_SHEETS, ASSESS: [[], *MINIMAL_SHEETS[ASSESS]]}
    ),
}
EXPECTED_REPORT = [
    ("bare.xlsx", "ok", 1, 1),
    ("broken_xml.xlsx", "unreadable", None, None),
    ("cut.xlsx", "unreadable", None, None),
    ("empty.xlsx", "unreadable", None, None),
    ("full.xlsx", "ok", 4, 6),
    ("late_header.xlsx", "missing_column", None, None),
    ("one_sheet.xlsx", "missing_sheet", None, None),
    ("renamed.xlsx", "missing_column", None, None),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("workbooks"), {WORKBOOKS: list(FILES.items())}
    )


def test_ingest_reports_every_file_and_is_idempotent(spark, data, tmp_path):
    for _ in range(2):
        assert (
            collect_sorted(cohort.workbook_ingest(spark, data, str(tmp_path)))
            == EXPECTED_REPORT
        )
    assert spark.read.parquet(str(tmp_path / "assess_detail")).count() == 5
    assert spark.read.parquet(str(tmp_path / "vle_clickstream")).count() == 7


def test_rows_preserve_lineage_and_exact_text(spark, data):
    def make_click_row(file_name, row_no, student_id, site_id, clicks):
        return (
            file_name,
            CLICK,
            row_no,
            student_id,
            None,
            None,
            None,
            None,
            site_id,
            clicks,
        )

    assert collect_sorted(cohort.workbook_sheet_rows(spark, data)) == sort_rows(
        [
            ("bare.xlsx", ASSESS, 2, "a", "finished", None, None, None, None, None),
            ("full.xlsx", ASSESS, 2, "a", " Finished\r", "Lab", 7.5, 2, None, None),
            ("full.xlsx", ASSESS, 5, "b", "open", None, None, None, None, None),
            ("full.xlsx", ASSESS, 6, None, None, None, None, None, None, None),
            ("full.xlsx", ASSESS, 7, "c", "finished", "Lab ", None, None, None, None),
            make_click_row("bare.xlsx", 2, "c", "s9", None),
            make_click_row("full.xlsx", 2, "a", "s1", 3),
            make_click_row("full.xlsx", 3, "a", "s1", 3),
            make_click_row("full.xlsx", 4, "b", "s2", 4),
            make_click_row("full.xlsx", 5, "b", None, 100),
            make_click_row("full.xlsx", 6, " a", "17", None),
            make_click_row("full.xlsx", 7, None, "s<&>", None),
        ]
    )


def test_activity_is_aggregated_across_files(spark, data):
    assert collect_sorted(cohort.workbook_cohort_table(spark, data)) == [
        ("bare.xlsx", 2, "a", None, None, None, 6, 2, 1, 1),
        ("full.xlsx", 2, "a", "Lab", 7.5, 2, 6, 2, 1, 1),
        ("full.xlsx", 5, "b", None, None, None, 104, 2, 1, 0),
        ("full.xlsx", 6, None, None, None, None, None, None, None, 0),
        ("full.xlsx", 7, "c", "Lab ", None, None, 0, 0, 1, 1),
    ]


def test_features_missing_from_all_workbooks_are_excluded(spark, tmp_path):
    for name in ("bare.xlsx", "cut.xlsx"):
        (tmp_path / name).write_bytes(FILES[name])
    workbooks = cohort.read_workbooks(spark, Locations(workbook_folder=str(tmp_path)))
    feature_names = workbook_examples(workbooks).encoder.names
    assert feature_names == ["vle_total_clics", "vle_sesiones", "vle_sitios"]


def test_folder_ingest_reports_every_file(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    report_df = cohort.workbook_ingest(spark, Locations(workbook_folder=str(tmp_path)))
    assert [
        (path.rpartition("/")[2], *rest) for path, *rest in collect_sorted(report_df)
    ] == EXPECTED_REPORT


@pytest.mark.parametrize("shared_strings", [True, False])
def test_escaped_characters_are_decoded_once(shared_strings):
    cells = {
        "finished_x000D_": "finished\r",
        "_x005F_x000D_": "_x000D_",
        "_xD83D__xde00_ _x12_": "\N{GRINNING FACE} _x12_",
        b't="str"><f>A1</f><v>a_x0009_b</v></c>': "a\tb",
    }
    ((_, actual),) = Workbook(
        make_workbook({"Sheet": [list(cells)]}, shared_strings)
    ).rows("Sheet")
    assert list(actual.values()) == list(cells.values())
