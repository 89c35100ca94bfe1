"""Report tests on five enrolments, with expected values computed by hand or with NumPy."""

import math

import numpy as np
import pytest

from cohortlens import schema
from cohortlens.plans import deliveries, enrolments, exploration, scoring
from tests.odd_tables import CLICK_HEADER, EDGE_CASE_TABLES, make_csv_file
from tests.support import sort_rows, collect_sorted, write_tables


def make_enrolment(student_id, module, gender, imd_band, outcome):
    return (
        student_id,
        module,
        "J",
        gender,
        "North",
        None,
        imd_band,
        None,
        0,
        60,
        "N",
        outcome,
    )


def feature(*values):
    return dict(zip(["source_column", "level", "mean", "std", "coefficient"], values))


LATEST_FEATURES = [
    feature("vle_total_clics", None, 10.0, 100.0, 1.0),
    feature("vle_sitios", None, 0.0, 1.0, -0.25),
    feature("date_registration", None, 0.0, 10.0, 0.5),
    feature("studied_credits", None, 60.0, 60.0, 0.1),
    feature("gender", "F", 0.5, 0.5, 0.3),
    feature("gender", "f", 0.0, 1.0, 9.0),
    feature("shoe_size", None, 1.0, 1.0, 0.2),
    feature("region", "Nowhere", 0.0, 0.0, 5.0),
    feature("age_ord", None, 0.0, 1.0, math.inf),
    feature("imd_ord", None, None, 1.0, 1.0),
    None,
]
TABLES = dict.fromkeys(EDGE_CASE_TABLES, []) | {
    schema.COURSES: [("AA", "J", 200), ("ZZ", "J", None)],
    schema.SITES: [
        (1, "AA", "J", "quiz", None, None),
        (2, "AA", "J", "Quiz", None, None),
    ],
    schema.ASSESSMENTS: [(1, "AA", "J", None, None, None)],
    schema.ENROLMENTS: [
        make_enrolment(1, "AA", "F", "0-10%", "Pass"),
        make_enrolment(2, "AA", " F", " 0-10%", "Distinction "),
        make_enrolment(3, "AA", "M", None, "Fail"),
        make_enrolment(4, "BB", None, None, "Fail"),
        make_enrolment(5, "AA", "M", None, "Deferred"),
    ],
    schema.REGISTRATIONS: [
        (student_id, "AA", "J", day, None)
        for student_id, day in [(1, -10), (5, 0), (9, 0)]
    ],
    schema.SUBMISSIONS: [
        (assessment_id, student_id, 0, 0, score)
        for assessment_id, student_id, score in [
            (1, 1, 60),
            (1, 1, 80),
            (1, 2, 94),
            (1, 3, 40),
            (7, 3, 1),
        ]
    ],
    schema.CLICKS: [
        (student_id, site_id, "AA", "J", 0, clicks)
        for student_id, site_id, clicks in [
            *[
                (1, 1, 30),
                (1, 1, 30),
                (1, 2, 40),
                (2, 1, 49),
                (2, 8, None),
                (3, None, -1),
            ],
            *[(5, 1, 1), (None, 1, 1)],
        ]
    ],
    schema.CSV_FILES: [
        make_csv_file(
            "d1",
            "courses",
            "",
            'code_module,"note",Code_Presentation,note',
            "AA",
            "",
            "x",
        ),
        make_csv_file("d1", "notes", "ignored"),
        make_csv_file(
            "d1", "student_vle", CLICK_HEADER, "1,3,AA,J,0,10", "1,1,AA,J,0,?"
        ),
        make_csv_file("d2", "student_vle", CLICK_HEADER),
        make_csv_file(
            "d2",
            "student_info",
            ",".join(schema.ENROLMENTS.columns),
            *["1,AA,J,M,,,,,,,,", "1,AA,J,F ,,,,,,120,,", "6,AA,J,X,,,,,,,,"],
        ),
    ],
    schema.STORED_MODELS: [(9, -40.0, 0.5, LATEST_FEATURES), (3, 0.0, 0.0, [])],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("known"), TABLES)


def test_value_frequencies(spark, data):
    assert collect_sorted(exploration.value_frequencies(spark, data)) == sort_rows(
        [
            *[("final_result", "Pass", 1), ("final_result", "Distinction", 1)],
            *[("final_result", "Fail", 2), ("gender", "F", 2), ("gender", "M", 1)],
            *[
                ("gender", "None", 1),
                ("region", "North", 4),
                ("highest_education", "None", 4),
            ],
            *[
                ("disability", "N", 4),
                ("imd_band", "0-10%", 1),
                ("imd_band", " 0-10%", 1),
            ],
        ]
    )


def test_outcome_association(spark, data):
    actual = {
        row[:2]: row[2:]
        for row in exploration.outcome_association(spark, data).collect()
    }
    assert len(actual) == 9
    assert actual["gender", "F"] == pytest.approx(
        (2, 0, 0, 1, 1, 1.0, 4.0, 4, math.sqrt(0.5))
    )
    assert actual["imd_ord", "-1"] == pytest.approx((2, 0, 2, 0, 0, 0.0, 4.0, 2, 1.0))
    assert actual["region", "North"] == (4, 0, 2, 1, 1, 0.5, 0.0, 0, None)


def test_scatter_grid(spark, data):
    expected = [(2, 14, 1, 1), (0, 18, 1, 1), (-1, 8, 0, 1)]
    assert collect_sorted(exploration.scatter_grid(spark, data)) == sort_rows(expected)


def test_score_density(spark, data):
    scores = np.array([70.0, 94, 40])
    grid = np.linspace(40, 94, 200)
    h = scores.std(ddof=1) * 3**-0.2
    density = (
        np.exp(-(((grid[:, None] - scores) / h) ** 2) / 2).mean(1)
        / h
        / math.sqrt(math.tau)
    )
    bin_width = np.diff(np.histogram_bin_edges(scores, "sturges"))[0]
    actual = np.array(sorted(exploration.score_density(spark, data).collect()))
    np.testing.assert_allclose(
        actual.T, [range(200), grid, density, 3 * bin_width * density]
    )


def test_course_summary(spark, data):
    assert collect_sorted(exploration.course_summary(spark, data)) == [
        ("AA", "J", 200, 3, 0, 1, 1, 1, 2 / 3, 68.0, 49.0),
        ("BB", "J", None, 1, 0, 1, 0, 0, 0.0, None, 0.0),
        ("ZZ", "J", None, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_course_describe(spark, data):
    rows = exploration.course_describe(spark, data).collect()
    actual = {(row.code_module, row.variable): row[3:] for row in rows}
    assert len(actual) == 22
    for variable, values in {
        "score_medio": [70, 94, 40],
        "vle_total_clics": [100, 49, -1],
    }.items():
        percentiles = np.percentile(values, [0, 25, 50, 75, 100])
        correlation = np.corrcoef(values, [1, 1, 0])[0, 1]
        expected = (
            3,
            np.mean(values),
            np.std(values, ddof=1),
            *percentiles,
            correlation,
        )
        assert actual["AA", variable] == pytest.approx(expected)
    assert actual["BB", "date_registration"] == (1, -10, None, *[-10] * 5, None)
    assert actual["BB", "score_medio"] == (0, *[None] * 8)


def test_activity_type_by_outcome(spark, data):
    assert collect_sorted(enrolments.activity_type_by_outcome(spark, data)) == [
        ("Distinction", "quiz", 49, 1, 1, 1),
        ("Distinction", None, 0, 1, 1, 1),
        ("Fail", None, -1, 1, 0, 1),
        ("Pass", "Quiz", 40, 1, 1, 1),
        ("Pass", "quiz", 60, 2, 1, 1),
    ]


def test_dropped_rows_audit(spark, data):
    statuses = ["used", "no_outcome", "no_enrolment", "unknown_assessment"]
    counts = {
        "student_info": [4, 1],
        "student_registration": [1, 1, 1],
        "student_vle": [6, 1, 1],
        "student_assessment": [4, 0, 0, 1],
    }
    expected = [
        (table, *pair)
        for table, row_counts in counts.items()
        for pair in zip(statuses, row_counts)
    ]
    assert collect_sorted(enrolments.dropped_rows_audit(spark, data)) == sort_rows(
        expected
    )


def test_csv_header_check(spark, data):
    missing_columns = "code_presentation,module_presentation_length"
    assert collect_sorted(
        deliveries.csv_header_check(spark, data).drop("file_name")
    ) == [
        ("courses", 2, missing_columns, "Code_Presentation,note", False),
        ("student_info", 3, "", "", True),
        ("student_vle", 0, "", "", False),
        ("student_vle", 2, "", "", True),
    ]


def test_stored_model_scoring(spark, data, tmp_path):
    existing_student_logit = 0.5 + 1.0 - 0.75 - 0.5 + 0.1 + 0.3 - 0.2
    new_student_logit = 0.5 - 0.1 - 0.0 - 2.0 - 0.1 - 0.3 - 0.2
    assert collect_sorted(scoring.stored_model_scoring(spark, data, str(tmp_path))) == [
        (
            1,
            "AA",
            "J",
            9,
            pytest.approx(1 / (1 + math.exp(-existing_student_logit))),
            1,
        ),
        (6, "AA", "J", 9, pytest.approx(1 / (1 + math.exp(-new_student_logit))), 0),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).first().reason == "bad_number"
    )


def test_scoring_raises_without_stored_model(spark, tmp_path):
    with pytest.raises(LookupError, match="no stored model"):
        scoring.stored_model_scoring(
            spark, write_tables(tmp_path, {schema.STORED_MODELS: []})
        )
