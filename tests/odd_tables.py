"""Synthetic edge-case rows for every input table."""

from math import inf, nan

from cohortlens import schema
from tests.support import make_workbook

INT_MAX = 2**31 - 1
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

ENROLMENT_HEADER = ",".join(schema.ENROLMENTS.columns)
CLICK_HEADER = ",".join(schema.CLICKS.columns)

COURSES = [("AA", "J", 240), ("BB", "J", 250), ("NEW", "B", None)]
ASSESSMENTS = [
    (1, "AA", "J", "Quiz", 10, 5.0),
    (2, "AA", "J", None, None, None),
    (3, "BB", "J", "Essay", 30, 0.0),
    (4, None, None, "Quiz", 10, 5.0),
    (5, "AA ", "J", "Quiz", 10, 5.0),
]
SITES = [
    (1, "AA", "J", "reading", 1, 2),
    (63, "AA", "J", "Reading ", None, None),
    (64, None, None, None, None, None),
]
ENROLMENTS = [
    (1, "AA", "J", "F", "North", "College", "0-10%", "0-35", 0, 60, "N", "Pass"),
    (
        1,
        "BB",
        "J",
        " F\t",
        "north",
        "College",
        " 90-100% ",
        "55<=",
        1,
        120,
        "N",
        " Pass\r",
    ),
    (
        2,
        "AA",
        "J",
        "M",
        "Été",
        "a/b",
        "10-20",
        "35-55",
        None,
        None,
        "",
        f"{NO_BREAK_SPACE}Fail{IDEOGRAPHIC_SPACE}",
    ),
    (3, "AA", "J", None, None, None, None, None, 127, 32767, None, "Withdrawn"),
    (
        4,
        "AA",
        "J",
        "None",
        'Far, "Isles"',
        "School",
        "20-30%",
        "0-35",
        0,
        30,
        "Y",
        "Distinction",
    ),
    (5, "AA", "J", "X", "Unseen", "School", "0-10%", "0-35", 0, 60, "N", "pass"),
    (6, "AA", "J", None, None, None, None, None, None, None, None, None),
    (7, "CC", "J", "M", "North", "School", "30-40%", "0-35", 0, 60, "N", "Fail"),
    (8, "AA", "J", "F", "North", "College", "0-10%", "0-35", 0, 60, "N", "Pass"),
    (9, "AA", "J", "F", "North", "College", "0-10%", "0-35", 0, 60, "N", "Pass"),
    (-(2**63), "AA", "J", "M", "South", "School", "50-60%", "0-35", 2, 90, "N", "Pass"),
]
REGISTRATIONS = [
    (1, "AA", "J", -30, None),
    (1, "BB", "J", -11, 5),
    (2, "AA", "J", None, None),
    (3, "AA", "J", 4, 20),
    (4, "AA", "J", -100, None),
    (5, "AA", "J", 999, None),
    (99, "AA", "J", 999, None),
]
SUBMISSIONS = [
    (1, 1, 9, 0, 80.0),
    (1, 1, 9, 0, 80.0),
    (2, 1, None, 1, None),
    (2, 1, 12, None, nan),
    (3, 1, 31, 0, 105.0),
    (1, 2, 9, None, None),
    (1, 3, 9, 0, inf),
    (2, 3, 9, 0, -3.5),
    *((1, 4, 9, 127, score) for score in (0.1, 0.2, 14.7)),
    (1, 8, 9, 0, 55.0),
    (1, 5, 9, 0, 50.0),
    (4, 1, 9, 0, 10.0),
    (5, 1, 9, 0, 20.0),
    (77, 1, 9, 0, 0.0),
    (None, 1, 9, 0, 0.0),
    (1, None, 9, 0, 33.0),
]
CLICKS = [
    (1, 1, "AA", "J", -5, 3),
    (1, 1, "AA", "J", -5, 3),
    *(
        (1, site, "AA", "J", 45, 1)
        for site in (0, 63, 64, 65, -1, -64, 2**63 - 1, None)
    ),
    (1, 1, "aa", "J", 1, 7),
    (1, 1, "AA ", "J", 1, 7),
    (1, 2, "BB", "J", 30, 12),
    (2, 1, "AA", "J", None, None),
    (3, None, "AA", "J", 61, -1),
    (8, 1, "AA", "J", 90, INT_MAX),
    (8, 63, "AA", "J", 91, INT_MAX),
    (9, 1, "AA", "J", 3, 11),
    *[(6, 1, "AA", "J", 1, INT_MAX)] * 12,
    (99, 1, "AA", "J", 1, 1),
    (None, None, None, None, None, None),
]


def make_csv_file(folder: str, table_name: str, *lines: str) -> tuple[str, str, str]:
    return f"{folder}/{table_name}.csv", table_name, "\n".join(lines)


CSV_FILES = [
    make_csv_file(
        "d1",
        "student_info",
        BYTE_ORDER_MARK + ENROLMENT_HEADER,
        "1,AA,J,F,North,College,0-10%,0-35,0,60,N,Pass",
        "5,AA,J,X,Unseen,School,0-10%,0-35,0,60,N,Fail",
        '20,AA,J,M,"Far, ""Isles""",,"",0-35,0,60, N ,Pass\r',
        "020,AA,J,M,North,School,,0-35,0,60,N,Distinction",
        "21,AA,J,M,North,School,,0-35,128,60,N,Pass",
        "22,,J,M,North,School,,0-35,0,60,N,Pass",
        "6,AA,J,,,,,,,,,",
    ),
    make_csv_file(
        "d2",
        "student_info",
        ENROLMENT_HEADER,
        "7,CC,J,,,,,,,,,",
        "5,AA,J,,,,,,,,,Pass",
        "",
    ),
    make_csv_file(
        "d1",
        "student_vle",
        "",
        "note,sum_click,date_interaction,code_presentation,code_module,id_site,id_student",
        'a 5" disk,2,1,J,AA,1,1',
        ",2,1,J,AA,500,20",
        ",2,1,J,AA,500,20",
        "",
        ",,,,,,",
        ",2147483648,1,J,AA,1,1",
        ",1.0,1,J,AA,1,1",
        '"open,2,1,J,AA,1,1',
        '"closed"early,2,1,J,AA,1,1',
        "too,few",
    ),
    make_csv_file("d2", "student_vle", CLICK_HEADER, CLICK_HEADER, "1,1,AA,J,1,2"),
    make_csv_file("d3", "student_vle", CLICK_HEADER.upper(), "1,1,AA,J,1,2"),
    make_csv_file(
        "d1",
        "assessments",
        ",".join(f'"{name}"' for name in schema.ASSESSMENTS.columns),
        "3,AA,J,Essay,30,-2.50",
        "77,AA,J,Quiz,1,1e3",
        "78,AA,J,Quiz,1,NaN",
    ),
    make_csv_file(
        "d1",
        "student_assessment",
        ",".join(schema.SUBMISSIONS.columns),
        "1,20,3,0,61.5",
    ),
    make_csv_file(
        "d1", "student_registration", ",".join(schema.REGISTRATIONS.columns), "1,AA,J,,"
    ),
    make_csv_file("d1", "courses", ",".join(schema.COURSES.columns)),
    make_csv_file("d2", "courses"),
    make_csv_file("d3", "courses", BYTE_ORDER_MARK, "\r", ""),
    make_csv_file(
        "d4",
        "courses",
        "\r",
        ",".join(schema.COURSES.columns) + "\r",
        "AA,J,1",
        "BB,J,2\r",
    ),
    make_csv_file("d1", "notes", "nothing to load"),
    ("d1/unnamed.csv", None, "a,b\n1,2"),
]

COHORT_ASSESSMENTS = [
    (1, "a", "finished", "Lab", 5.0, 0),
    (2, "a", f" FINISHED{NO_BREAK_SPACE}", "Lab ", nan, 0),
    (3, "A", "fínished", "lab", inf, 0),
    (4, "b", "unfinished", None, None, 0),
    (5, None, None, "None", -0.0, 0),
    (6, "c", "finished\n", "Drill", 10.0, 0),
    (7, "c", "finished\nlate", "Drill", 10.0, 0),
]
COHORT_CLICKS = [
    ("a", "s1", INT_MAX),
    ("a", "s1", INT_MAX),
    ("a", None, 0),
    ("a ", "s2", 4),
    ("b", "s1", None),
    (None, "s1", 9),
]

_VALID_WORKBOOK = make_workbook(
    {
        "Assesss_detail": [
            ["guid_student_id", "status"],
            ["a", "finished"],
            ["b", "open"],
        ],
        "VLE_clickStream": [list(schema.CLICK_SHEET.columns), ["a", "s1", 3]],
    }
)
WORKBOOKS = [("good.xlsx", _VALID_WORKBOOK), ("cut.xlsx", _VALID_WORKBOOK[:100])]

BINARY = "clasificacion_binario"
ORDINAL = "clasificacion_ordinal"
SCORE = "regresion_score"
PREDICTIONS = [
    *(
        (1, BINARY, model, *prediction)
        for model in ("gradient_boosting", "random_forest", "a=b/c %")
        for prediction in [
            (1.0, 1.0, 0.9),
            (1.0, 0.0, 0.5),
            (0.0, 0.0, 0.5),
            (0.0, None, 0.1),
        ]
    ),
    (1, BINARY, "logistic_regression", 1.0, 0.0, nan),
    (2, BINARY, "logistic_regression", nan, 1.0, 0.3),
    (2, "pi2", "random_forest", 1.0, 1.0, 0.7),
    (2, "pi2", "random_forest", 1.0, 1.0, 0.8),
    (3, "pi2", "random_forest", 1.0, 1.0, 1.0),
    *[(3, "pi2", "random_forest", 0.0, 1.0, 1.0)] * 31,
    (1, ORDINAL, "random_forest", 0.0, 3.0, 0.2),
    (1, ORDINAL, "random_forest", 2.0, 2.5, 0.4),
    (1, ORDINAL, "random_forest", 2.0, 2.0, inf),
    (1, SCORE, "linear_regression", 70.0, 65.5, None),
    *[(1, SCORE, "random_forest", 0.1, 0.2, None)] * 3,
    (1, SCORE, "gradient_boosting", 50.0, 90.0, None),
    (1, SCORE, "gradient_boosting", 60.0, 1e-300, None),
    (2, SCORE, "linear_regression", None, -inf, None),
    (1, "other_task", "random_forest", 1.0, 1.0, 1.0),
]

EDGE_CASE_TABLES = {
    schema.COURSES: COURSES,
    schema.ASSESSMENTS: ASSESSMENTS,
    schema.SITES: SITES,
    schema.ENROLMENTS: ENROLMENTS,
    schema.REGISTRATIONS: REGISTRATIONS,
    schema.SUBMISSIONS: SUBMISSIONS,
    schema.CLICKS: CLICKS,
    schema.CSV_FILES: CSV_FILES,
    schema.COHORT_ASSESSMENTS: COHORT_ASSESSMENTS,
    schema.COHORT_CLICKS: COHORT_CLICKS,
    schema.WORKBOOKS: WORKBOOKS,
    schema.SAVED_PREDICTIONS: PREDICTIONS,
}
