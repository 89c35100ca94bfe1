"""Input table schemas: columns, types and primary keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = ["id_student", *COURSE_KEY]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Without a primary ``key``, duplicate rows count as separate events."""

    name: str
    columns: Mapping[str, str]
    key: list[str] = field(default_factory=list)
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_COURSE = {"code_module": "string", "code_presentation": "string"}
_ENROLMENT = {"id_student": "bigint", **_COURSE}

# Source database tables. Every date_* column is an offset in days from the course start.
COURSES = Table("courses", {**_COURSE, "module_presentation_length": "int"}, COURSE_KEY)
ASSESSMENTS = Table(
    "assessments",
    {
        "id_assessment": "bigint",
        **_COURSE,
        "assessment_type": "string",
        "date_due": "int",
        "weight": "double",
    },
    ["id_assessment"],
)
SITES = Table(
    "vle",
    {
        "id_site": "bigint",
        **_COURSE,
        "activity_type": "string",
        "week_from": "smallint",
        "week_to": "smallint",
    },
    ["id_site"],
)
ENROLMENTS = Table(
    "student_info",
    {
        **_ENROLMENT,
        "gender": "string",
        "region": "string",
        "highest_education": "string",
        "imd_band": "string",
        "age_band": "string",
        "num_of_prev_attempts": "tinyint",
        "studied_credits": "smallint",
        "disability": "string",
        "final_result": "string",
    },
    ENROLMENT_KEY,
)
REGISTRATIONS = Table(
    "student_registration",
    {**_ENROLMENT, "date_registration": "int", "date_unregistration": "int"},
    ENROLMENT_KEY,
)
SUBMISSIONS = Table(
    "student_assessment",
    {
        "id_assessment": "bigint",
        "id_student": "bigint",
        "date_submitted": "int",
        "is_banked": "tinyint",
        "score": "double",
    },
)
CLICKS = Table(
    "student_vle",
    {
        "id_student": "bigint",
        "id_site": "bigint",
        **_COURSE,
        "date_interaction": "int",
        "sum_click": "int",
    },
)
DATABASE_TABLES = (
    COURSES,
    ASSESSMENTS,
    SITES,
    ENROLMENTS,
    REGISTRATIONS,
    SUBMISSIONS,
    CLICKS,
)
ANALYTIC_SOURCES = (ENROLMENTS, REGISTRATIONS, CLICKS, SUBMISSIONS, ASSESSMENTS)

# Workbook sheets for the second cohort. Names match the spelling in the source workbooks.
ASSESSMENT_SHEET = Table(
    "Assesss_detail",
    {
        "guid_student_id": "string",
        "status": "string",
        "assessment_type": "string",
        "weight": "double",
        "num_of_prev_attempts": "int",
    },
    optional=("assessment_type", "weight", "num_of_prev_attempts"),
)
CLICK_SHEET = Table(
    "VLE_clickStream",
    {"guid_student_id": "string", "guid_site_id": "string", "sum_clics": "int"},
)

# The same two sheets after extraction from the workbook.
COHORT_ASSESSMENTS = Table(
    "assess_detail",
    {"row_id": "bigint", **ASSESSMENT_SHEET.columns},
    ["row_id"],
    ASSESSMENT_SHEET.optional,
)
COHORT_CLICKS = Table("vle_clickstream", CLICK_SHEET.columns)

# Raw input files, one row per file.
CSV_FILES = Table(
    "csv_files",
    {"file_name": "string", "table_name": "string", "content": "string"},
    ["file_name"],
)
WORKBOOKS = Table(
    "cohort_workbooks", {"file_name": "string", "content": "binary"}, ["file_name"]
)

# Test-set predictions from previous runs, one row per example and model.
SAVED_PREDICTIONS = Table(
    "saved_predictions",
    {
        "run_id": "bigint",
        "task": "string",
        "model": "string",
        "y_test": "double",
        "y_pred": "double",
        "y_score": "double",
    },
)

# Pass/fail logistic regression models from previous runs. A feature without a level is numeric.
STORED_MODELS = Table(
    "stored_models",
    {
        "model_id": "bigint",
        "registration_median": "double",
        "intercept": "double",
        "features": (
            "array<struct<source_column:string,level:string,"
            "mean:double,std:double,coefficient:double>>"
        ),
    },
    ["model_id"],
)
