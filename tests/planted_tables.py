"""Synthetic students whose outcomes correlate with activity, appended to the edge-case rows."""

import numpy as np

from cohortlens import schema
from cohortlens.domain import AGE_BANDS, DEPRIVATION_BANDS, OUTCOMES
from tests.odd_tables import EDGE_CASE_TABLES

STUDENT_IDS = range(1000, 1600)


def make_synthetic_tables() -> dict[schema.Table, list[tuple]]:
    tables = {table: list(rows) for table, rows in EDGE_CASE_TABLES.items()}
    rng = np.random.default_rng(0)

    def random_choice(*values):
        return values[rng.integers(len(values))]

    for student_id in STUDENT_IDS:
        engagement = rng.uniform()
        performance = engagement + rng.normal(scale=0.12)
        module, assessment_id = random_choice(("AA", 1), ("BB", 3))
        demographics = (
            random_choice("F", "M", " M", None),
            random_choice("North", "South", "Été"),
            random_choice("School", "College"),
            random_choice(*DEPRIVATION_BANDS, None),
            random_choice(*AGE_BANDS),
            random_choice(0, 0, 1, None),
            random_choice(30, 60, 120),
            random_choice("N", "Y"),
        )
        outcome = OUTCOMES[np.digitize(performance, [0.3, 0.5, 0.85])]
        sites = rng.integers(30, size=int(20 * engagement)).tolist()
        status, guid = "Finished" if performance > 0.6 else "open", f"s{student_id}"
        new_rows = {
            schema.ENROLMENTS: [(student_id, module, "J", *demographics, outcome)],
            schema.REGISTRATIONS: [
                (student_id, module, "J", random_choice(-60, -30, -5, None), None)
            ],
            schema.SUBMISSIONS: [
                (assessment_id, student_id, 9, 0, 40 + 50 * performance)
            ],
            schema.CLICKS: [
                (student_id, site, module, "J", 4 * site, random_choice(1, 5))
                for site in sites
            ],
            schema.COHORT_ASSESSMENTS: [
                (student_id, guid, status, random_choice("Lab", None), 5.0, 0)
            ],
            schema.COHORT_CLICKS: [(guid, f"site{site}", 2) for site in sites],
        }
        for table, rows in new_rows.items():
            tables[table] += rows
    return tables
