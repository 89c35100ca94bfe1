"""DuckDB reference queries for the feature jobs. Tests compare each job with its query."""

from cohortlens.domain import COHORT_PREDICTORS, ENROLMENT_PREDICTORS, Predictors
from cohortlens.plans.cohort_sql import COHORT_TABLE
from cohortlens.plans.enrolments_sql import ANALYTIC_TABLE, KEY


def _entries(query: str, passthrough_columns: str, predictors: Predictors) -> str:
    """Build a query returning one row per input row and feature, with raw and scaled values."""
    numeric_exprs = [
        f"if(isfinite({name}::DOUBLE), {name}, 0)" for name in predictors.numeric
    ]
    category_exprs = [f"coalesce({name}, 'None')" for name in predictors.categorical]
    return f"""
        WITH cells AS (
            SELECT {passthrough_columns}, unnest({predictors.columns}) AS source_column,
                   unnest(range({len(predictors.columns)})) AS place,
                   unnest([{", ".join(numeric_exprs)}]::DOUBLE[]) AS number,
                   unnest([{", ".join(["NULL"] * len(numeric_exprs) + category_exprs)}]) AS category
            FROM ({query})
        ), features AS (
            SELECT *, (row_number() OVER (ORDER BY place, level) - 1)::INT AS position FROM (
                SELECT DISTINCT place, category AS level FROM cells
                QUALIFY category IS NULL OR category > min(category) OVER (PARTITION BY place)
            )
        )
        SELECT *, coalesce(number, (category = level)::DOUBLE) AS raw,
               avg(raw) OVER (PARTITION BY position) AS mean,
               stddev_pop(raw) OVER (PARTITION BY position) AS std,
               if(std = 0, 0, (raw - mean) / std) AS scaled
        FROM cells JOIN features USING (place)
    """


_ENROLMENT = f"{KEY}, target_bin, target_ord"
_ENROLMENT_ENTRIES = _entries(ANALYTIC_TABLE, _ENROLMENT, ENROLMENT_PREDICTORS)

FEATURE_CATALOG = f"""
SELECT DISTINCT position, concat_ws('_', source_column, level) AS feature, source_column, level,
       mean, std
FROM ({_ENROLMENT_ENTRIES})
"""

FEATURE_MATRIX = f"""
SELECT {_ENROLMENT}, list(raw ORDER BY position) AS features
FROM ({_ENROLMENT_ENTRIES}) GROUP BY ALL
"""

SCALED_FEATURES = f"""
SELECT {_ENROLMENT}, list(scaled ORDER BY position) AS features
FROM ({_ENROLMENT_ENTRIES}) GROUP BY ALL
"""

COHORT_FEATURES = f"""
SELECT row_id, y, list(scaled ORDER BY position) AS features
FROM ({_entries(COHORT_TABLE, "row_id, y", COHORT_PREDICTORS)}) GROUP BY ALL
"""

SPLIT_QUOTAS = f"""
WITH sizes AS (
    SELECT target, label, count(*) AS n_rows FROM (
        SELECT unnest(['target_bin', 'target_ord']) AS target,
               unnest([target_bin, target_ord]) AS label
        FROM ({ANALYTIC_TABLE})
        UNION ALL SELECT 'y', y FROM ({COHORT_TABLE})
    ) GROUP BY ALL
), shares AS (
    SELECT *, sum(n_rows) OVER labels AS total, (total + 3) // 4 AS total_test,
           count(*) OVER labels > 1
               AND count(*) FILTER (n_rows >= 2) OVER labels = max(label) OVER labels + 1
               AS stratified,
           n_rows * total_test // total AS whole, n_rows * total_test % total AS remainder
    FROM sizes WINDOW labels AS (PARTITION BY target)
)
SELECT target, label, n_rows, stratified, total_test::BIGINT AS total_test,
       CASE WHEN stratified THEN whole + (
           row_number() OVER (PARTITION BY target ORDER BY remainder DESC, label)
           <= total_test - sum(whole) OVER (PARTITION BY target)
       )::INT END::BIGINT AS n_test
FROM shares
"""
