"""DuckDB reference queries for the per-enrolment jobs. Tests compare each job with its query."""

KEY = "id_student, code_module, code_presentation"
OUTCOMES = "['Withdrawn', 'Fail', 'Pass', 'Distinction']"


def stripped(column: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``column``."""
    return rf"regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _category(column: str) -> str:
    return f"coalesce({stripped(column)}, 'None') AS {column}"


ACTIVITY_ROLLUP = f"""
SELECT {KEY}, sum(sum_click)::BIGINT AS vle_total_clics, count(*) AS vle_interacciones,
       count(DISTINCT id_site) AS vle_sitios
FROM student_vle GROUP BY ALL
"""

ASSESSMENT_ROLLUP = f"""
SELECT {KEY}, avg(score) FILTER (isfinite(score)) AS score_medio, count(*) AS n_evaluaciones,
       sum(is_banked)::BIGINT AS n_banked
FROM student_assessment JOIN assessments USING (id_assessment) GROUP BY ALL
"""

_JOINED = f"""
SELECT * FROM student_info
LEFT JOIN student_registration USING ({KEY})
LEFT JOIN ({ACTIVITY_ROLLUP}) USING ({KEY})
LEFT JOIN ({ASSESSMENT_ROLLUP}) USING ({KEY})
"""
_IS_LABELLED = f"list_contains({OUTCOMES}, {stripped('final_result')})"

ANALYTIC_TABLE = f"""
SELECT {KEY}, {_category("gender")}, {_category("region")}, {_category("highest_education")},
       imd_band, age_band, num_of_prev_attempts, studied_credits,
       {_category("disability")}, {_category("final_result")},
       coalesce(date_registration, median(date_registration::DOUBLE) OVER ()) AS date_registration,
       date_unregistration,
       coalesce(vle_total_clics, 0) AS vle_total_clics,
       coalesce(vle_interacciones, 0) AS vle_interacciones,
       coalesce(vle_sitios, 0) AS vle_sitios,
       score_medio, n_evaluaciones, n_banked,
       ({stripped("final_result")} IN ('Pass', 'Distinction'))::INT AS target_bin,
       list_position({OUTCOMES}, {stripped("final_result")}) - 1 AS target_ord,
       coalesce(list_position([low || '-' || (low + 10) || '%' FOR low IN range(0, 100, 10)],
                              {stripped("imd_band")}), 0) - 1 AS imd_ord,
       coalesce(list_position(['0-35', '35-55', '55<='], {stripped("age_band")}), 0) - 1 AS age_ord
FROM ({_JOINED}) WHERE {_IS_LABELLED}
"""

ANALYTIC_VIEW = f"""
SELECT {KEY}, gender, region, highest_education, imd_band, age_band, num_of_prev_attempts,
       studied_credits, disability, final_result,
       coalesce(final_result IN ('Pass', 'Distinction'), false)::INT AS target_bin,
       list_position({OUTCOMES}, final_result) - 1 AS target_ord,
       date_registration, vle_total_clics, vle_interacciones, vle_sitios, score_medio
FROM ({_JOINED})
"""

MISSING_PROFILE = f"""
SELECT * FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(num_of_prev|studied|date_registration|vle_)'))
        FROM ({_JOINED}) WHERE {_IS_LABELLED}
    ) ON COLUMNS(*) INTO NAME variable VALUE n_missing
) WHERE n_missing > 0
"""

ACTIVITY_TYPE_BY_OUTCOME = f"""
SELECT final_result, activity_type, coalesce(sum(sum_click), 0)::BIGINT AS vle_total_clics,
       count(*) AS vle_interacciones, count(DISTINCT id_site) AS vle_sitios,
       count(DISTINCT ({KEY})) AS n_enrolments
FROM student_vle
JOIN (SELECT {KEY}, final_result FROM ({ANALYTIC_TABLE})) USING ({KEY})
LEFT JOIN (SELECT id_site, activity_type FROM vle) USING (id_site)
GROUP BY ALL
"""

DROPPED_ROWS_AUDIT = f"""
WITH source_rows AS (
    SELECT 'student_info' AS table_name, {KEY}, true AS known FROM student_info
    UNION ALL SELECT 'student_registration', {KEY}, true FROM student_registration
    UNION ALL SELECT 'student_vle', {KEY}, true FROM student_vle
    UNION ALL SELECT 'student_assessment', {KEY}, a.id_assessment IS NOT NULL
    FROM student_assessment s LEFT JOIN assessments a ON s.id_assessment = a.id_assessment
), fates AS (
    SELECT table_name, 1 AS one,
           CASE WHEN NOT known THEN 'unknown_assessment' WHEN enrolled IS NULL THEN 'no_enrolment'
                WHEN {_IS_LABELLED} THEN 'used' ELSE 'no_outcome' END AS fate
    FROM source_rows LEFT JOIN (SELECT *, true AS enrolled FROM student_info) USING ({KEY})
), possible AS (
    SELECT table_name,
           unnest(['used', 'no_outcome', 'no_enrolment', 'unknown_assessment'][:n_fates]) AS fate
    FROM (VALUES ('student_info', 2), ('student_registration', 3), ('student_vle', 3),
                 ('student_assessment', 4)) AS sources(table_name, n_fates)
)
SELECT table_name, fate, count(one) AS n
FROM possible LEFT JOIN fates USING (table_name, fate) GROUP BY ALL
"""
