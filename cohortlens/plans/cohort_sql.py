"""DuckDB reference queries for the second-cohort jobs. Tests compare each job with its query."""

from cohortlens.plans.enrolments_sql import stripped

COHORT_ACTIVITY_ROLLUP = """
SELECT guid_student_id, coalesce(sum(sum_clics), 0)::BIGINT AS vle_total_clics,
       count(sum_clics) AS vle_sesiones, count(DISTINCT guid_site_id) AS vle_sitios
FROM vle_clickstream WHERE guid_student_id IS NOT NULL GROUP BY ALL
"""

COHORT_TABLE = f"""
SELECT row_id, guid_student_id, assessment_type, weight, num_of_prev_attempts,
       vle_total_clics, vle_sesiones, vle_sitios,
       coalesce(lower({stripped("status")}) = 'finished', false)::INT AS y
FROM assess_detail LEFT JOIN ({COHORT_ACTIVITY_ROLLUP}) USING (guid_student_id)
"""
