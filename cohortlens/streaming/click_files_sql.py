"""DuckDB reference query used to test the final result of the click file load."""

from cohortlens.plans.deliveries_sql import VALIDATED_LINES, delivered_rows
from cohortlens.schema import CLICKS

DAILY_COURSE_ACTIVITY = f"""
WITH {VALIDATED_LINES}
SELECT code_module, code_presentation, date_interaction, sum(sum_click)::BIGINT AS vle_total_clics,
       count(*) AS vle_interacciones, count(DISTINCT id_student) AS n_students
FROM ({delivered_rows(CLICKS)}) GROUP BY ALL
"""
