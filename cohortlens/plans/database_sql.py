"""DuckDB reference queries for the source-table jobs. Tests compare each job with its query."""

from cohortlens.plans.enrolments_sql import (
    ACTIVITY_ROLLUP,
    ASSESSMENT_ROLLUP,
    KEY,
    OUTCOMES,
)
from cohortlens.schema import DATABASE_TABLES

DECLARED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, unnest({list(table.columns)}) AS column_name, "
    f"unnest({list(table.columns.values())}) AS data_type, {table.key}::VARCHAR[] AS primary_key"
    for table in DATABASE_TABLES
)

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS n_rows FROM {table.name}"
    for table in DATABASE_TABLES
)

INSPECT_DATABASE = f"""
SELECT table_name, ordinal_position AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       n_rows, (count(*) OVER (PARTITION BY table_name))::INT AS n_columns
FROM information_schema.columns JOIN ({_ROW_COUNTS}) USING (table_name)
"""

VALIDATE_DATABASE = f"""
WITH absent AS (
    SELECT table_name AS check_name, column_name AS name
    FROM ({DECLARED_COLUMNS}) ANTI JOIN information_schema.columns USING (table_name, column_name)
    UNION ALL (SELECT 'final_result', unnest({OUTCOMES})
               EXCEPT SELECT 'final_result', final_result FROM student_info)
), sizes(check_name, n_rows) AS (
    {_ROW_COUNTS} UNION ALL SELECT 'final_result', count(*) FROM student_info
), checks AS (
    SELECT check_name, true AS found, n_rows,
           coalesce(string_agg(name, ',' ORDER BY name), '') AS missing,
           n_rows > 0 AND count(name) = 0 AS ok
    FROM sizes LEFT JOIN absent USING (check_name) GROUP BY check_name, n_rows
)
SELECT *, (count_if(NOT ok) OVER ())::INT AS n_problems FROM checks
"""

OUTCOME_COUNTS = """
SELECT final_result, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INT AS size_rank
FROM student_info GROUP BY final_result
"""

ENROLMENT_EXTRACT = (
    f"SELECT * FROM student_info LEFT JOIN student_registration USING ({KEY})"
)

ROLLUP_EXTRACT = f"""
SELECT 'activity' AS source, * FROM ({ACTIVITY_ROLLUP})
UNION ALL BY NAME SELECT 'assessment' AS source, * FROM ({ASSESSMENT_ROLLUP})
"""
