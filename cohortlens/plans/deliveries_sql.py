"""DuckDB reference queries for the delivery jobs. Tests compare each job with its query."""

from cohortlens.plans.database_sql import DECLARED_COLUMNS
from cohortlens.plans.enrolments_sql import ANALYTIC_TABLE, ANALYTIC_VIEW, KEY
from cohortlens.schema import ANALYTIC_SOURCES, ENROLMENTS, Table

_QUOTED = '"(?:[^"]|"")*"'


def _fields(line: str) -> str:
    return f"""[
        CASE WHEN regexp_full_match(f, '{_QUOTED}') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '({_QUOTED}|[^,]*),', 1)]"""


# CTEs ending in ``lines``: one row per data line with its rejection reason, key and field values.
VALIDATED_LINES = rf"""
declared AS ({DECLARED_COLUMNS}), files AS (
    SELECT * FROM csv_files
    JOIN (SELECT table_name, list(column_name) AS required FROM declared GROUP BY ALL)
    USING (table_name)
), texts AS (
    SELECT *, {_fields("line")} AS fields, min(line_no) OVER (PARTITION BY file_name) AS header_no
    FROM (
        SELECT file_name, table_name, unnest(parts) AS line,
               generate_subscripts(parts, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
                        AS parts FROM files)
    ) WHERE line <> ''
), headers AS (
    SELECT file_name, fields AS header FROM texts WHERE line_no = header_no
), cells AS (
    SELECT file_name, line_no, table_name, line, column_name,
           list_contains(primary_key, column_name) AS in_key,
           list_position(header, column_name) AS place,
           nullif(fields[place], '') AS cell,
           len(fields) = len(header)
               AND regexp_full_match(line || ',', '(({_QUOTED}|[^",][^,]*|),)*') AS well_formed,
           try_cast(cell AS HUGEINT) AS whole,
           1::HUGEINT << MAP {{'tinyint': 7, 'smallint': 15, 'int': 31, 'bigint': 63}}[data_type]
               AS bound,
           CASE WHEN cell IS NULL OR data_type = 'string' THEN true
                WHEN data_type = 'double' THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
                     AND isfinite(try_cast(cell AS DOUBLE))
                ELSE regexp_full_match(cell, '-?\d+') AND whole >= -bound AND whole < bound
           END IS TRUE AS good,
           CASE data_type WHEN 'string' THEN cell ELSE whole::VARCHAR END AS key_part
    FROM texts JOIN headers USING (file_name) JOIN declared USING (table_name)
    WHERE line_no > header_no
), lines AS (
    SELECT file_name, line_no, table_name, line,
           CASE WHEN bool_or(place IS NULL) THEN 'missing_column'
                WHEN NOT bool_and(well_formed) THEN 'malformed'
                WHEN NOT bool_and(good) THEN 'bad_number'
                WHEN bool_or(in_key AND cell IS NULL) THEN 'null_key' END AS reason,
           list(key_part ORDER BY column_name) FILTER (in_key) AS row_key,
           map_from_entries(list((column_name, cell))) AS cell
    FROM cells GROUP BY file_name, line_no, table_name, line
)"""

_LINE_REJECTION_REASONS = """
SELECT file_name, line_no, table_name,
       coalesce(reason, CASE WHEN row_key IS NOT NULL AND row_number() OVER (
           PARTITION BY table_name, row_key, reason ORDER BY file_name, line_no
       ) > 1 THEN 'duplicate_key' END) AS reason,
       line
FROM lines
"""


def delivered_rows(table: Table, sort_order: str = "DESC") -> str:
    """Build SQL for a table's valid rows in ``lines``, keeping the last per key (first for ASC)."""
    columns = ", ".join(
        f"cell['{name}']::{dtype} AS {name}" for name, dtype in table.columns.items()
    )
    return f"""
        SELECT {columns} FROM lines WHERE table_name = '{table.name}' AND reason IS NULL
        QUALIFY row_key IS NULL
             OR row_number() OVER (PARTITION BY row_key ORDER BY (file_name, line_no) {sort_order}) = 1
    """


def _merged(table: Table) -> str:
    existing_rows_sql = f"SELECT * FROM main.{table.name}"
    if table.key:
        existing_rows_sql += (
            f" ANTI JOIN ({delivered_rows(table)}) USING ({', '.join(table.key)})"
        )
    return f"{existing_rows_sql} UNION ALL BY NAME ({delivered_rows(table)})"


CSV_HEADER_CHECK = f"""
WITH {VALIDATED_LINES}
SELECT file_name, table_name, coalesce(n, 0) AS n_lines,
       array_to_string(list_sort([c FOR c IN required IF NOT list_contains(names, c)]), ',')
           AS missing,
       array_to_string(list_sort([c FOR c IN names IF NOT list_contains(required, c)]), ',')
           AS extra,
       missing = '' AND n_lines > 0 AS ok
FROM (SELECT *, coalesce(list_distinct(header), []) AS names
      FROM files LEFT JOIN headers USING (file_name))
LEFT JOIN (SELECT file_name, count(*) - 1 AS n FROM texts GROUP BY ALL) USING (file_name)
"""

CSV_REJECTED_LINES = f"WITH {VALIDATED_LINES} SELECT * FROM ({_LINE_REJECTION_REASONS}) WHERE reason IS NOT NULL"

CSV_DATABASE_LOAD = f"""
WITH {VALIDATED_LINES}
SELECT table_name, n_files, count(line_no) AS n_lines, count(line_no) - count(reason) AS n_loaded,
       count(*) FILTER (reason <> 'duplicate_key') AS n_rejected,
       count(*) FILTER (reason = 'duplicate_key') AS n_duplicates
FROM (SELECT table_name, count(DISTINCT file_name) AS n_files
      FROM declared LEFT JOIN files USING (table_name) GROUP BY ALL)
LEFT JOIN ({_LINE_REJECTION_REASONS}) USING (table_name) GROUP BY ALL
"""

ENROLMENT_UPSERT = f"""
WITH {VALIDATED_LINES}, merged AS ({_merged(ENROLMENTS)})
SELECT merged.*, CASE WHEN stored.id_student IS NULL THEN 'inserted'
                      WHEN merged IS DISTINCT FROM stored THEN 'updated'
                      ELSE 'unchanged' END AS action
FROM merged LEFT JOIN student_info AS stored USING ({KEY})
"""

DELIVERY_ANALYTIC_REFRESH = f"""
WITH {VALIDATED_LINES},
{", ".join(f"{table.name} AS ({_merged(table)})" for table in ANALYTIC_SOURCES)}
{ANALYTIC_TABLE}
"""

CATALOG_DATABASE_SETUP = f"""
WITH {VALIDATED_LINES},
{", ".join(f"{table.name} AS ({delivered_rows(table, 'ASC')})" for table in ANALYTIC_SOURCES)}
{ANALYTIC_VIEW}
"""
