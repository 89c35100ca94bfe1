"""Register tables and the analytic view in the Spark catalog shared by a deployment's sessions."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cohortlens.domain import OUTCOMES, PASSING_OUTCOMES
from cohortlens.schema import ANALYTIC_SOURCES, ENROLMENT_KEY, ENROLMENTS, Table

_KEY = ", ".join(ENROLMENT_KEY)

# A persistent view must be defined in SQL. Like the rollups, it counts distinct sites with bitmaps.
VIEW_DEFINITION = f"""
site_blocks AS (
    SELECT {_KEY}, sum(sum_click) AS clicks, count(*) AS records,
           bit_or(shiftleft(1L, CAST(id_site & 63 AS INT))) AS visited
    FROM student_vle GROUP BY {_KEY}, shiftright(id_site, 6)
), activity AS (
    SELECT {_KEY}, sum(clicks) AS vle_total_clics, sum(records) AS vle_interacciones,
           coalesce(sum(bit_count(visited)), 0) AS vle_sitios
    FROM site_blocks GROUP BY {_KEY}
), scores AS (
    SELECT {_KEY}, avg(score) FILTER (WHERE abs(score) < double('inf')) AS score_medio
    FROM student_assessment JOIN assessments USING (id_assessment) GROUP BY {_KEY}
)
SELECT {", ".join(ENROLMENTS.columns)},
       if(final_result IN {PASSING_OUTCOMES}, 1, 0) AS target_bin,
       CAST(nullif(array_position(array{OUTCOMES}, final_result), 0) - 1 AS INT) AS target_ord,
       date_registration, vle_total_clics, vle_interacciones, vle_sitios, score_medio
FROM student_info
LEFT JOIN student_registration USING ({_KEY})
LEFT JOIN activity USING ({_KEY})
LEFT JOIN scores USING ({_KEY})
"""

# Spark replaces a view with a non-atomic drop and create, so concurrent threads need a lock.
_REPLACE_LOCK = Lock()


def create_analytic_view(
    spark: SparkSession, name: str, resolve: Callable[[Table], str]
) -> None:
    """Create or replace the non-materialised view. ``resolve`` maps a table to its SQL relation."""

    def build_typed_cte(table: Table) -> str:
        casts = (
            f"try_cast({col} AS {dtype}) AS {col}"
            for col, dtype in table.columns.items()
        )
        return f"{table.name} AS (SELECT {', '.join(casts)} FROM {resolve(table)})"

    source_ctes = ", ".join(map(build_typed_cte, ANALYTIC_SOURCES))
    with _REPLACE_LOCK:
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS WITH {source_ctes}, {VIEW_DEFINITION}"
        )


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Create or replace the external table ``name`` over the Parquet files at ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, "parquet", schema)
