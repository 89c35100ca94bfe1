"""Tests for source table validation and JDBC reads.

The tests use an in-memory Derby database embedded in the Spark JVM; no server is started.
"""

import math
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlens import schema
from cohortlens.plans import enrolments, enrolments_sql
from cohortlens.sources.database import Database
from cohortlens.sources.inputs import Inputs, Locations
from cohortlens.streaming.enrolments import stream_activity_rollup
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    get_executed_plan,
    run_sql,
    collect_sorted,
)


def literal(value) -> str:
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        return "NULL"
    return f"'{value}'" if isinstance(value, str) else str(value)


@pytest.fixture(scope="module")
def new_database(spark, tmp_path_factory):
    """Yield a factory that loads tables into a new database and returns its URL and SQL runner."""
    log_file = str(tmp_path_factory.mktemp("derby") / "derby.log")
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", log_file)
    derby_types = {"string": "VARCHAR(50)", "tinyint": "SMALLINT"}
    connections = []

    def create_database(tables):
        url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
        connections.append(
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
        )
        execute = connections[-1].createStatement().execute
        for table, rows in tables.items():
            columns = (
                f'"{name}" {derby_types.get(dtype, dtype)}'
                for name, dtype in table.columns.items()
            )
            execute(f"CREATE TABLE {table.name} ({', '.join(columns)})")
            for row in rows:
                execute(
                    f"INSERT INTO {table.name} VALUES ({', '.join(map(literal, row))})"
                )
        return url, execute

    yield create_database
    for connection in connections:
        connection.close()


@pytest.fixture(scope="module")
def url(new_database):
    """Return the JDBC URL of a database with the edge-case tables, excluding ``courses``."""
    tables = set(schema.DATABASE_TABLES) - {schema.COURSES}
    return new_database({table: EDGE_CASE_TABLES[table] for table in tables})[0]


@pytest.mark.parametrize("connections", [1, 3])
@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            enrolments.analytic_table, enrolments_sql.ANALYTIC_TABLE, id="analytic"
        ),
    ],
)
def test_jdbc_source_matches_file_source(spark, url, odd_data, job, sql, connections):
    source = Locations(database=Database(url, connections=connections))
    assert_same_rows(job(spark, source), run_sql(odd_data, sql))


def test_aggregation_is_pushed_down_to_database(spark, url):
    plan = get_executed_plan(
        enrolments.activity_rollup(spark, Locations(database=Database(url)))
    )
    assert "GROUP BY" in plan
    assert "Aggregate(" not in plan


@pytest.mark.parametrize(
    "table", [schema.ENROLMENTS, schema.CLICKS], ids=lambda table: table.name
)
def test_jdbc_partitions_are_balanced(spark, new_database, small_data, table):
    url, _ = new_database({})
    students_df = Inputs(spark, small_data).read(table).select("id_student")
    students_df.write.jdbc(url, table.name, properties={"numPartitions": "1"})
    jdbc_df = Database(url, connections=8).read(spark, table)
    partition_sizes = [
        n for _, n in jdbc_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, students_df.count())
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_source_version_depends_on_database_url_and_contents(spark, new_database):
    tables = {schema.CLICKS: [(1, 1, "AA", "J", 0, 5)]}
    (url, execute), (other_url, _) = new_database(tables), new_database(tables)

    def get_version(url):
        return Inputs(spark, Locations(database=Database(url))).version(list(tables))

    initial_version = get_version(url)
    assert get_version(url) == initial_version != get_version(other_url)
    execute('UPDATE student_vle SET "sum_click" = 6')
    assert get_version(url) != initial_version


def test_columns_are_cast_to_schema_types(spark, tmp_path):
    raw_columns = {
        name: pa.array([1, 2], pa.int32()) for name in schema.SUBMISSIONS.columns
    }
    raw_columns |= {"score": ["71.5", "?"], "remark": ["a", "b"]}
    pq.write_table(pa.table(raw_columns), tmp_path / "student_assessment.parquet")
    df = Inputs(spark, str(tmp_path)).read(schema.SUBMISSIONS)
    assert dict(df.dtypes) == schema.SUBMISSIONS.columns
    assert collect_sorted(df) == [(1, 1, 1, 1, 71.5), (2, 2, 2, 2, None)]


@pytest.mark.parametrize("job", [enrolments.activity_rollup, stream_activity_rollup])
def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path, job):
    clicks = to_arrow_table(
        schema.CLICKS, EDGE_CASE_TABLES[schema.CLICKS]
    ).drop_columns("sum_click")
    pq.write_table(clicks, tmp_path / "student_vle.parquet")
    with pytest.raises(ValueError, match="student_vle lacks.*sum_click"):
        job(spark, str(tmp_path))
