"""The job that sets up the source database in Spark's catalog."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.deliveries import QUARANTINE
from cohortlens.plans.enrolments import VIEW_NAME
from cohortlens.runtime import run_in_parallel, create_local_df
from cohortlens.schema import CSV_FILES, DATABASE_TABLES, Table
from cohortlens.sinks.catalog import create_analytic_view, create_table
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources import deliveries
from cohortlens.sources.inputs import Inputs, Source, quote_identifier

DATABASE_NAME = "learning_analytics"


def catalog_database_setup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    database: str = DATABASE_NAME,
) -> DataFrame:
    """Create a database with the seven tables and the analytic view, and load the CSV deliveries.

    Existing tables and the view are replaced, and persist for the catalog's lifetime. Each run
    writes to a new directory under ``out_dir``. Returns the view as read from a new session.
    """
    out = OutputFolder.open(spark, out_dir, "catalog_database_setup").child(
        uuid.uuid4().hex
    )
    parsed = deliveries.parse_lines(
        Inputs(spark, source).read(CSV_FILES), DATABASE_TABLES
    )
    lines = out.store("parsed_lines", parsed, partition_by=["table_name"])

    def get_qualified_name(table: Table) -> str:
        return quote_identifier(database, table.name)

    def create_empty_table(table: Table) -> None:
        empty_df = out.store(table.name, create_local_df(spark, [], table.ddl))
        create_table(
            spark, get_qualified_name(table), empty_df.schema, out.path(table.name)
        )

    def load_table(table: Table) -> None:
        deliveries.deduplicate_keep_first(lines, table).write.insertInto(
            get_qualified_name(table)
        )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    run_in_parallel(
        spark, [partial(create_empty_table, table) for table in DATABASE_TABLES]
    )
    create_analytic_view(
        spark, quote_identifier(database, VIEW_NAME), get_qualified_name
    )
    write_quarantine = partial(
        out.store,
        QUARANTINE,
        deliveries.rejected_and_duplicate_lines(lines, DATABASE_TABLES),
    )
    run_in_parallel(
        spark,
        [write_quarantine, *(partial(load_table, table) for table in DATABASE_TABLES)],
    )
    return spark.newSession().table(quote_identifier(database, VIEW_NAME))


JOBS = (catalog_database_setup,)
