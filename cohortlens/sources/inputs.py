"""Locate and read a job's input tables."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import files
from cohortlens.operators import rollups
from cohortlens.schema import (
    ASSESSMENTS,
    CLICKS,
    CSV_FILES,
    DATABASE_TABLES,
    SUBMISSIONS,
    WORKBOOKS,
    Table,
)
from cohortlens.sources import raw_files
from cohortlens.sources.database import Database

SUFFIX = ".parquet"


@dataclass(frozen=True)
class Locations:
    """A job's input locations. Tables default to ``<folder>/<table>.parquet``.

    The seven source tables are read from ``database`` if set, otherwise from ``catalog``, a
    database in the Spark catalog. ``csv_folder`` holds deliveries of ``<table>.csv`` files, and
    ``workbook_folder`` holds the second cohort's ``.xlsx`` files.
    """

    folder: str | None = None
    database: Database | None = None
    csv_folder: str | None = None
    workbook_folder: str | None = None
    catalog: str | None = None


Source = str | Locations


class Inputs:
    """Reads declared tables from a folder of Parquet tables or from ``Locations``."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.locations = (
            source if isinstance(source, Locations) else Locations(str(source))
        )
        self._opened: dict[Table, DataFrame] = {}

    def exists(self, table: Table) -> bool:
        if database := self._database(table):
            return table.name in database.table_names(self.spark)
        if self._in_catalog(table):
            return self.spark.catalog.tableExists(
                quote_identifier(self.locations.catalog, table.name)
            )
        return files.exists(self.spark, self._raw_folder(table) or self._path(table))

    def table_names(self) -> list[str]:
        """List all tables, declared or not, in the database, catalog or folder (first one set)."""
        if database := self.locations.database:
            return sorted(database.table_names(self.spark))
        if catalog := self.locations.catalog:
            catalog_tables = self.spark.sql(
                f"SHOW TABLES IN {quote_identifier(catalog)}"
            )
            return sorted(
                row.tableName
                for row in catalog_tables.filter("NOT isTemporary").collect()
            )
        entries = files.list_directory(self.spark, self.locations.folder)
        return sorted(
            name.removesuffix(SUFFIX) for name in entries if name.endswith(SUFFIX)
        )

    def named(self, name: str) -> DataFrame:
        """Read a table listed by ``table_names`` with its stored schema."""
        if database := self.locations.database:
            return database.read_named(self.spark, name)
        if catalog := self.locations.catalog:
            return self.spark.table(quote_identifier(catalog, name))
        return self.spark.read.parquet(files.join(self.locations.folder, name + SUFFIX))

    def sql_relation(self, table: Table) -> str:
        """Return a session-independent SQL identifier for a catalog or Parquet table."""
        if self._in_catalog(table):
            return quote_identifier(self.locations.catalog, table.name)
        return quote_identifier(
            "parquet", files.qualify_path(self.spark, self._path(table))
        )

    def version(self, tables: Sequence[Table]) -> str:
        """Return a fingerprint of the source and ``tables`` that does not expose credentials.

        Files are fingerprinted by name, size and modification time. A database has no such
        metadata, so the rows it returns are checksummed instead.
        """
        file_tables = [
            table
            for table in tables
            if not self._database(table) and self.exists(table)
        ]
        paths = [self._raw_folder(table) or self._path(table) for table in file_tables]
        rollup_readers = {CLICKS: self.activity, SUBMISSIONS: self.scores}
        database_dfs = [
            rollup_readers.get(t, partial(self.read, t))()
            for t in tables
            if self._database(t)
        ]
        checksums = [
            df.agg(
                F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)"))
            ).first()[0]
            for df in (raw_files.list_files(self.spark, paths), *database_dfs)
        ]
        url = self.locations.database and self.locations.database.url
        return hashlib.sha256(
            repr((self.locations, url, checksums)).encode()
        ).hexdigest()

    def stored(self, table: Table) -> DataFrame:
        """Read the table with its stored schema."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, omitting any missing optional columns."""
        df = self.stored(table)
        return df if self._raw_folder(table) else conform_to_schema(df, table)

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Stream the table's existing and new files with the declared schema.

        Like ``read``, this raises if a required column is missing. For a CSV folder only the file
        names are streamed, because the files can be arbitrarily large.
        """
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default, a file is skipped if it is a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        if folder := self._raw_folder(table):
            return raw_files.stream_file_names(reader, folder)
        path = self._path(table)
        if not raw_files.list_files(self.spark, [path]).isEmpty():
            self.read(table)
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so match the single file with a glob.
            path = files.join(self.locations.folder, f"{{{table.name}.parquet}}")
        return reader.schema(table.ddl).parquet(path)

    def row_count(self, table: Table) -> DataFrame:
        """Return one row with the table's ``n_rows``, pushing the count down to any database."""
        if database := self._database(table):
            return database.row_count(self.spark, table)
        return self.stored(table).agg(F.count("*").alias("n_rows"))

    def activity(self) -> DataFrame:
        """Aggregate clicks per enrolment, pushing down to the database if there is one."""
        if database := self._database(CLICKS):
            return database.activity(self.spark)
        return rollups.activity_per_enrolment(self.read(CLICKS))

    def scores(self) -> DataFrame:
        """Aggregate submissions per enrolment, pushing down to the database if there is one."""
        if database := self._database(SUBMISSIONS):
            return database.scores(self.spark)
        return rollups.scores_per_enrolment(
            self.read(SUBMISSIONS), self.read(ASSESSMENTS)
        )

    def _open(self, table: Table) -> DataFrame:
        if database := self._database(table):
            return database.read(self.spark, table)
        if folder := self._raw_folder(table):
            return raw_files.read(self.spark, folder, table)
        if self._in_catalog(table):
            return self.named(table.name)
        return self.spark.read.parquet(self._path(table))

    def _in_catalog(self, table: Table) -> bool:
        return self.locations.catalog is not None and table in DATABASE_TABLES

    def _database(self, table: Table) -> Database | None:
        return self.locations.database if table in DATABASE_TABLES else None

    def _raw_folder(self, table: Table) -> str | None:
        folders = {
            CSV_FILES: self.locations.csv_folder,
            WORKBOOKS: self.locations.workbook_folder,
        }
        return folders.get(table)

    def _path(self, table: Table) -> str:
        if self._in_catalog(table):
            details = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_relation(table)}")
            return details.filter("col_name = 'Location'").first().data_type
        if self.locations.folder is None:
            raise ValueError(f"no location was given for table {table.name}")
        return files.join(self.locations.folder, table.name + SUFFIX)


def quote_identifier(*parts: str) -> str:
    """Build a Spark SQL identifier, quoting and escaping each part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns of ``df``. Unparseable numeric strings become null.

    Raises if a required column is missing. Setting the schema on the reader would instead fill
    that column with nulls.
    """
    actual_types = dict(df.dtypes)
    if missing := [name for name in table.required if name not in actual_types]:
        raise ValueError(f"table {table.name} lacks the columns {missing}")
    target_types = {
        name: data_type
        for name, data_type in table.columns.items()
        if name in actual_types
    }
    casts = {
        name: (
            F.col(name).try_cast(target_type)
            if actual_types[name] == "string"
            else F.col(name).cast(target_type)
        )
        for name, target_type in target_types.items()
        if actual_types[name] != target_type
    }
    df = df.select(*target_types)
    return df.withColumns(casts) if casts else df
