"""Read source tables over JDBC in parallel, range-partitioned by student ID."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortlens.operators.combine import union_by_name
from cohortlens.schema import (
    ASSESSMENTS,
    CLICKS,
    COURSE_KEY,
    ENROLMENT_KEY,
    ENROLMENTS,
    SUBMISSIONS,
    Table,
)

RANGE_COLUMN = "id_student"
BUCKETS_PER_COUNT = 4096
# Refine the histogram until no multi-ID bucket exceeds this fraction of the target partition size.
MAX_BUCKET_FRACTION = 0.25


class DatabaseUnavailable(ConnectionError):
    """The database could not be reached with the given settings."""


class _Bucket(NamedTuple):
    lowest: int
    highest: int
    n_rows: int


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and JDBC options.

    Database collations ignore trailing spaces, and often case and accents.
    ``exact_text`` is an extra grouping expression that keeps such values distinct. ``list_tables``
    is a query that returns each table's logical name and its physical name in the database.
    """

    quote: str
    big_integer: str
    exact_text: str
    list_tables: str
    options: Mapping[str, str] = field(default_factory=dict)


MYSQL = Dialect(
    quote="`",
    big_integer="SIGNED",
    exact_text="CAST({} AS BINARY)",
    list_tables=(
        "SELECT table_name AS known_as, table_name AS spelling "
        "FROM information_schema.tables WHERE table_schema = DATABASE()"
    ),
    # Without a cursor, the connector buffers the entire result set regardless of the fetch size.
    options={"useCursorFetch": "true"},
)
DERBY = Dialect(
    quote='"',
    big_integer="BIGINT",
    exact_text="LENGTH({})",
    list_tables=(
        "SELECT LOWER(tablename) AS known_as, tablename AS spelling "
        "FROM sys.systables WHERE tabletype <> 'S'"
    ),
)
DIALECTS = {"jdbc:mysql:": MYSQL, "jdbc:mariadb:": MYSQL, "jdbc:derby:": DERBY}


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> Dialect:
        for prefix, dialect in DIALECTS.items():
            if self.url.startswith(prefix):
                return dialect
        raise ValueError(f"the database URL must start with one of {list(DIALECTS)}")

    def table_names(self, spark: SparkSession) -> set[str]:
        """Return all table names. Raises ``DatabaseUnavailable`` if the connection fails."""
        return set(self._spellings(spark))

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a full table. Spark pushes column pruning down to the database."""
        self._require(spark, table)
        return self._read(spark, table.name)

    def read_named(self, spark: SparkSession, name: str) -> DataFrame:
        """Read any table listed by ``table_names``, escaping and quoting its physical name."""
        escaped = self._spellings(spark)[name].replace(
            self.dialect.quote, 2 * self.dialect.quote
        )
        return self._read(spark, self._quoted(escaped))

    def row_count(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a single row with ``n_rows``, pushing the count down to the database."""
        count_df = self._query(spark, f"SELECT COUNT(*) AS n FROM {table.name}")
        return count_df.select(count_df[0].cast("bigint").alias("n_rows"))

    def activity(self, spark: SparkSession) -> DataFrame:
        """Aggregate clicks per enrolment, pushing the aggregation down to the database."""
        self._require(spark, CLICKS)
        aggs = {
            "vle_total_clics": (self._total("sum_click"), "bigint"),
            "vle_interacciones": ("COUNT(*)", "bigint"),
            "vle_sitios": (f"COUNT(DISTINCT {self._quoted('id_site')})", "bigint"),
        }
        return self._per_enrolment(spark, CLICKS, "", aggs)

    def scores(self, spark: SparkSession) -> DataFrame:
        """Aggregate submissions per enrolment, pushing the aggregation down to the database."""
        self._require(spark, SUBMISSIONS, ASSESSMENTS)
        join_key = self._quoted("id_assessment")
        join_sql = f"JOIN {ASSESSMENTS.name} a ON a.{join_key} = t.{join_key}"
        aggs = {
            "score_medio": (f"AVG({self._quoted('score')})", "double"),
            "n_evaluaciones": ("COUNT(*)", "bigint"),
            "n_banked": (self._total("is_banked"), "bigint"),
        }
        return self._per_enrolment(spark, SUBMISSIONS, join_sql, aggs)

    def _spellings(self, spark: SparkSession) -> dict[str, str]:
        try:
            return dict(self._query(spark, self.dialect.list_tables).collect())
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseUnavailable(
                "cannot reach the database; check its URL, the credentials and the JDBC jar"
            ) from error

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        df = spark.read.jdbc(self.url, table, properties=self._properties)
        integer_cols = [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        if RANGE_COLUMN not in integer_cols:
            return df
        predicates = self._student_ranges(spark, table)
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )

    def _per_enrolment(
        self,
        spark: SparkSession,
        table: Table,
        join_sql: str,
        aggs: Mapping[str, tuple[str, str]],
    ) -> DataFrame:
        """Run one GROUP BY per student ID range so no connection aggregates the whole table."""
        key_cols = [self._quoted(name) for name in ENROLMENT_KEY]
        exact_exprs = [
            self.dialect.exact_text.format(self._quoted(name)) for name in COURSE_KEY
        ]
        agg_exprs = [
            f"{sql} AS {self._quoted(name)}" for name, (sql, _) in aggs.items()
        ]
        range_dfs = (
            self._query(
                spark,
                f"SELECT {', '.join(key_cols + agg_exprs)} FROM {table.name} t {join_sql} "
                f"WHERE {predicate} GROUP BY {', '.join(key_cols + exact_exprs)}",
            )
            for predicate in self._student_ranges(spark, table.name)
        )
        return union_by_name(range_dfs).select(
            *(F.col(name).cast(ENROLMENTS.columns[name]) for name in ENROLMENT_KEY),
            *(F.col(name).cast(data_type) for name, (_, data_type) in aggs.items()),
        )

    def _student_ranges(self, spark: SparkSession, table: str) -> list[str]:
        """Build roughly balanced range predicates that match each row once, including null IDs."""
        id_col = self._quoted(RANGE_COLUMN)
        buckets = self._student_buckets(spark, table) if self.connections > 1 else []
        total_rows = sum(bucket.n_rows for bucket in buckets)
        row_offset = 0
        lower_bounds = {}
        for bucket in buckets:
            midpoint = row_offset + bucket.n_rows // 2
            lower_bounds.setdefault(
                midpoint * self.connections // total_rows, bucket.lowest
            )
            row_offset += bucket.n_rows
        boundaries = sorted(lower_bounds.values())[1:]
        if not boundaries:
            return ["1 = 1"]
        return [
            f"({id_col} < {boundaries[0]} OR {id_col} IS NULL)",
            *(
                f"{id_col} >= {start} AND {id_col} < {end}"
                for start, end in pairwise(boundaries)
            ),
            f"{id_col} >= {boundaries[-1]}",
        ]

    def _student_buckets(self, spark: SparkSession, table: str) -> list[_Bucket]:
        """Compute a student ID histogram in the database, with finer buckets in dense ranges."""
        id_col = self._quoted(RANGE_COLUMN)

        def fetch_buckets(
            parent_expr: str, bucket_expr: str, predicate: str
        ) -> list[_Bucket]:
            sql = f"SELECT {id_col} AS id, {parent_expr} AS parent, {bucket_expr} AS step FROM {table}"
            buckets_df = self._query(
                spark,
                "SELECT MIN(id) AS lowest, MAX(id) AS highest, COUNT(*) AS n "
                f"FROM ({sql} WHERE {predicate}) ids GROUP BY parent, step",
            )
            return [_Bucket(*map(int, row)) for row in buckets_df.collect()]

        buckets = fetch_buckets("0", "0", f"{id_col} IS NOT NULL")
        max_rows = (
            MAX_BUCKET_FRACTION
            * sum(bucket.n_rows for bucket in buckets)
            / self.connections
        )
        while oversized := [
            b for b in buckets if b.n_rows > max_rows and b.lowest < b.highest
        ]:
            width = (
                max(b.highest - b.lowest for b in oversized) // BUCKETS_PER_COUNT + 1
            )
            filters = [
                f"{id_col} BETWEEN {b.lowest} AND {b.highest}" for b in oversized
            ]
            cases = " ".join(
                f"WHEN {condition} THEN {i}" for i, condition in enumerate(filters)
            )
            refined = fetch_buckets(
                f"CASE {cases} END", f"FLOOR({id_col} / {width})", " OR ".join(filters)
            )
            buckets = sorted(set(buckets).difference(oversized).union(refined))
        return buckets

    def _require(self, spark: SparkSession, *tables: Table) -> None:
        if missing := {table.name for table in tables} - self.table_names(spark):
            raise LookupError(f"the database lacks the tables {sorted(missing)}")

    def _query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({sql}) fetched", properties=self._properties
        )

    def _total(self, column: str) -> str:
        return f"SUM(CAST({self._quoted(column)} AS {self.dialect.big_integer}))"

    def _quoted(self, identifier: str) -> str:
        return f"{self.dialect.quote}{identifier}{self.dialect.quote}"

    @property
    def _properties(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.dialect.options, **self.options}
