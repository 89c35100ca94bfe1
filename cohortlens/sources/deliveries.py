"""Parse delivered CSV files into typed rows and validate every line.

The input has one row per file: ``file_name``, ``table_name`` and ``content``. A file may also be
split into parts that each repeat its header. A part's ``line_offset`` then converts its local line
numbers to file line numbers. In both cases the content is split into chunks of lines before
parsing, so a large file is distributed across many tasks.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import csv_text
from cohortlens.functions.numeric import NUMBER_TYPES, parse_number
from cohortlens.functions.text import join_sorted_names
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.merging import first_per_key, last_per_key
from cohortlens.runtime import repartition_full_width
from cohortlens.schema import Table

LINEAGE_COLUMNS = ["file_name", "line_no"]
QUARANTINE_COLUMNS = [*LINEAGE_COLUMNS, "table_name", "reason", "line"]
DUPLICATE = "duplicate_key"
LINES_PER_CHUNK = 1000


def filter_by_tables(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter files or lines to those that belong to one of ``tables``."""
    return files.filter(_belongs_to_tables(tables))


def file_names(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``file_name`` and ``table_name``."""
    return files.filter(_line_offset(files) == 0).select("file_name", "table_name")


def check_headers(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Report each file's data line count, missing and extra columns, and whether it is valid."""
    required = _case_by_table(tables, lambda table: F.lit(table.required))
    lines = F.array_remove(csv_text.split_lines(F.col("text")), "")
    n_lines = F.greatest(F.size(lines) - 1, F.lit(0))
    return (
        _with_header(filter_by_tables(files, tables))
        .select("file_name", "table_name", "header", n_lines.alias("n_lines"))
        .groupBy("file_name", "table_name")
        .agg(F.sum("n_lines").alias("n_lines"), F.max("header").alias("header"))
        .select(
            "file_name",
            "table_name",
            "n_lines",
            join_sorted_names(F.array_except(required, "header")).alias("missing"),
            join_sorted_names(F.array_except("header", required)).alias("extra"),
        )
        .withColumn("ok", (F.col("missing") == "") & (F.col("n_lines") > 0))
    )


def parse_lines(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse the files of all ``tables`` in a single pass, returning one row per data line.

    Each row has the lineage columns, the raw line, ``cells`` (the fields in the table's column
    order) and ``reason`` (the rejection reason, or null if the line is valid).
    """
    line = F.col("line")
    cells = F.transform(
        "places", lambda position: _null_if_empty(F.get("fields", position))
    )
    types = _case_by_table(tables, lambda table: F.lit(list(table.columns.values())))
    is_malformed = ~csv_text.is_well_quoted(line) | (
        F.size("fields") != F.col("n_fields")
    )
    has_invalid_number = F.array_contains(
        F.zip_with("cells", types, _is_invalid_number), True
    )
    has_null_key = _case_by_table(
        tables, lambda table: _any(_raw_cell(table, c).isNull() for c in table.key)
    )
    reason = (
        F.when(F.array_contains("places", -1), "missing_column")
        .when(is_malformed, "malformed")
        .when(has_invalid_number, "bad_number")
        .when(has_null_key, "null_key")
    )
    return (
        _data_lines(filter_by_tables(files, tables), tables)
        .withColumn("fields", csv_text.split_fields(line))
        .withColumn("cells", cells)
        .select(*LINEAGE_COLUMNS, "table_name", reason.alias("reason"), "line", "cells")
    )


def deduplicate_keep_first(lines: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid rows, keeping the first delivered row per primary key."""
    return _accepted_rows(lines, table, first_per_key)


def latest_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid rows, keeping the last delivered row per primary key."""
    return _accepted_rows(lines, table, last_per_key)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reason."""
    return lines.filter(F.isnotnull("reason")).select(QUARANTINE_COLUMNS)


def rejected_and_duplicate_lines(
    lines: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the rejected and duplicate-key lines that ``deduplicate_keep_first`` drops.

    Duplicates are found by joining on the unique lineage columns, so hot keys cause no join skew.
    """
    keyed_tables = [table for table in tables if table.key]
    if not keyed_tables:
        return rejected_lines(lines)
    key = _case_by_table(
        keyed_tables,
        lambda t: F.array(*(_typed_cell(t, name).cast("string") for name in t.key)),
    )
    valid_lines = filter_by_tables(lines, keyed_tables).filter(F.isnull("reason"))
    line_keys = valid_lines.select("table_name", key.alias("key"), *LINEAGE_COLUMNS)
    first_occurrences = first_per_key(
        line_keys, ["table_name", "key"], LINEAGE_COLUMNS
    ).select(LINEAGE_COLUMNS)
    duplicates = valid_lines.join(
        first_occurrences, LINEAGE_COLUMNS, "anti"
    ).withColumn("reason", F.lit(DUPLICATE))
    return union_by_name([rejected_lines(lines), duplicates.select(QUARANTINE_COLUMNS)])


def _accepted_rows(
    lines: DataFrame, table: Table, deduplicate: Callable[..., DataFrame]
) -> DataFrame:
    typed_columns = (_typed_cell(table, name).alias(name) for name in table.columns)
    rows = (
        filter_by_tables(lines, [table])
        .filter(F.isnull("reason"))
        .select(*typed_columns, *LINEAGE_COLUMNS)
    )
    return (deduplicate(rows, table.key, LINEAGE_COLUMNS) if table.key else rows).drop(
        *LINEAGE_COLUMNS
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Return each file's ``text`` with its header's line number and column names."""
    text = csv_text.strip_bom(F.col("content"))
    header_no, header_line = csv_text.get_first_line(F.col("text"))
    column_names = F.when(F.col("header") != "", csv_text.split_fields(F.col("header")))
    return (
        files.withColumn("line_offset", _line_offset(files))
        .select("file_name", "table_name", "line_offset", text.alias("text"))
        .withColumns({"header_no": header_no, "header": header_line})
        .withColumn("header", column_names.otherwise(F.array()))
    )


def _data_lines(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the numbered data lines with each column's field position (-1 if missing)."""
    columns = _case_by_table(tables, lambda table: F.lit(list(table.columns)))
    positions = F.transform(
        columns, lambda name: F.array_position("header", name).cast("int") - 1
    )
    chunks = csv_text.split_chunks(F.col("text"), LINES_PER_CHUNK)
    chunked = _with_header(files).select(
        "file_name",
        "table_name",
        "header_no",
        "line_offset",
        F.size("header").alias("n_fields"),
        positions.alias("places"),
        F.posexplode(chunks).alias("chunk_no", "chunk"),
    )
    return (
        repartition_full_width(chunked, "file_name", "chunk_no")
        .select(
            "*",
            F.posexplode(csv_text.split_lines(F.col("chunk"))).alias("offset", "line"),
        )
        .withColumn(
            "line_no", F.col("chunk_no") * LINES_PER_CHUNK + F.col("offset") + 1
        )
        .filter((F.col("line_no") > F.col("header_no")) & (F.col("line") != ""))
        .withColumn("line_no", F.col("line_no") + F.col("line_offset"))
    )


def _line_offset(files: DataFrame) -> Column:
    return F.col("line_offset") if "line_offset" in files.columns else F.lit(0)


def _raw_cell(table: Table, column: str) -> Column:
    return F.get("cells", list(table.columns).index(column))


def _typed_cell(table: Table, column: str) -> Column:
    return _raw_cell(table, column).try_cast(table.columns[column])


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _is_invalid_number(text: Column, data_type: Column) -> Column:
    parse_failures = (
        F.when(data_type == name, parse_number(text, name).isNull())
        for name in NUMBER_TYPES
    )
    return text.isNotNull() & F.coalesce(*parse_failures, F.lit(False))


def _belongs_to_tables(tables: Sequence[Table]) -> Column:
    return F.col("table_name").isin([table.name for table in tables])


def _case_by_table(
    tables: Sequence[Table], build_expr: Callable[[Table], Column]
) -> Column:
    return F.coalesce(
        *(F.when(_belongs_to_tables([table]), build_expr(table)) for table in tables)
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
