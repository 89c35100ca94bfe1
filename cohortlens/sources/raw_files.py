"""Read CSV files or workbooks recursively from a folder, identifying each by its path."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cohortlens.operators.combine import left_join_skewed, union_by_name
from cohortlens.runtime import materialise, create_local_df
from cohortlens.schema import CSV_FILES, WORKBOOKS, Table

PATTERNS = {CSV_FILES: "*.csv", WORKBOOKS: "*.xlsx"}
LINES_PER_PART = 1000


def read(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Return one row per workbook, or per CSV file part as expected by ``sources.deliveries``."""
    if table is CSV_FILES:
        return _read_csv_parts(spark, [folder])
    files = _read_binary_files(spark.read, folder, PATTERNS[table]).select(
        "file_name", "content"
    )
    return files.unionByName(
        _find_empty_files(files, files).withColumn("content", F.lit(b""))
    )


def read_csv_batch(file_names: DataFrame) -> DataFrame:
    """Read the few files listed in one micro-batch of ``stream_file_names`` as CSV parts."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.file_name)
        for row in file_names.collect()
    ]
    return _read_csv_parts(file_names.sparkSession, paths)


def stream_file_names(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the ``file_name`` and ``table_name`` of non-empty CSV files as they arrive."""
    return _read_binary_files(reader, folder, PATTERNS[CSV_FILES]).select(
        "file_name", _extract_table_name()
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list file names, sizes and modification times without opening any file."""
    files = _read_binary_files(spark.read, list(paths), "*")
    return files.select(
        "file_name", "length", F.unix_millis("modificationTime").alias("changed")
    )


def _read_csv_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files of any size in splits. Each must be UTF-8 and named after its table."""
    text = spark.read.text(
        paths,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=PATTERNS[CSV_FILES],
    )
    lines = _add_line_numbers(text)
    numbered_line = F.struct("line_no", "line")
    headers = (
        lines.filter(~F.col("line").isin("\n", "\r\n"))
        .groupBy("file_name")
        .agg(F.min(numbered_line).alias("header"))
    )
    part_offset = F.floor((F.col("line_no") - 1) / LINES_PER_PART) * LINES_PER_PART
    bodies = lines.groupBy("file_name", part_offset.alias("before")).agg(
        F.array_join(F.sort_array(F.collect_list(numbered_line))["line"], "").alias(
            "body"
        )
    )
    is_after_header = F.coalesce(
        F.col("header.line_no") <= F.col("before"), F.lit(False)
    )
    parts = left_join_skewed(bodies, headers, ["file_name"]).select(
        "file_name",
        F.concat_ws("", F.when(is_after_header, F.col("header.line")), "body").alias(
            "content"
        ),
        (F.col("before") - is_after_header.cast("int")).alias("line_offset"),
    )
    all_parts = union_by_name([parts, _find_empty_files(text, lines)]).fillna(
        {"content": "", "line_offset": 0}
    )
    return materialise(all_parts.select("*", _extract_table_name()))


def _add_line_numbers(text: DataFrame) -> DataFrame:
    """Number lines within each split, then offset by the line count of the file's earlier splits."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = materialise(
        text.select(
            F.replace(path, F.lit(":///"), F.lit(":/")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("line"),
        )
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("n"), F.max("place").alias("last"))
        .select("file_name", "split", (cumulative_count - F.col("last")).alias("shift"))
    )
    return left_join_skewed(lines, split_offsets, ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def _find_empty_files(scan: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Return the names of empty files, which Spark lists as inputs but skips when reading."""
    paths = (unquote(uri).replace(":///", ":/", 1) for uri in scan.inputFiles())
    input_files = create_local_df(scan.sparkSession, zip(paths), "file_name string")
    return input_files.join(
        loaded_rows.select("file_name").distinct(), "file_name", "anti"
    )


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, location: str | list[str], pattern: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(location)
        .withColumnRenamed("path", "file_name")
    )


def _extract_table_name() -> Column:
    return F.regexp_extract("file_name", r"([^/]*)\.csv\z", 1).alias("table_name")
