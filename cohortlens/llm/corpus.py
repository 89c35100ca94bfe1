"""Shared helpers for corpus operators: table reads, tokenizer files and size-aware joins."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import files
from cohortlens.runtime import materialise

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BROADCAST_ROWS = 500_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to bound off-heap memory, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve a tokenizer file in ``folder`` or $TOKENIZER_DIR. Only the driver reads it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return F.make_valid_utf8(text_or_empty(column))


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialise a lookup table of a few fixed-width columns for joining to a large table.

    The table is broadcast only if it has at most ``BROADCAST_ROWS`` rows and the session allows
    broadcast joins. Otherwise both sides of the join are plain shuffles, the only plan in which
    adaptive query execution handles skewed keys. It can't if a side comes directly from an aggregate.
    """
    # An Observation would avoid the count, but it makes the session unserialisable, and MLlib
    # classifiers hold a reference to the session.
    rows = materialise(rows)
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        F.broadcast(rows)
        if broadcast_enabled and rows.count() <= BROADCAST_ROWS
        else rows
    )
