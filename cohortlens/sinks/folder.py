"""Read and write named datasets in a job's output folder."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens import files
from cohortlens.runtime import run_in_parallel, ensure_checkpoint_dir

# Override cluster defaults so that an overwrite removes all existing partitions and a successful
# write creates a _SUCCESS marker.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Standard CSV: escape quotes by doubling them and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under ``root``. Each write overwrites only the output with that name."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None, job: str) -> "OutputFolder":
        """Open ``out_dir``, defaulting to a unique run folder under the checkpoint directory."""
        if out_dir is None:
            out_dir = files.join(
                ensure_checkpoint_dir(spark), "cohortlens", f"{job}-{uuid.uuid4().hex}"
            )
        return cls(spark, str(out_dir))

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def child(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name))

    def store(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, which also truncates its lineage."""
        _overwrite_writer(rows, partition_by).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables in parallel with ``store``."""
        writes = [partial(self.store, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, writes)))

    def load(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def export_csv(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write CSV files, each with a header line."""
        _overwrite_writer(rows, partition_by).csv(self.path(name), **CSV_OPTIONS)


def _overwrite_writer(rows: DataFrame, partition_by: Sequence[str]):
    writer = rows.write.mode("overwrite").options(**WRITE_OPTIONS)
    return writer.partitionBy(*partition_by) if partition_by else writer
