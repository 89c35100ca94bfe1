"""Spark session helpers for checkpointing, repartitioning, local DataFrames and concurrent jobs."""

import pickle
import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_CALLS = 10
# Python RDD records are already bytes in the JVM. Serialising them again adds a copy on every pass.
PICKLED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

T = TypeVar("T")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName("cohortlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be accessible to all executors. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint that survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_full_width(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions`` partitions for compute-heavy processing.

    Without an explicit count, adaptive query execution would coalesce by size into a few tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for metadata or model parameters, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def pickle_once(func: Callable[..., T]) -> Callable[..., T]:
    """Return a wrapper around a pre-pickled ``func`` to avoid pickling its code for every job.

    Pass only plain data as arguments: this library's objects are pickled with their class code.
    """
    pickled_func = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(pickled_func)(*args)


def run_in_parallel(
    spark: SparkSession,
    calls: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_CALLS,
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation.

    The calls inherit the caller's job group and tags. Results keep the order of ``calls``.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]
