"""Write streams to batch-numbered tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.runtime import create_local_df
from cohortlens.sinks.batches import BatchedTable
from cohortlens.sinks.folder import OutputFolder

# State grows with the number of students, so RocksDB keeps it off-heap. Row count tracking is
# disabled because it costs a lookup on every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. Without an ``interval``, the query stops once it has caught up."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    updates: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    out: OutputFolder,
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` with the batch number and updated rows of each micro-batch.

    Batch numbers start at 1; batch 0 is reserved for a table's initial content. On restart, Spark
    replays the unfinished batch with the same number and rows, so ``process_batch`` must overwrite
    its output to be idempotent. No watermark is set, so late data is never dropped.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", out.path("_stream"))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_id + 1, batch_df))
    )
    with _apply_state_store_defaults(out.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_or_create_table(
    folder: OutputFolder, template_df: DataFrame, key: list[str]
) -> BatchedTable:
    """Open the table in ``folder``, or create an empty one with the schema of ``template_df``."""
    empty_df = create_local_df(
        folder.spark, [], template_df.schema.toNullable().toDDL()
    )
    return BatchedTable.starting_with(folder, lambda: empty_df, key)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a starting query clones the session."""
    unset_keys = [
        name for name in STATE_STORE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, STATE_STORE_DEFAULTS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
