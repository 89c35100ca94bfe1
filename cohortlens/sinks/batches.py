"""Incremental Parquet tables written as numbered batches, one partition directory per batch.

Rewriting a batch overwrites it, so retries after an interruption are idempotent. Readers see only
committed batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens import files
from cohortlens.operators.merging import last_per_key, upsert_rows
from cohortlens.runtime import materialise
from cohortlens.sinks.folder import OutputFolder

BATCH_COLUMN = "batch"
SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class BatchedTable:
    """A table that upserts batches on ``key`` (last write wins), or appends them if it has no key.

    An upsert writes only the incoming rows. Every ``SNAPSHOT_INTERVAL`` batches it writes a full
    snapshot instead, so readers merge only the latest snapshot and the batches after it.
    """

    folder: OutputFolder
    key: Sequence[str] = ()

    @classmethod
    def starting_with(
        cls,
        folder: OutputFolder,
        load_initial: Callable[[], DataFrame],
        key: Sequence[str] = (),
    ) -> "BatchedTable":
        """Open the table in ``folder``, writing ``load_initial()`` as batch 0 on first use."""
        table = cls(folder, key)
        if table.last_batch() is None:
            table.write(0, load_initial())
        return table

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if no batch has been committed."""
        return max(self._finished(), default=None)

    def has(self, batch: int) -> bool:
        return batch in self._finished()

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write ``rows`` as batch number ``batch``. The rows must not contain duplicate keys."""
        if (
            self.key
            and batch % SNAPSHOT_INTERVAL == 0
            and (previous := self._needed(batch - 1))
        ):
            rows = upsert_rows(self._merged(previous), materialise(rows), self.key)
        self.folder.store(f"{BATCH_COLUMN}={batch}", rows)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table's current state, or its state after batch ``as_of``."""
        batches = self._needed(as_of)
        if not batches:
            raise FileNotFoundError(f"no batch has been written to {self.folder.root}")
        return self._merged(batches)

    def written(self, batch: int) -> DataFrame:
        """Read the rows stored in a single batch."""
        return self._versions([batch]).drop(BATCH_COLUMN)

    def _merged(self, batches: list[int]) -> DataFrame:
        snapshot, *deltas = batches
        if not self.key or not deltas:
            return self._versions(batches).drop(BATCH_COLUMN)
        updates_df = self._versions(deltas)
        if len(deltas) > 1:
            updates_df = last_per_key(updates_df, self.key, [BATCH_COLUMN])
        return upsert_rows(self._versions([snapshot]), updates_df, self.key).drop(
            BATCH_COLUMN
        )

    def _needed(self, as_of: int | None = None) -> list[int]:
        batches = [
            batch for batch in self._finished() if as_of is None or batch <= as_of
        ]
        snapshots = [
            batch for batch in batches if self.key and batch % SNAPSHOT_INTERVAL == 0
        ]
        return [batch for batch in batches if batch >= max(snapshots, default=0)]

    def _finished(self) -> list[int]:
        """List committed batches. Writes are sequential, so only the last can be incomplete."""
        spark = self.folder.spark
        prefix = f"{BATCH_COLUMN}="
        names = files.list_directory(spark, self.folder.root)
        batches = sorted(
            int(name[len(prefix) :]) for name in names if name.startswith(prefix)
        )
        if batches and not files.exists(
            spark, files.join(self._path(batches[-1]), "_SUCCESS")
        ):
            batches.pop()
        return batches

    def _versions(self, batches: list[int]) -> DataFrame:
        reader = self.folder.spark.read.option("basePath", self.folder.root)
        return reader.parquet(*map(self._path, batches))

    def _path(self, batch: int) -> str:
        return self.folder.path(f"{BATCH_COLUMN}={batch}")
