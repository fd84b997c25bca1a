"""Write a stream to warehouse tables with exactly-once semantics.

On restart, Spark replays the in-flight batch. Each table commits the batch id atomically with the
batch's rows, so replays can be detected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from playmart.session import is_single_process
from playmart.sources.warehouse import StoredTable, Warehouse

# Applied unless already set on the session. The default state store keeps all state on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents queries that start concurrently from unsetting each other's settings.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a named stream."""

    stream: str
    number: int
    rows: DataFrame

    def is_in(self, table: StoredTable) -> bool:
        """Return whether the table has committed this batch. Only the last batch is ever replayed."""
        last_batch_id = table.current().notes.get(self._note, -1)
        if last_batch_id > self.number:
            raise RuntimeError(f"{table.spec.name} is ahead of its stream's checkpoint")
        return last_batch_id == self.number

    def publish(
        self, table: StoredTable, folders: Sequence[str], append: bool = False
    ) -> None:
        """Publish this batch's output to the table, unless an earlier attempt already did."""
        if not self.is_in(table):
            table.publish(folders, append=append, **{self._note: self.number})

    def append(self, table: StoredTable, df: DataFrame) -> None:
        # Write replayed batches too, because Spark saves a batch's state only when it is consumed.
        self.publish(table, table.write(df), append=True)

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        self.publish(table, table.write(df))

    @property
    def _note(self) -> str:
        return f"last_batch_of_{self.stream}"


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of the available data, then stop the query.

    The checkpoint is stored in the warehouse under `_streams/<stream_name>`, and the next call
    resumes from it.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation", (warehouse.folder / "_streams" / stream_name).path
        )
        .trigger(availableNow=True)
        .foreachBatch(
            lambda df, batch_id: process_batch(MicroBatch(stream_name, batch_id, df))
        )
    )
    with _QUERY_START_LOCK, _use_state_settings(warehouse.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_single_process(spark):
        # Each partition opens its own state stores, so the default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
