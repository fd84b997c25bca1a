"""Replay a stored Parquet table as a stream to backfill a streaming table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from playmart.schemas import TableSpec
from playmart.sources.filesystem import Folder
from playmart.sources.frames import estimate_size_bytes
from playmart.sources.raw_files import NO_FILE_AGE_LIMIT_OPTIONS
from playmart.sources.warehouse import Warehouse

BATCH_BYTES = 32 << 30

_MIN_BATCHES = 3


def replay_table(
    warehouse: Warehouse, path: str, spec: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the columns of `spec` from the table at `path` as a file stream.

    Each batch contains whole files, up to the smaller of `batch_bytes` and a third of the table,
    unless a single file is larger. A folder is streamed in place, including files added later.
    A single-file table is first split into chunks, stored in the warehouse under `spec.name`;
    `RuntimeError` is raised if the file has changed since the split. Every row is delivered
    exactly once, unmodified.
    """
    spark = warehouse.spark
    source = Folder(warehouse.spark, path)
    df = spark.read.schema(spec.ddl).parquet(path)
    if source.is_file():
        replay_copy = warehouse.table(spec)
        if not replay_copy.exists():
            rows_per_file = math.ceil(df.count() / _MIN_BATCHES)
            fingerprint = source.size_and_time()
            replay_copy.publish(
                replay_copy.write(df, maxRecordsPerFile=rows_per_file),
                cut_from=fingerprint,
            )
        snapshot = replay_copy.current()
        if snapshot.notes.get("cut_from") != source.size_and_time():
            raise RuntimeError(
                f"{path} has changed since it was streamed; deliver a folder of files"
            )
        df = replay_copy.read_folders(snapshot.folders)
        path = replay_copy.path_of(snapshot.folders[0])
    max_bytes_per_trigger = max(
        1, min(batch_bytes, estimate_size_bytes(df) // _MIN_BATCHES)
    )
    reader = spark.readStream.schema(spec.ddl).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)
