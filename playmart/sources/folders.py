"""List a folder and read its files as numbered lines, without copying or shuffling the text.

Spark's built-in text source is unsuitable: it has no line numbers, ignores empty files and names
that start with `_`, and either fails on a corrupt file or skips it silently. Tasks therefore read
through PyArrow, which supports local disks, HDFS and the common object stores.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.filesystem import Folder
from playmart.sources.frames import create_small_df
from playmart.sources.scratch import materialise

# Pickle task functions by value so that this module need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 128 << 20

_ENTRIES = "name string, is_folder boolean, bytes bigint, modified bigint"
_LINES = "name string, line_no bigint, line string"
_SURVEYED = "name string, start bigint, end bigint, lines bigint, is_cut boolean, failed boolean"

_LEVELS_SPREAD = 2
_OPEN_COST_BYTES = 1 << 16
_READ_BYTES = 1 << 20
_COMPRESSED = r"\.(gz|bz2|zst|lz4)\z"


def list_folder(folder: Folder) -> DataFrame:
    """List files recursively, with their relative `name`, size in `bytes` and `modified` time."""
    spark = folder.spark
    entries = create_small_df(
        spark, [{"name": "", "is_folder": True}] * folder.exists(), _ENTRIES
    )
    for _ in range(_LEVELS_SPREAD):
        entries = entries.mapInArrow(
            partial(_expand_folders, folder.uri(), False), _ENTRIES
        )
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "name")
    entries = entries.mapInArrow(partial(_expand_folders, folder.uri(), True), _ENTRIES)
    return materialise(entries.filter("NOT is_folder").drop("is_folder"))


def read_files(folder: Folder, files: DataFrame) -> DataFrame:
    """Read files listed by `list_folder` into rows of `name`, `line_no` and `line`.

    Lines end at LF or CRLF. The first invalid UTF-8 line is returned as null and the rest of the
    file is skipped. A read failure produces a null line with `line_no` 0. Large files are read in
    parallel blocks, after an initial pass that counts the lines in each block.
    """
    file_count, total_bytes, max_bytes = files.agg(
        F.count("*"), F.sum("bytes"), F.max("bytes")
    ).first()
    if not total_bytes:
        return create_small_df(folder.spark, [], _LINES)
    cost_bytes = total_bytes + file_count * _OPEN_COST_BYTES
    num_cores = folder.spark.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(cost_bytes / BLOCK_BYTES),
        min(num_cores, math.ceil(cost_bytes / _READ_BYTES)),
    )

    is_single_block = (F.col("bytes") <= BLOCK_BYTES) | F.col("name").rlike(_COMPRESSED)
    blocks = files.filter(is_single_block).selectExpr(
        "name",
        "0L AS start",
        f"{2**63 - 1}L AS end",
        "0L AS lines_before",
        "false AS failed",
    )
    if max_bytes > BLOCK_BYTES:
        blocks = blocks.unionByName(
            _compute_block_line_offsets(
                folder, files.filter(~is_single_block), num_partitions
            )
        )
    read_partition = partial(_read_blocks, folder.uri())
    return blocks.repartition(num_partitions, "name", "start").mapInArrow(
        read_partition, _LINES
    )


def _compute_block_line_offsets(
    folder: Folder, files: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute `lines_before` for each block, dropping those after a file's first corrupt block."""
    block_stats = materialise(
        files.selectExpr(
            "name", f"explode(sequence(0L, bytes - 1, {BLOCK_BYTES})) AS start"
        )
        .withColumn("end", F.col("start") + BLOCK_BYTES)
        .repartition(num_partitions, "name", "start")
        .mapInArrow(partial(_count_block_lines, folder.uri()), _SURVEYED)
    )
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_stats.withColumn(
            "lines_before", F.zeroifnull(F.sum("lines").over(preceding_window))
        )
        .withColumn(
            "breaks_before",
            F.count_if(F.expr("is_cut OR failed")).over(preceding_window),
        )
        .filter("breaks_before = 0")
        .select("name", "start", "end", "lines_before", "failed")
    )


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    system, root = FileSystem.from_uri(uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for name in batch["name"].filter(is_folder).to_pylist():
            selector = FileSelector(f"{root}/{name}".rstrip("/"), recursive=recursive)
            entries = [
                {
                    "name": entry.path.removeprefix(f"{root}/"),
                    "is_folder": entry.type == FileType.Directory,
                    "bytes": entry.size or 0,
                    "modified": entry.mtime_ns,
                }
                for entry in system.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _count_block_lines(uri: str, batches: Iterator) -> Iterator[pa.RecordBatch]:
    system, root = FileSystem.from_uri(uri)
    for block in (block for batch in batches for block in batch.to_pylist()):
        stats = {"lines": 0, "is_cut": False, "failed": False}
        try:
            for lines in _block_lines(system, root, block):
                stats["lines"] += len(lines)
                stats["is_cut"] = lines[-1] is None
        except OSError:
            stats["failed"] = True
        yield pa.RecordBatch.from_pylist([block | stats])


def _read_blocks(uri: str, batches: Iterator) -> Iterator[pa.RecordBatch]:
    def build_line_batch(name: str, first_line_no: int, lines: list) -> pa.RecordBatch:
        line_numbers = np.arange(first_line_no, first_line_no + len(lines))
        columns = [
            pa.repeat(name, len(lines)),
            line_numbers,
            pa.array(lines, pa.string()),
        ]
        return pa.record_batch(columns, names=["name", "line_no", "line"])

    system, root = FileSystem.from_uri(uri)
    for block in (block for batch in batches for block in batch.to_pylist()):
        line_offset = block["lines_before"]
        failed = block["failed"]
        try:
            for lines in _block_lines(system, root, block):
                yield build_line_batch(block["name"], line_offset + 1, lines)
                line_offset += len(lines)
        except OSError:
            failed = True
        if failed:
            yield build_line_batch(block["name"], 0, [None])


def _block_lines(
    system: FileSystem, root: str, block: dict
) -> Iterator[list[bytes | None]]:
    """Yield batches of lines that start within a block, ending with None on invalid UTF-8."""
    path = f"{root}/{block['name']}"
    position = block["start"]
    end = block["end"]
    source = (
        system.open_input_file(path) if position else system.open_input_stream(path)
    )
    with io.BufferedReader(source) as reader:
        if position:
            position = reader.seek(position - 1) + len(reader.readline())
        while position < end and (
            chunk := reader.read(min(_READ_BYTES, end - position))
        ):
            chunk += b"" if chunk.endswith(b"\n") else reader.readline()
            position += len(chunk)
            chunk = chunk.replace(b"\r\n", b"\n").removesuffix(b"\n")
            try:
                chunk.decode()
            except UnicodeDecodeError as error:
                yield [*chunk[: error.start].split(b"\n")[:-1], None]
                return
            yield chunk.split(b"\n")
