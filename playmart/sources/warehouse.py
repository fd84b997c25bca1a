"""Versioned Parquet tables with staged writes and atomic publishing.

Overwriting a Parquet folder deletes the old data before the new data is committed. Instead, each
load writes to its own folder, and a small manifest then lists the folders that make up the table:

    WAREHOUSE/users/load-3f9c.../part-00000.parquet
    WAREHOUSE/users/_versions/0000000007.json

Readers therefore see a consistent snapshot, even after a crash. Each table supports one writer at
a time. Old versions are retained until they are expired; see `retention`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.schemas import TableSpec
from playmart.sources.filesystem import Folder
from playmart.sources.frames import create_small_df
from playmart.sources.scratch import new_scratch_path

# The warehouse's run metadata folder, and the file that marks a run as finished.
RUNS_FOLDER, RUN_OUTCOME = "_runs", "outcome.json"
# Subfolder of a rejected load that holds its rejection report. Table scans ignore it.
REFUSAL_FOLDER = "_refused"

_LOAD_PREFIX = "load-"
_PARTITION_COLUMN = "part"
_PARTITION_MARKER = f"/{_PARTITION_COLUMN}="

# Snappy, the default codec, cannot compress the hexadecimal ids that make up much of a table.
_WRITER_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table. Version 0 means the table does not exist yet."""

    number: int
    ddl: str
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    key: str | None = None
    required: list[str] = field(default_factory=list)


class Warehouse:
    """A folder of tables. Defaults to a temporary location that lasts until the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_path(spark, "warehouse"))
        self._own_loads: set[str] = set()

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self, spec)

    def stored(self, name: str) -> StoredTable:
        """Look up a table by name, using its most recently published schema and constraints."""
        version = self._by_name(name).current()
        if not version.number:
            raise LookupError(f"{self.folder.path} has no table {name}")
        columns = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(version.ddl)
        }
        return self.table(
            TableSpec(name, columns, version.key, tuple(version.required))
        )

    def read(self, name: str) -> DataFrame:
        return self.stored(name).read()

    def table_names(self) -> list[str]:
        return [name for name in self.folder.names() if self._by_name(name).exists()]

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view of the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def compact(self, name: str) -> None:
        """Compact the files from repeated appends into a single load of well-sized files."""
        table = self.stored(name)
        df = table.read()
        if any(_PARTITION_MARKER in folder for folder in table.current().folders):
            partition_value = F.regexp_extract(
                "_metadata.file_path", rf"{_PARTITION_MARKER}([^/]*)/[^/]*\z", 1
            )
            partitioned_df = df.withColumn(_PARTITION_COLUMN, partition_value).hint(
                "rebalance", _PARTITION_COLUMN
            )
            table.publish(table.write(partitioned_df, F.col(_PARTITION_COLUMN)))
        else:
            table.publish(table.write(df.hint("rebalance")))

    def unused_folders(self) -> list[str]:
        """Return folders that no current version references: superseded, rejected or unfinished."""
        names = self.folder.names()
        referenced = {
            folder for name in names for folder in self._by_name(name).current().folders
        }
        return [
            (self.folder / folder).path
            for folder in sorted(self.written_folders() - referenced)
        ]

    def written_folders(self) -> set[str]:
        folders = set()
        for name in self.folder.names():
            for load_name in (self.folder / name).names(f"{_LOAD_PREFIX}*"):
                partitions = (self.folder / name / load_name).names(
                    f"{_PARTITION_COLUMN}=*"
                )
                folders.update(
                    [f"{name}/{load_name}/{partition}" for partition in partitions]
                    or [f"{name}/{load_name}"]
                )
        return folders

    def new_load(self, table_name: str) -> str:
        """Generate a unique load folder name for a table and track it as owned by this instance."""
        load_folder = f"{table_name}/{_LOAD_PREFIX}{uuid.uuid4().hex}"
        self._own_loads.add(load_folder)
        return load_folder

    def remove_if_own(self, folder: str) -> bool:
        """Remove a folder only if it came from this instance's `new_load`. Return True if removed."""
        is_owned = get_load_folder(folder) in self._own_loads
        if is_owned:
            (self.folder / folder).remove()
        return is_owned

    def _by_name(self, name: str) -> StoredTable:
        return self.table(TableSpec(name, {}))


class StoredTable:
    """A warehouse table. Folder paths are relative to the warehouse root to keep it relocatable."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spec = spec
        self._warehouse = warehouse
        self._root = warehouse.folder
        self._versions = warehouse.folder / spec.name / "_versions"

    def current(self) -> TableVersion:
        name = self._versions.last_name("*.json")
        return (
            TableVersion(**self._versions.read_json(name))
            if name
            else TableVersion(0, self.spec.ddl)
        )

    def versions(self) -> list[TableVersion]:
        """Return all published versions, oldest first."""
        return [
            TableVersion(**self._versions.read_json(name))
            for name in self._versions.names("*.json")
        ]

    def exists(self) -> bool:
        return self._versions.has_match("*.json")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        version = self.current()
        return self._scan(version.folders, version.ddl)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, whether or not they have been published."""
        return self._scan(folders, self.spec.ddl)

    def mark_refused(
        self, load_folder: str, reasons: dict, violations: DataFrame | None = None
    ) -> None:
        """Write a rejection report for a staged load that will never be published."""
        report_folder = self._root / load_folder / REFUSAL_FOLDER
        report_folder.create_json("verdict.json", reasons)
        if violations is not None:
            violations.write.parquet((report_folder / "violations").path)

    def path_of(self, folder: str) -> str:
        return (self._root / folder).path

    def write(
        self, df: DataFrame, part: Column | None = None, **options: Any
    ) -> list[str]:
        """Stage `df` without publishing it and return the new folders.

        If `part` is given, the output is partitioned by it, so later loads can read or replace
        individual partitions. `options` are passed to the Parquet writer.
        """
        load_folder = self._warehouse.new_load(self.spec.name)
        target = self._root / load_folder
        options = _WRITER_OPTIONS | options
        if part is None:
            df.selectExpr(*self.spec.casts).write.options(**options).parquet(
                target.path
            )
            return [load_folder]
        output_df = df.withColumn(_PARTITION_COLUMN, part).selectExpr(
            *self.spec.casts, _PARTITION_COLUMN
        )
        output_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            target.path
        )
        return [
            f"{load_folder}/{name}" for name in target.names(f"{_PARTITION_COLUMN}=*")
        ]

    def publish(
        self, folders: Sequence[str], *, append: bool = False, **notes: Any
    ) -> None:
        """Atomically replace the table's contents with `folders`, or append them.

        `notes` are stored as metadata in the same commit and carried over to later versions.
        """
        current_version = self.current()
        retained_folders = current_version.folders if append else []
        version_fields = (
            self.spec.ddl,
            [*retained_folders, *folders],
            {**current_version.notes, **notes},
        )
        new_version = TableVersion(
            current_version.number + 1,
            *version_fields,
            self.spec.key,
            list(self.spec.required),
        )
        self._versions.create_json(
            f"{new_version.number:010d}.json", asdict(new_version)
        )

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it from `df`."""
        if not self.exists():
            self.publish([] if df is None else self.write(df))

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite both data and schema without validation, and return the stored rows."""
        folders = self.write(df)
        self.publish(folders, **notes)
        return self.read_folders(folders)

    def _scan(self, folders: Sequence[str], ddl: str) -> DataFrame:
        spark = self._root.spark
        if not folders:
            return create_small_df(spark, [], ddl)
        return spark.read.schema(ddl).parquet(*map(self.path_of, folders))


def get_load_folder(folder: str) -> str:
    """Return the load folder for a path by stripping any partition suffix."""
    return folder.partition(_PARTITION_MARKER)[0]


def get_partition_value(folder: str) -> str:
    """Extract the `part` value from a partition folder path."""
    return folder.rpartition(_PARTITION_MARKER)[2]


def split_folders_by_partition(
    folders: Sequence[str], predicate: Callable[[str], bool]
) -> tuple[list, list]:
    """Split folders into (matched, unmatched) by applying `predicate` to their partition values."""
    matched, unmatched = [], []
    for folder in folders:
        (
            matched if predicate(folder.rpartition(_PARTITION_MARKER)[2]) else unmatched
        ).append(folder)
    return matched, unmatched
