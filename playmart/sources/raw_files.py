"""Read raw JSON Lines files into rows of `file_path`, `line_no` and `line`.

A location is either a folder of files or, if its name ends in `.parquet`, an archive that stores
such a folder as a table. Both produce the same rows. A null `line` marks where reading a file
failed; its `line_no` is 0 if the position is unknown.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import LATIN_1
from playmart.schemas import TableSpec
from playmart.sources import datasets
from playmart.sources.filesystem import Folder
from playmart.sources.folders import list_folder, read_files
from playmart.sources.frames import create_small_df, repartition_if_needed

# By default, a file stream ignores new files more than a week older than the latest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_GLOB_AS_REGEX = {"*": "[^/]*", "?": "[^/]", "{": "(?:", ",": "|", "}": ")"}


@dataclass(frozen=True)
class FileSet:
    """The set of files to read from a location.

    `pattern` is a glob relative to the location and supports `*`, `?` and `{a,b}`. `archive`
    defines the archive schema. Paths start with `top_folder` for both folders and archives.
    """

    pattern: str
    archive: TableSpec
    top_folder: str

    def selects(self) -> Column:
        """Return a predicate that matches `file_path` against the glob pattern."""
        glob = f"{self.top_folder}/{self.pattern}"
        regex = "".join(_GLOB_AS_REGEX.get(char, re.escape(char)) for char in glob)
        return F.col("file_path").rlike(rf"\A{regex}\z")


EVENT_FILES = FileSet("*.json", datasets.LOG_LINES, "log_data")
SONG_FILES = FileSet("A/{A,B}/{A,B,C}/*.json", datasets.SONG_FILES, "song_data")


class RawFolder:
    """A folder of raw files, listed once on first use. A missing folder is treated as empty."""

    def __init__(self, folder: Folder, files: FileSet) -> None:
        self.folder, self.files = folder, files

    @cached_property
    def listing(self) -> DataFrame:
        """One row per file, with its `file_path` and a `selected` flag for pattern matches."""
        listing_df = list_folder(self.folder).withColumn("file_path", self._path())
        return listing_df.withColumn("selected", self.files.selects())

    def lines(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read the lines of the selected files, optionally limited to a subset of `listing`."""
        selected_files = (self.listing if listing_df is None else listing_df).filter(
            "selected"
        )
        lines = read_files(self.folder, selected_files)
        return lines.select(self._path().alias("file_path"), "line_no", "line")

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a selected file is added, removed or rewritten."""
        return _compute_fingerprint(self.listing.filter("selected"))

    def _path(self) -> Column:
        return F.concat(F.lit(f"{self.files.top_folder}/"), "name")


class RawArchive:
    """A Parquet table with one row per file or per line. A missing archive is treated as empty."""

    def __init__(self, folder: Folder, files: FileSet) -> None:
        self.folder, self.files = folder, files

    @property
    def listing(self) -> DataFrame:
        """One row per file, with its `file_path` and a `selected` flag for pattern matches."""
        paths = self._rows.select("file_path").distinct()
        return paths.withColumn("selected", self.files.selects())

    def lines(self) -> DataFrame:
        selected_df = repartition_if_needed(self._rows.filter(self.files.selects()))
        return (
            split_lines(selected_df)
            if "content" in selected_df.columns
            else selected_df
        )

    def stream(self) -> DataFrame:
        """Stream the selected rows of an existing archive as Parquet files are added to it."""
        reader = self.folder.spark.readStream.schema(self.files.archive.ddl)
        # The streaming file source only accepts a single file if its path is a glob.
        parent, name = posixpath.split(self.folder.path)
        stream_df = reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(
            posixpath.join(parent, f"{{{name}}}")
        )
        return stream_df.filter(self.files.selects())

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a Parquet file is added, removed or rewritten."""
        if not self.folder.exists():
            return "no files"
        reader = self.folder.spark.read.format("binaryFile")
        file_metadata = reader.load(self.folder.path, recursiveFileLookup=True).drop(
            "content"
        )
        return f"{self.files.pattern} in {_compute_fingerprint(file_metadata)}"

    @cached_property
    def _rows(self) -> DataFrame:
        spark = self.folder.spark
        ddl = self.files.archive.ddl
        if not self.folder.exists():
            return create_small_df(spark, [], ddl)
        return spark.read.schema(ddl).parquet(self.folder.path)


def open_location(
    spark: SparkSession, location: str, files: FileSet
) -> RawFolder | RawArchive:
    folder = Folder(spark, location)
    return (RawArchive if folder.path.endswith(".parquet") else RawFolder)(
        folder, files
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Split small files, given as `file_path` and `content`, into lines on LF or CRLF.

    The first invalid UTF-8 line is returned as null and the rest of the file is skipped. Null
    content indicates an unreadable file. Empty files produce no rows.
    """
    # Latin-1 maps bytes to characters one to one, so the split preserves invalid UTF-8 bytes.
    text = F.decode(F.col("content").cast("binary"), LATIN_1)
    decoded_lines = F.transform(
        F.split(F.regexp_replace(text, r"\r?\n\z", ""), r"\r?\n"),
        lambda raw_line: F.try_validate_utf8(
            F.encode(raw_line, LATIN_1).cast("string")
        ),
    )
    first_invalid_pos = F.array_position(
        F.transform("lines", lambda line: line.isNull()), True
    )
    truncated_lines = F.when(
        first_invalid_pos > 0, F.slice("lines", 1, first_invalid_pos.cast("int"))
    )
    return (
        files.filter("content IS NULL OR octet_length(content) > 0")
        .select("file_path", decoded_lines.alias("lines"))
        .select(
            "file_path",
            F.posexplode_outer(F.coalesce(truncated_lines, "lines")).alias(
                "at", "line"
            ),
        )
        .selectExpr("file_path", "coalesce(at + 1L, 0L) AS line_no", "line")
    )


def _compute_fingerprint(files: DataFrame) -> str:
    combined_hash = F.bit_xor(F.xxhash64(*files.columns))
    return "{} files with hash {}".format(
        *files.agg(F.count("*"), combined_hash).first()
    )
