"""Write a feed's lines to its staging and quarantine tables in a single pass."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.ingest.feeds import Feed
from playmart.ingest.records import (
    BLANK,
    LOADED,
    MALFORMED,
    REJECTED,
    UNREADABLE,
    parse_lines,
)
from playmart.schemas import TableSpec
from playmart.sources.raw_files import open_location
from playmart.sources.warehouse import (
    StoredTable,
    Warehouse,
    split_folders_by_partition,
)

log = logging.getLogger(__name__)

# Partition for files that could not be read. They are rejected, but a later run may retry them.
UNREAD = "unread"


@dataclass(frozen=True)
class ParsedLoad:
    """Parsed lines that have been written, partitioned by outcome, but not yet published."""

    warehouse: Warehouse
    feed: Feed
    folders: list[str]

    @property
    def lines(self) -> DataFrame:
        """All lines, as returned by `parse_lines`."""
        return self.warehouse.table(build_parsed_spec(self.feed)).read_folders(
            self.folders
        )

    def destinations(self) -> list[tuple[StoredTable, list[str]]]:
        """Return the quarantine and staging tables, each paired with its partition folders."""
        targets = [
            (self.feed.quarantine, {REJECTED, UNREAD}),
            (self.feed.staging, {LOADED}),
        ]
        return [
            (
                self.warehouse.table(spec),
                split_folders_by_partition(self.folders, partitions.__contains__)[0],
            )
            for spec, partitions in targets
        ]

    def publish(self) -> None:
        """Overwrite the quarantine and staging tables."""
        for table, folders in self.destinations():
            table.publish(folders)


def write_parsed(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> ParsedLoad:
    table = warehouse.table(build_parsed_spec(feed))
    is_unread = (F.col("reason") == UNREADABLE) & (F.col("line_no") == 0)
    partition = F.when(is_unread, UNREAD).otherwise(F.col("outcome"))
    return ParsedLoad(
        warehouse, feed, table.write(parse_lines(lines, feed.fields), partition)
    )


def stage_lines(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> DataFrame:
    """Overwrite the feed's staging and quarantine tables, and return all parsed lines."""
    load = write_parsed(warehouse, feed, lines)
    load.publish()
    return load.lines


def stage_files(warehouse: Warehouse, feed: Feed, location: str) -> dict[str, int]:
    """Stage the feed's files from a folder or archive, then log and return the delivery counts."""
    source = open_location(warehouse.spark, location, feed.files)
    parsed = stage_lines(warehouse, feed, source.lines())
    counts = compute_delivery_counts(source.listing, parsed).first().asDict()
    log.info("Staged %s: %s", feed.name, counts)
    if counts["files_unreadable"]:
        log.warning(
            "%d files of %s could not be read; see %s",
            counts["files_unreadable"],
            feed.name,
            feed.quarantine.name,
        )
    return counts


def stage_archive(warehouse: Warehouse, feed: Feed, data_dir: str) -> DataFrame:
    """Stage the feed's archive from `data_dir` and return the staging table."""
    stage_files(warehouse, feed, feed.archive_in(data_dir))
    return warehouse.table(feed.staging).read()


def compute_delivery_counts(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one row of found and ignored file counts plus the `line_count_aggs` metrics.

    The file counts include empty files.
    """
    outcomes = parsed.select("outcome", "reason")
    return outcomes.unionByName(
        listing.select("selected"), allowMissingColumns=True
    ).agg(
        F.count_if("selected").alias("files_found"),
        F.count_if(~F.col("selected")).alias("files_ignored"),
        *line_count_aggs(),
    )


def line_count_aggs() -> list[Column]:
    """Return count aggregates for parsed lines. Lines read always equal loaded plus rejected."""
    is_unreadable = F.col("reason").eqNullSafe(UNREADABLE)
    is_read = (F.col("outcome") != BLANK) & ~is_unreadable
    return [
        F.count_if(is_unreadable).alias("files_unreadable"),
        F.count_if(is_read).alias("lines_read"),
        F.count_if(is_read & ~F.col("reason").eqNullSafe(MALFORMED)).alias(
            "records_parsed"
        ),
        F.count_if(F.col("outcome") == LOADED).alias("records_loaded"),
        F.count_if(is_read & (F.col("outcome") == REJECTED)).alias("lines_rejected"),
    ]


def build_parsed_spec(feed: Feed) -> TableSpec:
    return feed.staging.with_types(**feed.quarantine.columns, outcome="string")
