"""Ingest jobs over the raw files archived in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.ingest import ledger, reports
from playmart.ingest.feeds import EVENTS, SONGS, Feed
from playmart.ingest.staging import stage_archive, stage_lines
from playmart.sources.datasets import LOG_UPLOADS, read_dataset
from playmart.sources.filesystem import Folder
from playmart.sources.frames import repartition_if_needed, union_all
from playmart.sources.raw_files import open_location, split_lines
from playmart.sources.warehouse import Warehouse


def scan_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of the event files selected for staging."""
    return _read_archive_lines(spark, EVENTS, data_dir)


def scan_song_files(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Return the raw lines of the song files selected for staging; null if unreadable."""
    return _read_archive_lines(spark, SONGS.with_pattern(pattern), data_dir)


def stage_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the raw event files into `staging_events`, quarantining bad lines."""
    return stage_archive(Warehouse(spark, warehouse), EVENTS, data_dir)


def stage_songs(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Load the raw song files into `staging_songs`, quarantining bad lines and files."""
    return stage_archive(
        Warehouse(spark, warehouse), SONGS.with_pattern(pattern), data_dir
    )


def rejected_records(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage both feeds and return rejected lines and files, with reasons, for redelivery."""
    target = Warehouse(spark, warehouse)

    def stage_and_read_quarantine(feed: Feed) -> DataFrame:
        stage_lines(target, feed, _read_archive_lines(spark, feed, data_dir))
        return (
            target.table(feed.quarantine)
            .read()
            .select(F.lit(feed.name).alias("source"), "*")
        )

    return union_all(
        run_concurrently(spark, stage_and_read_quarantine, [EVENTS, SONGS])
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files found, lines read, records parsed and records loaded for each feed."""
    return union_all(
        reports.compute_feed_metrics(spark, feed, feed.archive_in(data_dir))
        for feed in (EVENTS, SONGS)
    )


def reconcile_delivered_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage a delivery, from `log_data` and `song_data` if present, and reconcile every file."""

    def resolve_path(feed: Feed) -> str:
        folder = Folder(spark, data_dir) / feed.files.top_folder
        return folder.path if folder.exists() else feed.archive_in(data_dir)

    return ledger.stage_and_reconcile(
        Warehouse(spark, warehouse), resolve_path(EVENTS), resolve_path(SONGS)
    )


def skip_unreadable_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage device uploads up to each file's first read error and report per-file outcomes."""
    uploads = read_dataset(spark, data_dir, LOG_UPLOADS)
    parsed = stage_lines(
        Warehouse(spark, warehouse), EVENTS, split_lines(repartition_if_needed(uploads))
    )
    return reports.summarise_file_outcomes(uploads, parsed)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types observed in the raw event files."""
    return reports.profile_schema_drift(
        _read_archive_lines(spark, EVENTS, data_dir), EVENTS
    )


def _read_archive_lines(spark: SparkSession, feed: Feed, data_dir: str) -> DataFrame:
    return open_location(spark, feed.archive_in(data_dir), feed.files).lines()
