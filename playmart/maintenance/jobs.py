"""Maintenance jobs for the tables of a data directory.

A table missing from the warehouse is seeded from its snapshot in the data directory, such as
`prior_users` for `users`. Existing tables are used as is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.concurrency import run_concurrently
from playmart.ingest.feeds import EVENTS, SONGS
from playmart.ingest.staging import stage_archive
from playmart.maintenance import backfill, dimensions, event_history, rematch
from playmart.maintenance.level_history import USER_LEVELS, build_level_history
from playmart.schemas import TableSpec
from playmart.sources import datasets
from playmart.sources.datasets import (
    read_catalog,
    read_dataset,
    read_events,
    read_staged,
)
from playmart.sources.frames import union_all
from playmart.sources.warehouse import Warehouse
from playmart.star.loading import PUBLISHED, reload_table
from playmart.star.profiles import MAIN

_PRIOR_DATASETS = {
    "users": datasets.PRIOR_USERS,
    "songs": datasets.PRIOR_SONGS,
    "artists": datasets.PRIOR_ARTISTS,
}


def reload_dimensions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reload users, songs and artists, each atomically, and list the rows stored afterwards."""
    target = Warehouse(spark, warehouse)
    events, catalog = read_staged(spark, data_dir)

    def reload_dimension(
        spec: TableSpec, df: DataFrame, name_col: str, detail_col: str
    ) -> DataFrame:
        table = _seed_from_prior(target, data_dir, spec).table(spec)
        result = reload_table(table, df)
        return table.read().select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).cast("string").alias("id"),
            F.lit(result.status == PUBLISHED).alias("reloaded"),
            F.col(name_col).alias("name"),
            F.col(detail_col).alias("detail"),
        )

    loads = [
        (schemas.USERS, MAIN.users(events), "last_name", "level"),
        (schemas.SONGS, MAIN.songs(catalog), "title", "artistid"),
        (schemas.ARTISTS, MAIN.artists(catalog), "name", "location"),
    ]
    return union_all(
        run_concurrently(spark, lambda load: reload_dimension(*load), loads)
    )


def upsert_users(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each user's latest attributes into `users`, retaining users with no new plays."""
    target = _seed_from_prior(Warehouse(spark, warehouse), data_dir, schemas.USERS)
    return dimensions.merge_users(target, read_events(spark, data_dir))


def upsert_artists(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate catalogue rows to one per artist and upsert them into `artists`."""
    target = _seed_from_prior(Warehouse(spark, warehouse), data_dir, schemas.ARTISTS)
    return dimensions.merge_artists(target, read_catalog(spark, data_dir))


def sync_song_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sync `songs` with the catalogue and return only the changes and conflicts."""
    target = _seed_from_prior(Warehouse(spark, warehouse), data_dir, schemas.SONGS)
    return dimensions.sync_songs(target, read_catalog(spark, data_dir))


def user_level_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `user_levels` with each user's subscription level history."""
    history = build_level_history(read_events(spark, data_dir))
    return Warehouse(spark, warehouse).table(USER_LEVELS).replace(history)


def merge_new_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the raw event files into `event_history`, deduplicating redelivered events."""
    target = Warehouse(spark, warehouse)
    if not target.table(event_history.EVENT_HISTORY).exists():
        event_history.merge_events(target, read_events(spark, data_dir))
    return event_history.merge_events(target, stage_archive(target, EVENTS, data_dir))


def rematch_after_delivery(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rematch unmatched plays against the raw song files and return the newly matched plays."""
    target = Warehouse(spark, warehouse)
    rematch.initialize_fact_table(target, *read_staged(spark, data_dir))
    matched = rematch.rematch_plays(target, stage_archive(target, SONGS, data_dir))
    return matched.select(
        "userid", "sessionid", "iteminsession", "ts", "songid", "artistid"
    )


def backfill_late_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill one log day (default: latest) into `daily_plays` and report the affected dates."""
    target = Warehouse(spark, warehouse)
    events = read_events(spark, data_dir)
    day = day or events.agg(F.max("log_date")).first()[0]
    return backfill.summarize_backfill(
        backfill.backfill_log_day(target, events, day), day
    )


def _seed_from_prior(warehouse: Warehouse, data_dir: str, spec: TableSpec) -> Warehouse:
    snapshot = read_dataset(warehouse.spark, data_dir, _PRIOR_DATASETS[spec.name])
    warehouse.table(spec).create_if_absent(snapshot)
    return warehouse
