"""Merge user, artist and song updates into the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.keys import nulls_last_key
from playmart.operators.merging import outer_join_by_key, upsert
from playmart.schemas import TableSpec
from playmart.sources.warehouse import Warehouse
from playmart.star.dimensions import (
    select_artists,
    get_distinct_songs_with_id,
    get_latest_users,
)

_SONG_VALUE_COLUMNS = list(schemas.SONGS.columns)[1:]
_ARTIST_VALUE_COLUMNS = list(schemas.ARTISTS.columns)[1:]

SONG_CHANGES = TableSpec(
    "song_changes",
    {
        "songid": "string",
        "change": "string",
        **schemas.SONGS.columns,
        "changed_columns": "string",
    },
)


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert `users` from each user's latest play and return the table with each row's `action`."""
    return _upsert(warehouse, schemas.USERS, get_latest_users(events))


def merge_artists(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert deduplicated artists and return the `artists` table with `variants` and `action`."""
    return _upsert(warehouse, schemas.ARTISTS, deduplicate_artists(catalog)).fillna(
        {"variants": 0}
    )


def deduplicate_artists(catalog: DataFrame) -> DataFrame:
    """Return each artist's most frequent record and its number of distinct `variants`.

    Ties are broken by the smallest attribute values, with nulls last.
    """
    return (
        select_artists(catalog)
        .filter("artistid IS NOT NULL")
        .groupBy("artistid", *_ARTIST_VALUE_COLUMNS)
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("artistid")
        .agg(
            F.min(nulls_last_key("rarity", *_ARTIST_VALUE_COLUMNS)).alias("best"),
            F.count("*").alias("variants"),
        )
        .select(
            "artistid", *[f"best.{name}" for name in _ARTIST_VALUE_COLUMNS], "variants"
        )
    )


def song_changes(existing_songs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Diff existing songs against the catalogue to find inserts, updates, deletes and conflicts."""
    source = (
        get_distinct_songs_with_id(catalog)
        .groupBy("songid")
        .agg(
            F.count("*").alias("versions"),
            *[F.min(name).alias(name) for name in _SONG_VALUE_COLUMNS],
        )
    )
    change_type = (
        F.when(F.col("versions") > 1, "conflict")
        .when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(F.col("old") != F.col("new"), "update")
    )
    column_diffs = [
        F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in _SONG_VALUE_COLUMNS
    ]
    changed_columns = F.when(
        F.col("change") == "update", F.concat_ws(",", *column_diffs)
    )
    return (
        outer_join_by_key(existing_songs, source, "songid")
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .withColumn(
            "shown", F.when(F.col("change") != "conflict", F.coalesce("new", "old"))
        )
        .select("songid", "change", "shown.*", changed_columns.alias("changed_columns"))
    )


def sync_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Sync `songs` with the catalogue, leaving conflicting ids unchanged.

    The changes are published to `song_changes` before they are applied. If a run fails in between,
    the next one detects the same changes, so none is ever applied without being published.
    """
    songs_table = warehouse.table(schemas.SONGS)
    existing_songs = songs_table.read()
    changes = warehouse.table(SONG_CHANGES).replace(
        song_changes(existing_songs, catalog)
    )
    outdated = changes.filter("change IN ('update', 'delete')")
    upserts = changes.filter("change IN ('update', 'insert')").select(
        *existing_songs.columns
    )
    songs_table.replace(
        existing_songs.join(outdated, "songid", "left_anti").unionByName(upserts)
    )
    return changes


def _upsert(warehouse: Warehouse, spec: TableSpec, source: DataFrame) -> DataFrame:
    """Upsert `source` in a single write, including audit columns that the table's schema omits."""
    table = warehouse.table(spec)
    merged = upsert(table.read(), source, spec.key)
    table_with_audit = warehouse.table(
        TableSpec(spec.name, dict(merged.dtypes) | dict(spec.columns))
    )
    folders = table_with_audit.write(merged)
    table.publish(folders)
    return table_with_audit.read_folders(folders)
