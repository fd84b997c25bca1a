"""Jobs that each build one star table from the staged history in a data folder.

The `load_` jobs reload a warehouse table and return the rows they built, even if the load was
rejected. The `_template` jobs are select-only and keep the staging column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.schemas import TableSpec
from playmart.sources.datasets import read_catalog, read_events, read_staged
from playmart.sources.warehouse import Warehouse
from playmart.star import dimensions, facts
from playmart.star.loading import reload_fact, reload_table
from playmart.star.profiles import MAIN, TEMPLATE, TOLERANT_MATCH, Profile

_STAGING_COLUMN_NAMES = {
    "playid": "songplay_id",
    "songid": "song_id",
    "artistid": "artist_id",
    "user_agent": "useragent",
    "first_name": "firstname",
    "last_name": "lastname",
}


def load_songplays(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load known users' plays with exact song matching and ordinal hash keys."""
    return _load_fact(spark, data_dir, warehouse, MAIN)


def load_songplays_tolerant(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load known users' plays with serial ids and tolerant song matching.

    Matching ignores case and padding, and allows durations to differ by one second.
    """
    return _load_fact(spark, data_dir, warehouse, TOLERANT_MATCH)


def load_users_latest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per known user, using the attributes from their latest play."""
    return _load(
        warehouse,
        schemas.USERS,
        dimensions.get_latest_users(read_events(spark, data_dir)),
    )


def load_users_distinct(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load distinct records of known users. The load is rejected if any user's attributes changed."""
    users = dimensions.get_distinct_known_users(read_events(spark, data_dir))
    return _load(warehouse, schemas.USERS, users)


def load_songs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the catalogue's distinct songs that have a non-null id."""
    songs = dimensions.get_distinct_songs_with_id(read_catalog(spark, data_dir))
    return _load(warehouse, schemas.SONGS, songs)


def load_artists(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the catalogue's distinct artist records that have a non-null id."""
    artists = dimensions.get_distinct_artists_with_id(read_catalog(spark, data_dir))
    return _load(warehouse, schemas.ARTISTS, artists)


def load_time(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load distinct play start times with their calendar fields; no song matching is needed."""
    plays = facts.logged_plays(read_events(spark, data_dir))
    return _load(warehouse, schemas.TIME, dimensions.build_time_dimension(plays))


def songplays_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays, including anonymous ones, with exact song matching and natural hash keys."""
    return facts.assign_natural_hash_keys(
        _build_template_plays(spark, data_dir)
    ).withColumnsRenamed(_STAGING_COLUMN_NAMES)


def users_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user records from all plays, including anonymous users."""
    return dimensions.get_distinct_users(
        read_events(spark, data_dir)
    ).withColumnsRenamed(_STAGING_COLUMN_NAMES)


def songs_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct songs, including those with a null id."""
    songs = dimensions.get_distinct_songs(read_catalog(spark, data_dir))
    return songs.withColumnsRenamed(_STAGING_COLUMN_NAMES)


def artists_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct artist records, including those with a null id."""
    return dimensions.get_distinct_artists(read_catalog(spark, data_dir)).toDF(
        *dimensions.STAGED_ARTIST_COLUMNS
    )


def time_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar fields for every row of `songplays_template`, without deduplicating."""
    return dimensions.time_per_play(_build_template_plays(spark, data_dir))


def _build_template_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return TEMPLATE.play_rows(*read_staged(spark, data_dir))


def _load(warehouse: str | None, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = Warehouse(df.sparkSession, warehouse).table(spec)
    return table.read_folders(reload_table(table, df).folders)


def _load_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None, profile: Profile
) -> DataFrame:
    table = Warehouse(spark, warehouse).table(profile.spec("songplays"))
    events, catalog = read_staged(spark, data_dir)
    return table.read_folders(reload_fact(table, profile, events, catalog).folders)
