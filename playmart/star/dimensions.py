"""Build the user, song, artist and time dimensions using the star schema's column names.

Rows with conflicting keys are preserved, to be rejected by the load or resolved by an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.calendar import calendar_fields
from playmart.functions.events import (
    all_not_null,
    is_known_play,
    is_known_user,
    is_play,
)
from playmart.operators.ranking import latest_per_key

# Order by timestamp; the remaining columns are deterministic tie-breakers.
PLAY_RECENCY_COLUMNS = (
    "ts",
    "sessionid",
    "iteminsession",
    "first_name",
    "last_name",
    "gender",
    "level",
)

STAGED_ARTIST_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
)

_USER_COLUMN_RENAMES = {"firstname": "first_name", "lastname": "last_name"}


def select_user_plays(events: DataFrame) -> DataFrame:
    """Select `userid` and `PLAY_RECENCY_COLUMNS` from known users' plays."""
    plays = events.filter(is_known_play()).withColumnsRenamed(_USER_COLUMN_RENAMES)
    return plays.select("userid", *PLAY_RECENCY_COLUMNS)


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return one row per known user with plays, using the attributes from their latest play."""
    latest_plays = latest_per_key(
        select_user_plays(events), ["userid"], PLAY_RECENCY_COLUMNS
    )
    return latest_plays.select(*schemas.USERS.columns)


def get_distinct_users(events: DataFrame) -> DataFrame:
    """Return distinct user records from play events, including anonymous users."""
    plays = events.filter(is_play()).withColumnsRenamed(_USER_COLUMN_RENAMES)
    return plays.select(*schemas.USERS.columns).distinct()


def get_distinct_known_users(events: DataFrame) -> DataFrame:
    return get_distinct_users(events).filter(is_known_user())


def get_distinct_songs(catalog: DataFrame) -> DataFrame:
    """Return distinct song records, including those with a null id."""
    songs = catalog.select("song_id", "title", "artist_id", "year", "duration")
    return songs.toDF(*schemas.SONGS.columns).distinct()


def get_distinct_songs_with_id(catalog: DataFrame) -> DataFrame:
    return get_distinct_songs(catalog).filter(all_not_null("songid"))


def select_artists(catalog: DataFrame) -> DataFrame:
    """Select the artist columns from the catalogue without deduplicating."""
    return catalog.select(*STAGED_ARTIST_COLUMNS).toDF(*schemas.ARTISTS.columns)


def get_distinct_artists(catalog: DataFrame) -> DataFrame:
    """Return distinct artist records, including those with a null id."""
    return select_artists(catalog).distinct()


def get_distinct_artists_with_id(catalog: DataFrame) -> DataFrame:
    return get_distinct_artists(catalog).filter(all_not_null("artistid"))


def build_time_dimension(fact: DataFrame) -> DataFrame:
    """Derive calendar fields for each distinct non-null start time in the fact table."""
    start_times = (
        fact.select("start_time").filter(all_not_null("start_time")).distinct()
    )
    return start_times.withColumns(calendar_fields(F.col("start_time")))


def time_per_play(fact: DataFrame) -> DataFrame:
    """Derive calendar fields for every fact row, with month and weekday cast to strings."""
    fields = calendar_fields(F.col("start_time"))
    string_fields = {name: fields[name].cast("string") for name in ("month", "weekday")}
    return fact.select("start_time").withColumns({**fields, **string_fields})
