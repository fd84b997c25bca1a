"""DuckDB reference queries for the expected output of the star schema jobs."""

from playmart.functions.sql import (
    EXACT_MATCH,
    KNOWN_PLAY,
    PLAY,
    START_TIME,
    TOLERANT_MATCH,
)

_PLAY_COLUMNS = f"""
    {START_TIME} AS start_time, userid, level, song_id AS songid, artist_id AS artistid,
    sessionid, location, useragent AS user_agent"""

LOAD_SONGPLAYS = f"""
SELECT md5(sessionid || strftime({START_TIME}, '%Y-%m-%d %H:%M:%S') || row_number() OVER (
           ORDER BY ts, sessionid, iteminsession, userid, level, song_id, artist_id, location,
                    useragent)) AS playid,
       {_PLAY_COLUMNS}
FROM app_events LEFT JOIN song_catalog ON {EXACT_MATCH}
WHERE {KNOWN_PLAY}"""

# The tolerant fact table without its serial ids, whose order is non-deterministic.
TOLERANT_PLAYS = f"""
SELECT {_PLAY_COLUMNS}
FROM app_events LEFT JOIN song_catalog ON {TOLERANT_MATCH}
WHERE {KNOWN_PLAY}"""

LATEST_PLAYS = f"""
SELECT userid, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM app_events WHERE {KNOWN_PLAY}
QUALIFY 1 = row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC NULLS FIRST, sessionid DESC NULLS FIRST, iteminsession DESC NULLS FIRST,
             firstname DESC NULLS FIRST, lastname DESC NULLS FIRST, gender DESC NULLS FIRST,
             level DESC NULLS FIRST)"""

LOAD_USERS_LATEST = f"SELECT * EXCLUDE (last_ts) FROM ({LATEST_PLAYS})"

LOAD_USERS_DISTINCT = f"""
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM app_events WHERE {KNOWN_PLAY}"""

LOAD_SONGS = """
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM song_catalog WHERE song_id IS NOT NULL"""

LOAD_ARTISTS = """
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL"""


def _calendar_columns_sql(label_type: str) -> str:
    return f"""
    start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
    week(start_time)::INT AS week, month(start_time)::{label_type} AS month,
    year(start_time)::INT AS year, dayofweek(start_time)::{label_type} AS weekday"""


LOAD_TIME = f"""
SELECT {_calendar_columns_sql("INT")}
FROM (SELECT DISTINCT {START_TIME} AS start_time FROM app_events
      WHERE {KNOWN_PLAY} AND ts IS NOT NULL)"""

SONGPLAYS_TEMPLATE = f"""
SELECT md5(sessionid || strftime({START_TIME}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {START_TIME} AS start_time, userid, level, song_id, artist_id, sessionid, location, useragent
FROM app_events LEFT JOIN song_catalog ON {EXACT_MATCH}
WHERE {PLAY}"""

USERS_TEMPLATE = f"""
SELECT DISTINCT userid, firstname, lastname, gender, level FROM app_events WHERE {PLAY}"""

SONGS_TEMPLATE = (
    "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
)

ARTISTS_TEMPLATE = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_catalog"""

TIME_TEMPLATE = f"SELECT {_calendar_columns_sql('VARCHAR')} FROM ({SONGPLAYS_TEMPLATE})"

_MAIN_STAR = {
    "songplays": LOAD_SONGPLAYS,
    "users": LOAD_USERS_LATEST,
    "songs": LOAD_SONGS,
    "artists": LOAD_ARTISTS,
    "time": LOAD_TIME,
}

# Queries for each profile's five tables, with key columns aliased to their star schema names.
STAR_TABLES = {
    "main": _MAIN_STAR,
    "tolerant": {
        **_MAIN_STAR,
        "songplays": f"SELECT row_number() OVER () AS playid, * FROM ({TOLERANT_PLAYS})",
        "users": LOAD_USERS_DISTINCT,
    },
    "template": {
        "songplays": f"FROM ({SONGPLAYS_TEMPLATE}) t(playid, start_time, userid, level, songid)",
        "users": USERS_TEMPLATE,
        "songs": f"FROM ({SONGS_TEMPLATE}) t(songid)",
        "artists": f"FROM ({ARTISTS_TEMPLATE}) t(artistid)",
        "time": TIME_TEMPLATE,
    },
}

STAR_KEYS = {
    "songplays": "playid",
    "users": "userid",
    "songs": "songid",
    "artists": "artistid",
    "time": "start_time",
}
