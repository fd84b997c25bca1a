"""DuckDB SQL fragments for plays and UTC times, shared by the packages' `sql` modules.

Each package's `sql` module holds reference queries for its jobs, written for clarity rather than
scale. The tests compare job output against those queries.
"""

PLAY = "page = 'NextSong'"
KNOWN_USER = "userid <> 0"
KNOWN_PLAY = f"{PLAY} AND {KNOWN_USER}"

START_TIME = "epoch_ms(ts // 1000 * 1000)"
HOUR_START = "CAST(date_trunc('hour', epoch_ms(ts)) AS TIMESTAMP)"
UTC_DATE = "CAST(epoch_ms(ts) AS DATE)"
WEEK_START = "CAST(date_trunc('week', epoch_ms(ts)) AS DATE)"

EXACT_MATCH = "song = title AND artist = artist_name AND length = duration"
TOLERANT_MATCH = """
    lower(trim(song, ' ')) = lower(trim(title, ' '))
    AND lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))
    AND abs(coalesce(length, 0) - coalesce(duration, 0)) < 2"""
