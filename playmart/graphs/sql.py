"""DuckDB reference queries for the graph jobs' results or input graphs."""

from playmart.analytics.sql import PLAY_SEQUENCE
from playmart.functions.sql import KNOWN_PLAY

# Input graph for `artist_communities`, with each edge in both directions.
SHARED_SESSIONS = f"""
WITH heard AS (
    SELECT userid, sessionid, artist, count(*) OVER (PARTITION BY artist) AS sessions
    FROM app_events WHERE {KNOWN_PLAY} AND sessionid IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
       count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM heard a JOIN heard b USING (userid, sessionid) WHERE a.artist <> b.artist
GROUP BY a.artist, b.artist, a.sessions, b.sessions HAVING count(*) >= 3"""

RELATED_ARTISTS = f"""
SELECT artist,
       (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist))::INT
           AS position,
       related_artist, shared_sessions, similarity
FROM ({SHARED_SESSIONS}) QUALIFY position <= 10"""

# Input graph for `artist_pagerank`. A null target records only that the artist was played.
ARTIST_TRANSITIONS = f"""
SELECT artist, nullif(next_artist, artist) AS target, count(*) AS weight
FROM {PLAY_SEQUENCE} GROUP BY ALL"""

SIMILAR_LISTENERS = f"""
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS tracks
    FROM (SELECT DISTINCT userid, lower(trim(artist, ' ')) AS artist, lower(trim(song, ' ')) AS song
          FROM app_events WHERE {KNOWN_PLAY} AND artist IS NOT NULL AND song IS NOT NULL)
    QUALIFY tracks >= 10)
SELECT a.userid AS userid_a, b.userid AS userid_b, count(*) AS shared_tracks,
       count(*) / (a.tracks + b.tracks - count(*)) AS similarity
FROM heard a JOIN heard b USING (artist, song) WHERE a.userid < b.userid
GROUP BY a.userid, b.userid, a.tracks, b.tracks HAVING similarity >= 0.5"""
