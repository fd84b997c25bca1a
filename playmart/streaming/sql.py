"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from playmart.functions.sql import HOUR_START, KNOWN_PLAY, KNOWN_USER, PLAY
from playmart.ingest.sql import EVENT_LINES, VALIDATED_EVENTS
from playmart.star.sql import LATEST_PLAYS, TOLERANT_PLAYS

STREAM_SONGPLAYS = TOLERANT_PLAYS

STREAM_USERS_UPSERT = LATEST_PLAYS

STREAM_DEDUPE_EVENTS = "SELECT DISTINCT * EXCLUDE (log_date) FROM app_events"

STREAM_HOURLY_PLAYS = f"""
SELECT {HOUR_START} AS hour_start, level, count(*) AS plays, count(DISTINCT userid) AS listeners,
       coalesce(sum(length), 0)::BIGINT AS song_seconds
FROM app_events WHERE {KNOWN_PLAY} AND ts IS NOT NULL GROUP BY ALL"""

STREAM_LISTENING_VISITS = f"""
SELECT userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER ({PLAY}) AS plays
FROM (SELECT *, count(*) FILTER (silence > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS visit
      FROM (SELECT userid, ts, page, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS silence
            FROM app_events WHERE {KNOWN_USER} AND ts IS NOT NULL))
GROUP BY userid, visit"""

STREAM_PLAYS_BEFORE_UPGRADE = f"""
SELECT DISTINCT userid, u.ts AS upgrade_ts, p.ts AS play_ts, p.artist, p.song
FROM (FROM app_events WHERE page = 'Submit Upgrade') u
JOIN (FROM app_events WHERE {KNOWN_PLAY}) p USING (userid)
WHERE p.ts BETWEEN u.ts - 1800000 AND u.ts"""

STREAM_INGEST_QUALITY = f"""
SELECT file_path, count(*) - count(judged.line) AS blank_lines,
       count(judged.line) - count(reason) AS loaded, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND userid = 0) AS anonymous,
       coalesce(rejected / nullif(loaded + rejected, 0), 0) AS reject_rate,
       reject_rate > 0.015 AS alert
FROM {EVENT_LINES} LEFT JOIN {VALIDATED_EVENTS} judged USING (file_path, line_no)
GROUP BY file_path"""
