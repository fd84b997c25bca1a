"""DuckDB SQL for the expected output of each maintenance job on an empty warehouse."""

from playmart.functions.sql import EXACT_MATCH, KNOWN_PLAY, KNOWN_USER, UTC_DATE
from playmart.ingest.sql import STAGE_EVENTS, STAGE_SONGS
from playmart.schemas import ARTISTS, EVENT_COLUMNS, USERS, TableSpec
from playmart.star.sql import LOAD_ARTISTS, LOAD_SONGS, LOAD_USERS_LATEST


def _build_reload_sql(
    table: str, source_sql: str, key: str, name_col: str, detail_col: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, {key}::VARCHAR AS id, reloaded, {name_col} AS name, {detail_col} AS detail
FROM (SELECT *, true AS reloaded FROM ({source_sql}) UNION ALL SELECT *, false FROM prior_{table})
WHERE reloaded = (SELECT count(*) = count(DISTINCT {key}) FROM ({source_sql}))"""


RELOAD_DIMENSIONS = f"""
{_build_reload_sql("users", LOAD_USERS_LATEST, "userid", "last_name", "level")} UNION ALL
{_build_reload_sql("songs", LOAD_SONGS, "songid", "title", "artistid")} UNION ALL
{_build_reload_sql("artists", LOAD_ARTISTS, "artistid", "name", "location")}"""


def _build_upsert_sql(spec: TableSpec, source_sql: str, extra_select: str = "") -> str:
    key, *value_cols = spec.columns
    return f"""
SELECT {key}, {", ".join(f"if(s.{key} IS NULL, p.{v}, s.{v}) AS {v}" for v in value_cols)}, {extra_select}
       CASE WHEN p.{key} IS NULL THEN 'inserted' WHEN s.{key} IS NULL THEN 'kept'
            WHEN {" OR ".join(f"s.{v} IS DISTINCT FROM p.{v}" for v in value_cols)} THEN 'updated'
            ELSE 'unchanged' END AS action
FROM prior_{spec.name} p FULL JOIN ({source_sql}) s USING ({key})"""


UPSERT_USERS = _build_upsert_sql(USERS, LOAD_USERS_LATEST)

_DEDUPLICATED_ARTISTS = """
SELECT *, count(*) OVER (PARTITION BY artistid) AS variants
FROM (SELECT artist_id AS artistid, artist_name AS name, artist_location AS location,
             artist_latitude AS lattitude, artist_longitude AS longitude, count(*) AS n
      FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY artistid ORDER BY n DESC, name, location, lattitude, longitude)"""

UPSERT_ARTISTS = _build_upsert_sql(
    ARTISTS, _DEDUPLICATED_ARTISTS, "coalesce(variants, 0) AS variants,"
)

_SONG_VALUE_COLUMNS = ("title", "artistid", "year", "duration")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{v} IS DISTINCT FROM p.{v}, '{v}', NULL)" for v in _SONG_VALUE_COLUMNS
)
_OUTPUT_VALUE_EXPRS = ", ".join(
    f"CASE WHEN versions IS NULL THEN p.{v} WHEN versions = 1 THEN s.{v} END AS {v}"
    for v in _SONG_VALUE_COLUMNS
)

SYNC_SONG_CHANGES = f"""
SELECT DISTINCT songid,
       CASE WHEN versions > 1 THEN 'conflict' WHEN p.songid IS NULL THEN 'insert'
            WHEN s.songid IS NULL THEN 'delete' ELSE 'update' END AS change,
       {_OUTPUT_VALUE_EXPRS}, if(change = 'update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
FROM prior_songs p
FULL JOIN (SELECT *, count(*) OVER (PARTITION BY songid) AS versions FROM ({LOAD_SONGS})) s
    USING (songid)
WHERE changed_columns IS DISTINCT FROM ''"""

USER_LEVEL_HISTORY = f"""
WITH levels AS (
    FROM app_events WHERE {KNOWN_USER} AND ts IS NOT NULL AND level IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY userid, ts
        ORDER BY sessionid DESC NULLS FIRST, iteminsession DESC NULLS FIRST, level DESC)),
changes AS (
    FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts))
SELECT userid, (row_number() OVER w)::INT AS version, level, ts AS valid_from,
       lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY userid ORDER BY ts)"""

_EVENT_COLUMN_LIST = ", ".join(EVENT_COLUMNS)

MERGE_NEW_EVENTS = f"""
SELECT {UTC_DATE} AS event_date, count(*) FILTER (stored > 0) AS rows_before,
       sum(delivered)::BIGINT AS delivered_rows, count(*) FILTER (stored = 0) AS inserted_rows,
       count(*) AS rows_after
FROM (SELECT ts, count(*) FILTER (is_old) AS stored, count(*) FILTER (NOT is_old) AS delivered
      FROM (SELECT {_EVENT_COLUMN_LIST}, true AS is_old FROM app_events
            UNION ALL SELECT {_EVENT_COLUMN_LIST}, false FROM ({STAGE_EVENTS}))
      GROUP BY {_EVENT_COLUMN_LIST})
GROUP BY event_date"""

REMATCH_AFTER_DELIVERY = f"""
SELECT userid, sessionid, iteminsession, ts, song_id AS songid, artist_id AS artistid
FROM (FROM app_events ANTI JOIN song_catalog ON {EXACT_MATCH} WHERE {KNOWN_PLAY})
JOIN ({STAGE_SONGS}) ON {EXACT_MATCH}"""

BACKFILL_LATE_DAYS = f"""
SELECT {UTC_DATE} AS play_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       count(DISTINCT userid) AS listeners, bool_or(added) AS touched
FROM (SELECT *, log_date = max(log_date) OVER () AS added FROM app_events)
WHERE {KNOWN_PLAY} AND ts IS NOT NULL
GROUP BY play_date"""
