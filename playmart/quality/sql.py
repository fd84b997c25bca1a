"""DuckDB SQL for the expected output of the data quality jobs."""

from playmart.functions.sql import (
    EXACT_MATCH,
    HOUR_START,
    KNOWN_PLAY,
    KNOWN_USER,
    START_TIME,
    UTC_DATE,
)
from playmart.schemas import EVENT_COLUMNS
from playmart.sources.datasets import APP_EVENTS, SONG_CATALOG
from playmart.star.sql import LOAD_USERS_DISTINCT, STAR_KEYS, STAR_TABLES

_UNION = "\nUNION ALL\n"

_STAGING = {"staging_songs": "FROM song_catalog", "staging_events": "FROM app_events"}
_CHECKS = [
    ("staging_songs", None),
    ("staging_events", None),
    ("songplays", None),
    ("songplays", "playid"),
    ("songplays", "start_time"),
    ("users", None),
    ("users", "userid"),
    ("songs", None),
    ("songs", "songid"),
    ("artists", None),
    ("artists", "artistid"),
    ("time", None),
    ("time", "start_time"),
]


def _build_check_sql(profile: str, seq: int, table: str, column: str | None) -> str:
    query = (_STAGING | STAR_TABLES[profile])[table]
    result_columns = "'not_empty', NULL, count(*), count(*) > 0"
    if column:
        result_columns = f"'no_nulls', '{column}', count(*) - count({column}), count(*) = count({column})"
    return f"SELECT '{profile}', {seq}, '{table}', {result_columns} FROM ({query})"


_ALL_CHECKS = _UNION.join(
    _build_check_sql(profile, seq, *check)
    for profile in ("main", "template")
    for seq, check in enumerate(_CHECKS, 1)
)

QUALITY_SUITE = f"""
SELECT *, seq IS NOT DISTINCT FROM min(seq) FILTER (NOT passed) OVER (PARTITION BY profile)
          AS first_failure
FROM ({_ALL_CHECKS}) checks(profile, seq, table_name, check_name, column_name, observed, passed)"""

LOAD_METRICS = _UNION.join(
    f"""SELECT '{profile}' AS profile, '{table}' AS table_name, count(*) AS row_count,
               {"count(songid)" if table == "songplays" else "NULL"} AS matched_rows
        FROM ({query})"""
    for profile, star_queries in STAR_TABLES.items()
    for table, query in star_queries.items()
)

DUPLICATE_USER_IDS = f"""
SELECT userid, count(*) AS versions, count(DISTINCT [first_name, last_name]) > 1 AS name_differs,
       count(DISTINCT [gender]) > 1 AS gender_differs, count(DISTINCT [level]) > 1 AS level_differs
FROM ({LOAD_USERS_DISTINCT}) GROUP BY userid HAVING count(*) > 1"""

_DUPLICATE_KEYS = [
    f"""SELECT '{table}' AS table_name, 'duplicate_key' AS violation, '{key}' AS column_name,
               {key}::VARCHAR AS key_value, count(*) AS row_count
        FROM ({STAR_TABLES["template"][table]}) GROUP BY {key} HAVING count({key}) > 1"""
    for table, key in STAR_KEYS.items()
]
_NULL_VALUES = [
    f"""SELECT '{table}', 'null_value', '{column}', NULL, count(*)
        FROM ({STAR_TABLES["template"][table]}) WHERE {column} IS NULL HAVING count(*) > 0"""
    for table, column in [
        *STAR_KEYS.items(),
        ("songplays", "start_time"),
        ("songplays", "userid"),
    ]
]
CONSTRAINT_VIOLATIONS = _UNION.join(_DUPLICATE_KEYS + _NULL_VALUES)

ORPHAN_FACT_KEYS = _UNION.join(
    f"""SELECT '{table}' AS dimension, {column}::VARCHAR AS key_value, count(*) AS fact_rows,
               min(ts) AS first_ts
        FROM app_events LEFT JOIN song_catalog ON {EXACT_MATCH}
        WHERE {KNOWN_PLAY} AND {column} IS NOT NULL
          AND {column} NOT IN (SELECT {STAR_KEYS[table]} FROM prior_{table})
        GROUP BY {column}"""
    for table, column in [
        ("users", "userid"),
        ("songs", "song_id"),
        ("artists", "artist_id"),
    ]
)


def _build_column_profile_sql(table: str, column: str, sql_type: str) -> str:
    text_metrics = "NULL::BIGINT AS empty_count, NULL::INT AS max_chars"
    if sql_type == "string":
        text_metrics = "count(*) FILTER (v = '') AS empty_count, coalesce(max(length(v)), 0)::INT max_chars"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           coalesce(max(holders), 0) AS top_count, {text_metrics}
    FROM (SELECT "{column}" AS v, count(v) OVER (PARTITION BY v) AS holders FROM {table})"""


STAGING_PROFILE = _UNION.join(
    _build_column_profile_sql(table.name, column, sql_type)
    for table in (APP_EVENTS, SONG_CATALOG)
    for column, sql_type in table.columns.items()
)

DELIVERY_REPORT = f"""
SELECT log_date, count(*) AS events, count(*) - count(ts) AS undated,
       count(*) FILTER (delay > 0) AS late, max(delay)::INT AS max_delay_days,
       count(*) FILTER (nth = 1) AS first_seen, count(*) FILTER (nth > 1) AS repeated
FROM (SELECT log_date, ts, log_date - {UTC_DATE} AS delay,
             row_number() OVER (PARTITION BY {", ".join(EVENT_COLUMNS)} ORDER BY log_date) AS nth
      FROM app_events)
GROUP BY log_date"""

SESSION_GAPS = f"""
SELECT userid, sessionid, first_missing, iteminsession - 1 AS last_missing,
       (iteminsession - first_missing)::BIGINT AS missing_items
FROM (SELECT *, 1 + lag(iteminsession, 1, -1)
                    OVER (PARTITION BY userid, sessionid ORDER BY iteminsession) AS first_missing
      FROM (SELECT DISTINCT userid, sessionid, iteminsession FROM app_events)
      WHERE {KNOWN_USER} AND sessionid IS NOT NULL AND iteminsession >= 0)
WHERE first_missing < iteminsession"""

HOURLY_VOLUME_ALERTS = f"""
WITH volumes AS (SELECT {HOUR_START} AS counted, count(*) AS n FROM app_events GROUP BY 1),
wanted AS (
    SELECT log_date + to_hours(clock) AS hour_start, back
    FROM (SELECT DISTINCT log_date FROM app_events), range(24) h(clock), range(8) d(back)),
compared AS (
    SELECT hour_start, max(coalesce(n, 0)) FILTER (back = 0) AS events,
           quantile_disc(coalesce(n, 0), 0.5) FILTER (back > 0) AS baseline
    FROM wanted LEFT JOIN volumes ON counted = hour_start - to_days(back::INT) GROUP BY 1)
SELECT *, CASE WHEN baseline = 0 THEN 'no_baseline' WHEN events < baseline / 2 THEN 'low'
               WHEN events > baseline * 2 THEN 'high' ELSE 'normal' END AS status
FROM compared"""

PLAY_ID_DRIFT = f"""
WITH fact AS MATERIALIZED (
    SELECT log_date, {START_TIME} AS start_time, sessionid, row_number() OVER (
        ORDER BY ts, sessionid, iteminsession, userid, level, song_id, artist_id, location,
                 useragent, log_date) AS place
    FROM app_events LEFT JOIN song_catalog ON {EXACT_MATCH} WHERE {KNOWN_PLAY}),
deliveries AS (
    SELECT log_date, count(place) AS rows_added, min(place) AS first_place
    FROM (SELECT DISTINCT log_date FROM app_events) LEFT JOIN fact USING (log_date) GROUP BY 1),
old AS (
    SELECT d.log_date, rows_added, place,
           if(place > first_place AND sessionid IS NOT NULL, start_time, NULL) AS changed
    FROM deliveries d LEFT JOIN fact ON fact.log_date < d.log_date)
SELECT log_date, count(place) AS rows_before, rows_added, count(changed) AS ids_changed,
       count(changed) / nullif(count(place), 0) AS changed_share, min(changed) AS first_changed
FROM old GROUP BY log_date, rows_added"""
