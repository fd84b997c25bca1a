"""DuckDB SQL for the expected output of the warehouse-level jobs on an empty warehouse."""

from playmart.ingest.sql import STAGE_EVENTS, STAGE_SONGS
from playmart.schemas import EVENT_COLUMNS
from playmart.star.sql import STAR_KEYS, STAR_TABLES

# Expose the staged raw files under the history table names that the star schema queries read.
_STAGING_CTES = f"""
WITH app_events AS MATERIALIZED ({STAGE_EVENTS}), song_catalog AS MATERIALIZED ({STAGE_SONGS})"""

_LOAD_STAGE_BY_TABLE = {"songplays": 2, "users": 3, "songs": 3, "artists": 3, "time": 4}


def _build_validation_sql(profile: str, table: str) -> str:
    key = STAR_KEYS[table]
    violation_conditions = [f"{key} IS NULL"]
    if (profile, table) != ("template", "artists"):
        violation_conditions.append(f"count(*) OVER (PARTITION BY {key}) > 1")
    if table == "songplays":
        violation_conditions.append("start_time IS NULL")
    return f"""
    SELECT '{table}', {1 if profile == "template" else _LOAD_STAGE_BY_TABLE[table]}, count(*),
           count(*) FILTER (violates), {"count(songid)" if table == "songplays" else "NULL"}
    FROM (SELECT *, {" OR ".join(violation_conditions)} AS violates FROM built_{table})"""


def _build_refresh_sql(profile: str) -> str:
    """Build a CTE for each star table and a `report` CTE with each table's load status."""
    star_queries = STAR_TABLES[profile]
    return f"""{_STAGING_CTES},
{", ".join(f"built_{table} AS ({query})" for table, query in star_queries.items())},
judged(table_name, wave, built, violating, matched) AS (
    SELECT 'staging_songs', 1, count(*), 0, NULL FROM song_catalog UNION ALL
    SELECT 'staging_events', 1, count(*), 0, NULL FROM app_events UNION ALL
    {" UNION ALL ".join(_build_validation_sql(profile, table) for table in star_queries)}),
report AS (
    SELECT *, CASE WHEN wave > min(wave) FILTER (violating > 0) OVER () THEN 'skipped'
                   WHEN violating > 0 THEN 'refused' ELSE 'published' END AS status
    FROM judged)"""


_REPORT = """
SELECT table_name, status, if(status = 'skipped', NULL, built) AS built_rows,
       if(status = 'skipped', NULL, violating) AS violating_rows,
       if(status = 'published', built, 0) AS stored_rows, matched AS matched_rows,
       bool_and(status = 'published' AND built > 0) OVER () AS checks_passed
FROM report"""

REFRESH_WAREHOUSE = _build_refresh_sql("main") + _REPORT
REFRESH_WAREHOUSE_TOLERANT = _build_refresh_sql("tolerant") + _REPORT
REFRESH_WAREHOUSE_TEMPLATE = _build_refresh_sql("template") + _REPORT


def _build_published_table_sql(table: str) -> str:
    is_published = (
        f"(SELECT status = 'published' FROM report WHERE table_name = '{table}')"
    )
    return f"(FROM built_{table} WHERE {is_published})"


RESUME_STOPPED_REFRESH = f"""{_build_refresh_sql("main")}
SELECT playid, p.start_time, p.userid, p.songid, p.artistid, first_name, last_name,
       u.level AS current_level, title, duration, name AS artist_name, week, weekday
FROM {_build_published_table_sql("songplays")} p
LEFT JOIN {_build_published_table_sql("users")} u ON u.userid = p.userid
LEFT JOIN {_build_published_table_sql("songs")} s ON s.songid = p.songid
LEFT JOIN {_build_published_table_sql("artists")} a ON a.artistid = p.artistid
LEFT JOIN {_build_published_table_sql("time")} t ON t.start_time = p.start_time"""

_TEXT_COLUMNS = [
    name for name, sql_type in EVENT_COLUMNS.items() if sql_type == "string"
]
_TEXT_LENGTHS = ", ".join(f"length(rtrim({name}, ' '))" for name in _TEXT_COLUMNS)

EXPORT_TO_DATABASE = f"""
SELECT * EXCLUDE (log_date)
       REPLACE ({", ".join(f"left({name}, 256) AS {name}" for name in _TEXT_COLUMNS)})
FROM app_events WHERE greatest(0, {_TEXT_LENGTHS}) <= 256"""
