"""DuckDB SQL equivalents of the ingest jobs."""

from playmart.ingest.feeds import EVENTS, SONGS, Feed
from playmart.ingest.fields import NumberField, UserIdField

_IS_EVENT_FILE = r"regexp_full_match(file_path, 'log_data/[^/]*\.json')"
_IS_SONG_FILE = r"regexp_full_match(file_path, 'song_data/A/[AB]/[ABC]/[^/]*\.json')"

EVENT_LINES = f"(SELECT file_path, line_no, line FROM log_lines WHERE {_IS_EVENT_FILE})"
SONG_LINES = rf"""(
    SELECT file_path, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '\r?\n', '') AS line
    FROM (SELECT file_path, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines
          FROM song_files WHERE {_IS_SONG_FILE}))"""

SCAN_EVENT_FILES = f"SELECT * FROM {EVENT_LINES}"
SCAN_SONG_FILES = f"""
SELECT * FROM {SONG_LINES}
UNION ALL SELECT file_path, 0, NULL FROM song_files WHERE {_IS_SONG_FILE} AND content IS NULL"""


def _build_json_members_sql(lines_sql: str) -> str:
    """Build CTEs of non-blank lines and their JSON members. Duplicate keys keep the last value."""
    return rf"""
    checked AS (
        SELECT *, CASE
            WHEN NOT json_valid(line) OR regexp_matches(
                regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                THEN 'malformed'
            WHEN NOT regexp_matches(line, '^\s*{{') THEN 'not_object' END AS syntax
        FROM {lines_sql} WHERE regexp_matches(line, '[^\s\v]')),
    members AS (
        SELECT file_path, line_no, m.key, m.value ->> '$' AS text,
               CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN m.type = 'VARCHAR' THEN 'string' ELSE lower(m.type) END AS json_type
        FROM checked, json_each(CASE WHEN syntax IS NULL THEN line ELSE '{{}}' END) m
        QUALIFY m.id = max(m.id) OVER (PARTITION BY file_path, line_no, m.key))"""


def _build_validation_sql(lines_sql: str, feed: Feed) -> str:
    """Build a subquery of non-blank lines with their staged values and any rejection reason."""
    field_types = {
        field.key: (
            field.sql_type if isinstance(field, NumberField) else type(field).__name__
        )
        for field in feed.fields
    }
    columns = []
    for field in feed.fields:
        value = f"any_value(staged) FILTER (key = '{field.key}')"
        value = f"coalesce({value}, '0')" if isinstance(field, UserIdField) else value
        sql_type = feed.staging.columns[field.column]
        columns.append(f'TRY_CAST({value} AS {sql_type}) AS "{field.column}"')
    return rf"""(
    WITH {_build_json_members_sql(lines_sql)},
    kinds(key, kind) AS (VALUES {", ".join(map(str, field_types.items()))}),
    converted AS (
        SELECT *, CASE
            WHEN kind = 'Text' THEN left(text, 256)
            WHEN kind = 'UserId' AND NOT regexp_full_match(text, ' *[+-]?\d+ *') THEN '0'
            ELSE CAST(TRY_CAST(text AS DECIMAL(38, 0)) AS VARCHAR) END AS staged
        FROM members JOIN kinds USING (key) WHERE json_type <> 'null'),
    faults AS (
        SELECT *, CASE
            WHEN kind = 'Text' AND json_type IN ('object', 'array') THEN 'bad_value'
            WHEN kind = 'Text' THEN if(length(rtrim(text, ' ')) > 256, 'too_long', NULL)
            WHEN kind <> 'UserId'
                AND NOT regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN 'bad_value'
            WHEN kind = 'bigint' THEN if(TRY_CAST(staged AS BIGINT) IS NULL, 'overflow', NULL)
            WHEN kind IN ('int', 'UserId') AND TRY_CAST(staged AS INTEGER) IS NULL THEN 'overflow'
            WHEN TRY_CAST(staged AS DECIMAL(18, 0)) IS NULL THEN 'overflow' END AS fault
        FROM converted)
    SELECT file_path, line_no, line, coalesce(syntax, min(fault)) AS reason,
           first(lower(key) ORDER BY fault, lower(key)) FILTER (fault IS NOT NULL) AS column_name,
           {", ".join(columns)}
    FROM checked LEFT JOIN faults USING (file_path, line_no)
    GROUP BY file_path, line_no, line, syntax)"""


VALIDATED_EVENTS = _build_validation_sql(EVENT_LINES, EVENTS)
VALIDATED_SONGS = _build_validation_sql(SONG_LINES, SONGS)

_ACCEPTED = "SELECT * EXCLUDE (line, reason, column_name) FROM {} WHERE reason IS NULL"
STAGE_EVENTS = _ACCEPTED.format(VALIDATED_EVENTS)
STAGE_SONGS = _ACCEPTED.format(VALIDATED_SONGS)

REJECTED_RECORDS = f"""
SELECT 'events' AS source, file_path, line_no, line, reason, column_name
FROM {VALIDATED_EVENTS} WHERE reason IS NOT NULL
UNION ALL
SELECT 'songs', file_path, line_no, line, reason, column_name
FROM {VALIDATED_SONGS} WHERE reason IS NOT NULL
UNION ALL
SELECT 'songs', file_path, 0, NULL, 'unreadable', NULL
FROM song_files WHERE {_IS_SONG_FILE} AND content IS NULL"""

_LINE_COUNTS = """
    count(*) AS lines_read, count(*) FILTER (reason IS DISTINCT FROM 'malformed') AS records_parsed,
    count(*) - count(reason) AS records_loaded, count(reason) AS lines_rejected"""

INGEST_METRICS = f"""
SELECT 'events' AS source,
       (SELECT count(DISTINCT file_path) FROM log_lines WHERE {_IS_EVENT_FILE}) AS files_found,
       (SELECT count(DISTINCT file_path) FROM log_lines WHERE NOT {_IS_EVENT_FILE}) files_ignored,
       0::BIGINT AS files_unreadable, {_LINE_COUNTS}
FROM {VALIDATED_EVENTS}
UNION ALL
SELECT 'songs', (SELECT count(*) FROM song_files WHERE {_IS_SONG_FILE}),
       (SELECT count(*) FROM song_files WHERE NOT {_IS_SONG_FILE}),
       (SELECT count(*) FROM song_files WHERE {_IS_SONG_FILE} AND content IS NULL), {_LINE_COUNTS}
FROM {VALIDATED_SONGS}"""

_UPLOAD_LINES = """(
    SELECT *, min(line_no) FILTER (line IS NULL) OVER (PARTITION BY file_path) AS failed_line
    FROM (SELECT file_path, line_no, try(decode(unhex(replace(bytes, ' ', '')))) AS line
          FROM (SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS bytes
                FROM (SELECT file_path,
                             string_split(regexp_replace(hex(content), '..', ' \\0', 'g'), ' 0A')
                      FROM log_uploads) AS split(file_path, lines))))"""

_READ_UPLOAD_LINES = (
    f"(FROM {_UPLOAD_LINES} WHERE failed_line IS NULL OR line_no < failed_line)"
)

SKIP_UNREADABLE_FILES = f"""
SELECT file_path,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN failed_line IS NULL THEN 'complete' ELSE 'abandoned' END AS status,
       failed_line, count(line_no) - count(reason) AS records_loaded,
       count(reason) AS lines_rejected, max(ts) FILTER (reason IS NULL) AS last_ts
FROM log_uploads
LEFT JOIN (SELECT DISTINCT file_path, failed_line FROM {_UPLOAD_LINES}) USING (file_path)
LEFT JOIN {_build_validation_sql(_READ_UPLOAD_LINES, EVENTS)} USING (file_path)
GROUP BY file_path, content, failed_line"""

LOG_SCHEMA_DRIFT = f"""
WITH {_build_json_members_sql(EVENT_LINES)}
SELECT key AS json_key, json_type, count(*) AS records, count(DISTINCT file_path) AS files,
       min(file_path) AS first_file,
       key IN {tuple(field.key for field in EVENTS.fields)} AS expected
FROM members GROUP BY key, json_type"""


def _build_file_ledger_sql(
    source: str, files_sql: str, file_filter: str, validated: str
) -> str:
    return f"""
    SELECT '{source}' AS source, file_path,
           CASE WHEN NOT {file_filter} THEN 'ignored' WHEN is_unreadable THEN 'unreadable'
                WHEN count(line_no) = 0 THEN 'empty'
                WHEN count(reason) = count(line_no) THEN 'rejected'
                WHEN count(reason) > 0 THEN 'partial' ELSE 'loaded' END AS status,
           count(line_no) AS lines_delivered, count(line_no) - count(reason) AS records_staged,
           count(reason) AS lines_quarantined
    FROM (SELECT DISTINCT file_path, {files_sql}) files(file_path, is_unreadable)
    LEFT JOIN {validated} USING (file_path)
    GROUP BY file_path, is_unreadable"""


RECONCILE_DELIVERED_FILES = f"""
{_build_file_ledger_sql("events", "false FROM log_lines", _IS_EVENT_FILE, VALIDATED_EVENTS)}
UNION ALL
{_build_file_ledger_sql("songs", "content IS NULL FROM song_files", _IS_SONG_FILE, VALIDATED_SONGS)}"""
