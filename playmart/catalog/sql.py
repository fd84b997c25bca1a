"""DuckDB reference queries for the match audit and catalogue cleanup jobs."""

from playmart.functions.sql import (
    EXACT_MATCH,
    KNOWN_PLAY,
    PLAY,
    TOLERANT_MATCH,
    UTC_DATE,
)

MATCH_RATE_BY_DAY = f"""
SELECT play_date, count(*) AS plays, count(*) FILTER (exact) AS exact_plays,
       count(*) FILTER (tolerant) AS tolerant_plays,
       exact_plays / plays AS exact_rate, tolerant_plays / plays AS tolerant_rate
FROM (SELECT {UTC_DATE} AS play_date,
             EXISTS (FROM song_catalog WHERE {EXACT_MATCH}) AS exact,
             EXISTS (FROM song_catalog WHERE {TOLERANT_MATCH}) AS tolerant
      FROM app_events WHERE {KNOWN_PLAY})
GROUP BY play_date"""

_SAME_ARTIST = "lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))"
_SAME_TITLE = "lower(trim(song, ' ')) = lower(trim(title, ' '))"

UNMATCHED_PLAY_CAUSES = f"""
SELECT *, CASE
    WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing_field'
    WHEN EXISTS (FROM song_catalog WHERE song = title AND artist = artist_name)
        THEN 'length_differs'
    WHEN EXISTS (FROM song_catalog WHERE {_SAME_ARTIST} AND {_SAME_TITLE}) THEN 'spelling'
    WHEN EXISTS (FROM song_catalog WHERE {_SAME_ARTIST}) THEN 'unknown_title'
    ELSE 'unknown_artist' END AS cause
FROM (SELECT song, artist, length, count(*) AS plays, count(DISTINCT userid) AS listeners
      FROM app_events WHERE {KNOWN_PLAY} GROUP BY ALL)
WHERE NOT EXISTS (FROM song_catalog WHERE {EXACT_MATCH})"""

JOIN_FANOUT_AUDIT = f"""
SELECT title, artist_name, duration, catalog_rows, song_ids, count(page) AS plays,
       count(page) * (catalog_rows - 1) AS extra_rows
FROM (SELECT title, artist_name, duration, count(*) AS catalog_rows,
             count(DISTINCT song_id) AS song_ids
      FROM song_catalog GROUP BY ALL)
LEFT JOIN (FROM app_events WHERE {KNOWN_PLAY}) ON {EXACT_MATCH}
WHERE catalog_rows > 1 AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
GROUP BY title, artist_name, duration, catalog_rows, song_ids"""

UNPLAYED_SONGS = f"""
SELECT song_id AS songid, title, artist_name
FROM song_catalog
ANTI JOIN (SELECT song_id FROM app_events JOIN song_catalog ON {TOLERANT_MATCH} WHERE {PLAY})
    USING (song_id)
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_name) = 1"""

SONGPLAYS_BEST_MATCH = f"""
SELECT userid, sessionid, iteminsession, ts, song_id AS songid, artist_id AS artistid,
       CASE WHEN song_id IS NULL THEN 'none' WHEN {EXACT_MATCH} THEN 'exact' ELSE 'tolerant' END
           AS match_kind,
       count(DISTINCT song_id) OVER (PARTITION BY play) AS candidates
FROM (SELECT *, row_number() OVER () AS play FROM app_events WHERE {KNOWN_PLAY})
LEFT JOIN (FROM song_catalog WHERE song_id IS NOT NULL) ON {TOLERANT_MATCH}
QUALIFY 1 = row_number() OVER (
    PARTITION BY play
    ORDER BY match_kind, abs(coalesce(length, 0) - coalesce(duration, 0)), song_id, artist_id)"""

# DuckDB computes edit distance on bytes, so first map each character in a pair to one ASCII byte.
FUZZY_TITLE_MATCHES = f"""
WITH titles AS (
    SELECT lower(trim(artist_name, ' ')) AS artist, lower(trim(title, ' ')) AS title, song_id
    FROM song_catalog),
played AS (
    SELECT lower(trim(artist, ' ')) AS artist, lower(trim(song, ' ')) AS song, count(*) AS plays
    FROM app_events WHERE {PLAY} GROUP BY 1, 2),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(song || title, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM played JOIN titles USING (artist)
    WHERE artist <> '' AND song <> '' AND title <> '' AND song_id IS NOT NULL
      AND abs(length(song) - length(title)) <= 2
      AND NOT EXISTS (FROM titles t WHERE t.artist = played.artist AND t.title = played.song))
SELECT artist, song, song_id AS songid,
       levenshtein(translate(song, letters, bytes), translate(title, letters, bytes))::INT distance,
       plays
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id) = 1"""

REPAIR_MISENCODED_NAMES = r"""
WITH RECURSIVE logged(field, original, event_rows) AS (
    SELECT 'song', song, count(*) FROM app_events GROUP BY song UNION ALL
    SELECT 'artist', artist, count(*) FROM app_events GROUP BY artist),
repairs AS (
    SELECT field, original, original AS repaired, 0 AS rounds, event_rows FROM logged
    UNION ALL
    SELECT field, original, try(decode(unhex(bytes))), rounds + 1, event_rows
    FROM (SELECT *, array_to_string(
                 [printf('%02x', unicode(c)) FOR c IN string_split(repaired, '')], '') AS bytes
          FROM repairs WHERE regexp_full_match(repaired, '[\x00-\xff]*[\x80-\xff][\x00-\xff]*')))
SELECT *, EXISTS (FROM (SELECT 'song', title FROM song_catalog UNION
                        SELECT 'artist', artist_name FROM song_catalog) known(kind, name)
                  WHERE kind = field AND name = repaired) AS in_catalog
FROM repairs WHERE rounds > 0 AND repaired IS NOT NULL
QUALIFY rounds = max(rounds) OVER (PARTITION BY field, original)"""


def _build_clusters_sql(
    id_column: str, join_condition: str, output_columns: str
) -> str:
    return f"""
WITH RECURSIVE ids AS (FROM song_catalog WHERE {id_column} IS NOT NULL),
links AS (SELECT DISTINCT a.{id_column} src, b.{id_column} dst FROM ids a JOIN ids b ON {join_condition}),
reach(id, other) AS (
    SELECT {id_column}, {id_column} FROM ids
    UNION SELECT id, dst FROM reach JOIN links ON src = other)
FROM (SELECT id, min(other), count(*) FROM reach GROUP BY id) clusters({output_columns}, cluster_size)"""


_SAME_NAME = "lower(trim(a.artist_name, ' ')) = lower(trim(b.artist_name, ' '))"

ARTIST_IDENTITY_CLUSTERS = _build_clusters_sql(
    "artist_id",
    f"{_SAME_NAME} AND trim(a.artist_name, ' ') <> ''",
    "artistid, cluster_id",
)

DUPLICATE_SONG_CLUSTERS = _build_clusters_sql(
    "song_id",
    f"""{_SAME_NAME} AND lower(trim(a.title, ' ')) = lower(trim(b.title, ' '))
        AND abs(coalesce(a.duration, 0) - coalesce(b.duration, 0)) < 2""",
    "songid, canonical_songid",
)
