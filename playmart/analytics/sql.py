"""DuckDB reference queries for the listening reports."""

from playmart.functions.sql import (
    EXACT_MATCH,
    KNOWN_PLAY,
    KNOWN_USER,
    PLAY,
    UTC_DATE,
    WEEK_START,
)

_DATED_PLAYS = f"""(
    SELECT *, {UTC_DATE} AS play_date, {WEEK_START} AS week_start
    FROM app_events WHERE {KNOWN_PLAY} AND ts IS NOT NULL)"""

_SESSION_EVENTS = f"""(
    FROM app_events WHERE {KNOWN_USER} AND sessionid IS NOT NULL AND ts IS NOT NULL)"""

TOP_SONGS_WEEKLY = f"""
WITH songs AS (
    SELECT title, artist_name, duration, min(song_id) AS songid
    FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, songid))::INT
               AS position,
           songid, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM {_DATED_PLAYS} JOIN songs ON {EXACT_MATCH} GROUP BY week_start, songid)
SELECT chart.*, earlier.position AS previous_position
FROM ranked chart
LEFT JOIN ranked earlier
    ON earlier.songid = chart.songid AND earlier.week_start = chart.week_start - 7
WHERE chart.position <= 10"""

TOP_ARTISTS_BY_LOCATION = f"""
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist))::INT
           AS position,
       artist, listeners, plays, listeners / audience AS reach
FROM (SELECT location, artist, audience, count(DISTINCT userid) AS listeners, count(*) AS plays
      FROM (SELECT *, count(DISTINCT userid) OVER (PARTITION BY location) AS audience
            FROM app_events WHERE {KNOWN_PLAY} AND location IS NOT NULL AND artist IS NOT NULL)
      GROUP BY ALL)
QUALIFY position <= 5"""

PLAYS_BY_DECADE_AND_ORIGIN = f"""
SELECT if(year > 0, year // 10 * 10, NULL) AS decade,
       (floor(artist_latitude / 10) * 10)::BIGINT AS latitude_cell,
       (floor(artist_longitude / 10) * 10)::BIGINT AS longitude_cell,
       count(*) AS plays, count(DISTINCT userid) AS listeners, count(DISTINCT song_id) AS songs
FROM app_events
JOIN (FROM song_catalog QUALIFY 1 = row_number() OVER (
          PARTITION BY title, artist_name, duration
          ORDER BY song_id, year, artist_latitude, artist_longitude)) ON {EXACT_MATCH}
WHERE {KNOWN_PLAY} GROUP BY ALL"""

HEAVY_HITTER_SONGS = f"""
SELECT artist, song, count(*) AS estimated_plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
FROM app_events WHERE {PLAY} AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song QUALIFY estimated_plays * 1000 >= total_plays"""

PLAYS_BY_WEEKDAY_HOUR = f"""
SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS share
FROM (SELECT level, dayofweek(play_date)::INT AS weekday, hour(epoch_ms(ts))::INT AS hour,
             count(*) AS plays, count(DISTINCT userid) AS listeners,
             coalesce(sum(length), 0)::BIGINT AS song_seconds
      FROM {_DATED_PLAYS} GROUP BY ALL)"""

PLAYS_CALENDAR_ROLLUP = f"""
SELECT CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year'
            WHEN day IS NULL THEN 'month' ELSE 'day' END AS grain,
       year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT userid) AS listeners,
       count(DISTINCT (userid, sessionid)) FILTER (sessionid IS NOT NULL) AS sessions
FROM (SELECT *, year(play_date)::INT AS year, month(play_date)::INT AS month,
             day(play_date)::INT AS day FROM {_DATED_PLAYS})
GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0"""

USAGE_BY_PLATFORM = rf"""
SELECT coalesce(nullif(trim(regexp_extract(useragent, '^[^(]*\(([^;)]*)', 1), ' '), ''), 'unknown')
           AS platform,
       date_trunc('month', {UTC_DATE})::DATE AS month_start, count(*) AS events,
       count(*) FILTER ({PLAY}) AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT nullif(userid, 0)) AS users, errors / events AS error_rate
FROM app_events WHERE ts IS NOT NULL GROUP BY 1, 2"""

PEAK_CONCURRENT_PLAYS = f"""
WITH plays AS (
    SELECT ts, ts + 1000 * length::BIGINT AS stop FROM app_events
    WHERE {PLAY} AND ts IS NOT NULL AND length BETWEEN 1 AND 86400),
steps(instant, change) AS (
    SELECT ts, 1 FROM plays UNION ALL SELECT stop, -1 FROM plays UNION ALL
    SELECT unnest(range(ceil(ts / 3600000)::BIGINT * 3600000, stop, 3600000)), 0 FROM plays)
SELECT date_trunc('hour', epoch_ms(instant))::TIMESTAMP AS hour_start, max(running)::BIGINT AS peak,
       first(instant ORDER BY running DESC, instant) AS peak_ts,
       count(*) FILTER (change = 1) AS started
FROM (SELECT *, sum(change) OVER (ORDER BY instant) AS running FROM steps)
WHERE running > 0 GROUP BY 1"""

ACTIVE_USERS_ROLLING = f"""
WITH active AS (
    SELECT DISTINCT userid, play_date AS seen, min(play_date) OVER (PARTITION BY userid) AS debut
    FROM {_DATED_PLAYS})
SELECT play_date, count(DISTINCT userid) FILTER (seen = play_date) AS users_1d,
       count(DISTINCT userid) FILTER (seen > play_date - 7) AS users_7d,
       count(DISTINCT userid) AS users_28d,
       count(DISTINCT userid) FILTER (debut = play_date) AS new_users,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT seen AS play_date FROM active)
JOIN active ON seen BETWEEN play_date - 27 AND play_date
GROUP BY play_date"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT userid, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM {_DATED_PLAYS} GROUP BY userid)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT userid) AS active_users, active_users / cohort_size AS retention
FROM {_DATED_PLAYS} JOIN cohorts USING (userid) GROUP BY 1, 2, 3"""

USER_LISTENING_PROFILE = f"""
WITH plays AS (
    SELECT *, count(artist) OVER (PARTITION BY userid, artist) AS artist_plays,
           play_date - (dense_rank() OVER (PARTITION BY userid ORDER BY play_date))::INT AS run
    FROM {_DATED_PLAYS})
SELECT userid, count(*) AS plays, count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       count(DISTINCT play_date) AS active_days, max(play_date) AS last_date,
       max(run_days) AS longest_streak, count(DISTINCT artist) AS artists,
       first(artist ORDER BY artist_plays DESC, artist) AS top_artist
FROM (SELECT *, count(DISTINCT play_date) OVER (PARTITION BY userid, run) AS run_days FROM plays)
GROUP BY userid"""

UPGRADE_FUNNEL = f"""
WITH played AS (
    SELECT *, min(ts) FILTER ({PLAY} AND level = 'free') OVER (PARTITION BY userid) free_play_ts
    FROM app_events WHERE {KNOWN_USER}),
offered AS (
    SELECT *, min(ts) FILTER (page = 'Upgrade' AND ts >= free_play_ts)
              OVER (PARTITION BY userid) AS offer_ts FROM played),
submitted AS (
    SELECT *, min(ts) FILTER (page = 'Submit Upgrade' AND ts >= offer_ts)
              OVER (PARTITION BY userid) AS submit_ts FROM offered)
SELECT userid, free_play_ts, offer_ts, submit_ts,
       min(ts) FILTER ({PLAY} AND level = 'paid' AND ts >= submit_ts) AS paid_play_ts,
       list_count([free_play_ts, offer_ts, submit_ts, paid_play_ts])::INT AS steps_reached
FROM submitted WHERE free_play_ts IS NOT NULL GROUP BY 1, 2, 3, 4"""

SESSION_SUMMARY = f"""
SELECT userid, sessionid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER ({PLAY}) AS plays, count(DISTINCT artist) FILTER ({PLAY}) AS artists,
       coalesce(sum(length) FILTER ({PLAY}), 0)::BIGINT AS song_seconds,
       list(page ORDER BY ts, iteminsession, page)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession, page)[-1] AS exit_page
FROM {_SESSION_EVENTS} GROUP BY userid, sessionid"""

PLAY_SEQUENCE = f"""(
    SELECT *, lead(ts) OVER w AS next_ts, lead(artist) OVER w AS next_artist,
           lead(song) OVER w AS next_song
    FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, artist, song FROM {_SESSION_EVENTS}
          WHERE {PLAY} AND artist IS NOT NULL AND song IS NOT NULL)
    WINDOW w AS (PARTITION BY userid, sessionid ORDER BY ts, iteminsession, artist, song))"""

SONG_SKIP_RATES = f"""
SELECT artist, song, count(*) AS plays, count(next_ts) AS followed,
       count(*) FILTER (next_ts - ts < 30000) AS skipped, skipped / nullif(followed, 0) skip_rate
FROM {PLAY_SEQUENCE} GROUP BY artist, song"""

NEXT_SONG_TRANSITIONS = f"""
SELECT artist, song,
       (row_number() OVER (track ORDER BY count(*) DESC, next_artist, next_song))::INT AS position,
       next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER track AS probability
FROM {PLAY_SEQUENCE} WHERE next_artist <> artist OR next_song <> song
GROUP BY artist, song, next_artist, next_song
WINDOW track AS (PARTITION BY artist, song) QUALIFY position <= 3"""

SESSION_SPANS = f"""
SELECT userid, sessionid, min(ts) AS opened, max(ts) AS closed,
       count(*) FILTER (level = 'paid') > 0 AS paid, min({WEEK_START}) AS week_start
FROM {_SESSION_EVENTS} GROUP BY userid, sessionid"""

OVERLAPPING_SESSIONS = f"""
WITH spans AS ({SESSION_SPANS})
SELECT userid, count(*) AS sessions, count(*) FILTER (partners > 0) AS overlapping_sessions,
       (sum(partners) // 2)::BIGINT AS overlapping_pairs, max(open_at_start) AS peak_open
FROM (SELECT a.userid, count(*) - 1 AS partners,
             count(*) FILTER (b.opened <= a.opened) AS open_at_start
      FROM spans a
      JOIN spans b ON a.userid = b.userid AND b.opened <= a.closed AND a.opened <= b.closed
      GROUP BY a.userid, a.sessionid)
GROUP BY userid HAVING overlapping_pairs > 0"""

# Exact counterpart of the sketch-based `approx_listeners_rollup`.
EXACT_LISTENERS_ROLLUP = f"""
SELECT artist, coalesce(month, 'all') AS period, count(*) AS plays,
       count(DISTINCT userid) AS listeners
FROM (SELECT *, strftime(play_date, '%Y-%m') AS month FROM {_DATED_PLAYS})
WHERE artist IS NOT NULL GROUP BY artist, ROLLUP (month)"""
