"""DuckDB SQL for the models' expected populations and actual outcomes at the default cutoff."""

from playmart.functions.calendar import DAY_MS, epoch_ms
from playmart.functions.sql import HOUR_START, KNOWN_PLAY, PLAY
from playmart.models.history import DEFAULT_CUTOFF

_CUTOFF = epoch_ms(DEFAULT_CUTOFF)
_IS_HISTORY = f"ts < {_CUTOFF} AND log_date < DATE '{DEFAULT_CUTOFF}'"
_IS_RECENT = f"{_IS_HISTORY} AND ts >= {_CUTOFF - 28 * DAY_MS}"

TRACK_PLAYS = f"""
SELECT userid, sessionid, lower(trim(artist, ' ')) AS artist, lower(trim(song, ' ')) AS song,
       {_IS_HISTORY} AS is_history, ts >= {_CUTOFF} AS is_later
FROM app_events WHERE {KNOWN_PLAY} AND artist IS NOT NULL AND song IS NOT NULL"""

RECENT_LISTENERS = f"""
WITH later AS (FROM app_events WHERE ts >= {_CUTOFF} AND ts < {_CUTOFF + 14 * DAY_MS})
SELECT userid, count(*) AS recent_plays,
       bool_and(level IS NOT DISTINCT FROM 'free') FILTER (ts = last_ts) AS is_free,
       NOT EXISTS (FROM later WHERE later.userid = recent.userid AND {PLAY}) AS churned,
       EXISTS (FROM later WHERE later.userid = recent.userid AND page = 'Submit Upgrade') upgraded
FROM (SELECT userid, ts, level, max(ts) OVER (PARTITION BY userid) AS last_ts
      FROM app_events WHERE {KNOWN_PLAY} AND {_IS_RECENT}) recent
GROUP BY userid"""

FORECAST_HOURS = f"""
WITH plays AS (FROM app_events WHERE {KNOWN_PLAY})
SELECT wanted AS level, hour_start,
       (SELECT count(*) / 672 FROM plays WHERE level = wanted AND {_IS_RECENT}) AS baseline_plays,
       (SELECT count(*) FROM plays WHERE level = wanted AND {HOUR_START} = hour_start) AS plays
FROM (VALUES ('free'), ('paid')) levels(wanted),
     range(epoch_ms({_CUTOFF}), epoch_ms({_CUTOFF + 7 * DAY_MS}), INTERVAL 1 HOUR) h(hour_start)"""

DAYPART_SHARES = f"""
SELECT userid, avg((part = 0)::INT) AS night_share, avg((part = 1)::INT) AS morning_share,
       avg((part = 2)::INT) AS afternoon_share, avg((part = 3)::INT) AS evening_share
FROM (SELECT userid, hour(epoch_ms(ts)) // 6 AS part FROM app_events
      WHERE {KNOWN_PLAY} AND ts IS NOT NULL)
GROUP BY userid HAVING count(*) >= 10"""

LATER_VERDICTS = f"""
SELECT label_id, song_id, is_match FROM match_labels WHERE reviewed_on >= '{DEFAULT_CUTOFF}'"""
