"""UTC calendar fields derived from epoch milliseconds.

All expressions use epoch arithmetic, so results do not depend on the session time zone.
Values outside the supported timestamp range return null instead of failing the job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div, truncating_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Timestamps are 64-bit microsecond counts, covering about 290,000 years either side of the epoch.
MAX_EPOCH_MS = 9_200_000_000_000_000


def epoch_ms(day: date) -> int:
    """Return the start of `day` in UTC as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def is_valid_timestamp(ts: Column) -> Column:
    """Check whether `ts` is within the supported timestamp range; null if `ts` is null."""
    return ts.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)


def start_time(ts: Column) -> Column:
    """Convert `ts` to a TIMESTAMP_NTZ in UTC, truncated toward zero to whole seconds."""
    return F.when(is_valid_timestamp(ts), _timestamp(truncating_div(ts, SECOND_MS)))


def epoch_hour(ts: Column) -> Column:
    """Convert `ts` to hours since the epoch, rounded down."""
    return F.when(is_valid_timestamp(ts), floor_div(ts, HOUR_MS))


def hour_start(hour: Column) -> Column:
    """Return the start of an `epoch_hour` as a TIMESTAMP_NTZ in UTC."""
    return _timestamp(hour.cast("bigint") * 3600)


def hour_of_day(ts: Column) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Return the UTC date of `ts`."""
    return F.when(
        is_valid_timestamp(ts), F.date_from_unix_date(floor_div(ts, DAY_MS).cast("int"))
    )


def week_start(ts: Column) -> Column:
    """Return the Monday of the UTC week containing `ts`."""
    return F.trunc(utc_date(ts), "week")


def weekday(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return the time dimension columns, using the ISO week and the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }


def _timestamp(epoch_seconds: Column) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL 1 SECOND") * epoch_seconds
    )
