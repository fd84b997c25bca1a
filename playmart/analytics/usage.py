"""Usage reports: activity by time and platform, and peak concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import calendar
from playmart.functions.calendar import HOUR_MS, SECOND_MS, utc_date
from playmart.functions.events import (
    all_not_null,
    is_known_play,
    is_known_user,
    is_play,
    play_and_listener_aggs,
)
from playmart.functions.numbers import floor_div, sum_or_zero
from playmart.functions.text import extract_platform

MAX_PLAY_SECONDS = 86_400
MIN_ERROR_STATUS = 400


def aggregate_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Aggregate plays by subscription level, UTC weekday and hour, with shares within each level."""
    ts = F.col("ts")
    return (
        events.filter(is_known_play() & all_not_null("ts"))
        .groupBy(
            "level",
            calendar.weekday(utc_date(ts)).alias("weekday"),
            calendar.hour_of_day(ts).alias("hour"),
        )
        .agg(*play_and_listener_aggs(), sum_or_zero("length").alias("song_seconds"))
        .withColumn(
            "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("level"))
        )
    )


def build_calendar_rollup(events: DataFrame) -> DataFrame:
    """Roll up plays, listeners and sessions by day, month and year, with a grand total.

    Plays are pre-aggregated by session and day before the grouping sets multiply the row count.
    """
    period_cols = ("grain", "year", "month", "day")
    grain = F.get(F.lit(["day", "month", "year", "all"]), F.bit_count(F.grouping_id()))
    sum_aggs = [F.sum(name).alias(name) for name in ("plays", "paid_plays")]
    session_cols = ["userid", "sessionid"]
    date_cols = ["year", "month", "day"]
    return (
        events.filter(is_known_play() & all_not_null("ts"))
        .groupBy(*session_cols, utc_date(F.col("ts")).alias("date"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
        )
        .withColumns(
            {"year": F.year("date"), "month": F.month("date"), "day": F.day("date")}
        )
        .groupingSets(
            [session_cols + date_cols[:depth] for depth in range(4)],
            *session_cols,
            *date_cols,
        )
        .agg(grain.alias("grain"), *sum_aggs)
        .groupBy(*period_cols)
        .agg(
            *sum_aggs,
            F.count_distinct("userid").alias("listeners"),
            F.count("sessionid").alias("sessions"),
        )
    )


def aggregate_platform_usage(events: DataFrame) -> DataFrame:
    """Count events, plays, errors and known users per platform and UTC month."""
    sum_aggs = [F.sum(name).alias(name) for name in ("events", "plays", "errors")]
    month_start = F.trunc(utc_date(F.col("ts")), "month")
    return (
        events.filter(all_not_null("ts"))
        .groupBy("useragent", "userid", month_start.alias("month_start"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(F.col("status") >= MIN_ERROR_STATUS).alias("errors"),
        )
        .groupBy(extract_platform(F.col("useragent")).alias("platform"), "month_start")
        .agg(
            *sum_aggs,
            F.count_distinct(F.when(is_known_user(), F.col("userid"))).alias("users"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return peak concurrent plays, the earliest peak timestamp and plays started per UTC hour.

    Plays are split at hour boundaries so the sweep line runs independently for each hour. Deltas
    are pre-aggregated per millisecond, bounding each window partition regardless of play volume.
    """
    ts, hour = F.col("ts"), F.col("hour")
    end_ts = ts + F.col("length").cast("bigint") * SECOND_MS
    hours = F.sequence(floor_div(ts, HOUR_MS), floor_div(end_ts - 1, HOUR_MS))
    hour_start_ts = hour * HOUR_MS

    def build_delta(event_ts: Column, change: int, is_start: Column) -> Column:
        return F.struct(
            event_ts.alias("at"),
            F.lit(change).alias("change"),
            is_start.alias("started"),
        )

    deltas = F.array(
        build_delta(F.greatest(ts, hour_start_ts), 1, ts >= hour_start_ts),
        build_delta(end_ts, -1, F.lit(False)),
    )
    concurrent_plays = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return (
        events.filter(is_play() & calendar.is_valid_timestamp(ts))
        .filter(F.col("length").between(1, MAX_PLAY_SECONDS))
        .select("ts", "length", F.explode(hours).alias("hour"))
        .select("hour", F.inline(deltas))
        .filter(F.col("at") < hour_start_ts + HOUR_MS)
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"), F.count_if("started").alias("started"))
        .withColumn("running", concurrent_plays)
        .groupBy("hour")
        .agg(
            F.max("running").alias("peak"),
            F.min(F.struct(-F.col("running"), "at"))["at"].alias("peak_ts"),
            F.sum("started").alias("started"),
        )
        .select(
            calendar.hour_start(hour).alias("hour_start"), "peak", "peak_ts", "started"
        )
    )
