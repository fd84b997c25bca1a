"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import filter_session_events
from playmart.functions.calendar import utc_date, week_start
from playmart.functions.events import SESSION_KEY, all_not_null, is_known_play
from playmart.schemas import TableSpec

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# A quantile's rank error is at most the session count divided by this value.
QUANTILE_ACCURACY = 2_000

ARTIST_DAYS = TableSpec(
    "artist_days",
    {"artist": "string", "play_date": "date", "plays": "bigint", "sketch": "binary"},
)


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners per artist and UTC date."""
    return (
        events.filter(is_known_play() & all_not_null("ts", "artist"))
        .groupBy("artist", utc_date(F.col("ts")).alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", SKETCH_PRECISION).alias("sketch"),
        )
    )


def roll_up_listeners(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly and all-time plays and estimated listeners per artist."""
    month = F.substring_index(F.col("play_date").cast("string"), "-", 2)
    return (
        daily_sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )


def estimate_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session length by start week and paid status."""
    quantiles = F.percentile_approx("length_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            week_start(F.min("ts")).alias("week_start"),
            F.bool_or(F.col("level").eqNullSafe("paid")).alias("paid"),
            F.try_subtract(F.max("ts"), F.min("ts")).alias("length_ms"),
        )
        .groupBy("week_start", "paid")
        .agg(
            F.count("*").alias("sessions"),
            *[
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
            ],
        )
    )
