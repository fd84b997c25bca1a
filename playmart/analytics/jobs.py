"""Jobs that build listening reports from the staged data in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import audience, charts, sessions, sketches, usage
from playmart.sources.datasets import read_events, read_staged
from playmart.sources.warehouse import Warehouse


def top_songs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten most played catalogue songs with their previous week's rank."""
    return charts.rank_songs_by_week(*read_staged(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listener count for each listener location."""
    return charts.rank_artists_by_location(read_events(spark, data_dir))


def plays_by_decade_and_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by release decade and artist location."""
    return charts.aggregate_by_decade_and_origin(*read_staged(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks with at least 0.1% of all plays: the hot keys that skew the catalogue join."""
    return charts.find_heavy_hitters(read_events(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by subscription level, weekday and hour."""
    return usage.aggregate_by_weekday_hour(read_events(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and sessions by day, month and year, with a grand total."""
    return usage.build_calendar_rollup(read_events(spark, data_dir))


def usage_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage and error rates for each platform parsed from the user agent."""
    return usage.aggregate_platform_usage(read_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return usage.compute_hourly_peak_concurrency(read_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active listeners over rolling windows."""
    return audience.count_active_users(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return audience.compute_weekly_retention(read_events(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play count, top artist and longest daily streak."""
    return audience.build_listener_profiles(read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free listener's progress through the free-to-paid conversion funnel."""
    return audience.build_upgrade_funnel(read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, play count, and entry and exit pages."""
    return sessions.summarise_sessions(read_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate for each track."""
    return sessions.compute_skip_rates(read_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's three most frequent next tracks, for autoplay."""
    return sessions.rank_next_tracks(read_events(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with concurrent sessions, which may indicate account sharing."""
    return sessions.find_shared_accounts(read_events(spark, data_dir))


def approx_listeners_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write daily listener sketches to `artist_days` and compute rollups from that table alone."""
    daily_sketches = sketches.build_daily_listener_sketches(
        read_events(spark, data_dir)
    )
    stored_sketches = (
        Warehouse(spark, warehouse).table(sketches.ARTIST_DAYS).replace(daily_sketches)
    )
    return sketches.roll_up_listeners(stored_sketches)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly session length percentiles for free and paid users."""
    return sketches.estimate_session_length_quantiles(read_events(spark, data_dir))
