"""Popularity charts by week, location, release decade and artist origin, and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import week_start
from playmart.functions.events import (
    all_not_null,
    is_known_play,
    is_play,
    play_and_listener_aggs,
)
from playmart.functions.keys import nulls_last_key
from playmart.functions.numbers import floor_div
from playmart.operators.joins import adaptive_join, salted_join
from playmart.operators.ranking import top_n_per_key
from playmart.sources.scratch import materialise
from playmart.star.matching import EXACT, MATCH_KEY


def rank_songs_by_week(
    events: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's most played catalogue songs with their overall rank the previous week.

    The previous rank is a count of songs ranked at or above the song, avoiding a full weekly sort.
    """
    plays = _join_deduplicated_catalog(
        events.filter(all_not_null("ts")),
        catalog.filter(all_not_null("song_id")),
        "song_id",
    )
    group_cols = week_start(F.col("ts")).alias("week_start"), F.col("song_id").alias(
        "songid"
    )
    weekly_counts = materialise(
        plays.groupBy(*group_cols).agg(*play_and_listener_aggs())
    )
    chart = top_n_per_key(
        weekly_counts, ["week_start"], [F.desc("plays"), "songid"], top_n
    )

    previous_week = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "songid",
        F.struct(-F.col("plays"), "songid").alias("standing"),
    )
    chart_with_previous = chart.join(previous_week, ["week_start", "songid"])
    previous_sort_keys = previous_week.select(
        "week_start", F.col("standing").alias("rival")
    )
    previous_ranks = (
        adaptive_join(
            previous_sort_keys,
            chart_with_previous.select("week_start", "position", "standing"),
            ["week_start"],
        )
        .filter("rival <= standing")
        .groupBy("week_start", "position")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return chart.join(previous_ranks, ["week_start", "position"], "left")


def rank_artists_by_location(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's top artists by listener count, with their share of its listeners."""
    plays = events.filter(is_known_play() & all_not_null("location", "artist"))
    artist_stats = plays.groupBy("location", "artist").agg(*play_and_listener_aggs())
    user_counts = plays.groupBy("location").agg(
        F.count_distinct("userid").alias("users")
    )
    return (
        top_n_per_key(
            artist_stats,
            ["location"],
            [F.desc("listeners"), F.desc("plays"), "artist"],
            top_n,
        )
        .join(user_counts, "location")
        .withColumn("reach", F.col("listeners") / F.col("users"))
        .select("location", "position", "artist", "listeners", "plays", "reach")
    )


def aggregate_by_decade_and_origin(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate matched plays by release decade and the artist's 10-degree lat/long grid cell."""
    catalog_cols = ("song_id", "year", "artist_latitude", "artist_longitude")
    plays = _join_deduplicated_catalog(events, catalog, *catalog_cols)
    year = F.when(F.col("year") > 0, F.col("year"))
    return plays.groupBy(
        (floor_div(year, 10) * 10).cast("int").alias("decade"),
        (floor_div(F.col("artist_latitude"), 10) * 10).alias("latitude_cell"),
        (floor_div(F.col("artist_longitude"), 10) * 10).alias("longitude_cell"),
    ).agg(*play_and_listener_aggs(), F.count_distinct("song_id").alias("songs"))


def find_heavy_hitters(events: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return tracks that account for at least `1 / share_denominator` of all plays.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    plays = events.filter(is_play() & all_not_null("artist", "song"))
    return (
        plays.groupBy("artist", "song")
        .agg(F.count("*").alias("estimated_plays"))
        .withColumn("total_plays", plays.select(F.count("*")).scalar())
        .filter(F.col("estimated_plays") * share_denominator >= F.col("total_plays"))
    )


def _join_deduplicated_catalog(
    events: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Inner join known users' plays to their first exact catalogue match, ordered by `columns`."""
    songs = (
        EXACT.key_catalog(catalog)
        .groupBy(*MATCH_KEY)
        .agg(F.min(nulls_last_key(*columns)).alias("least"))
        .select(*MATCH_KEY, *[f"least.{name}" for name in columns])
    )
    plays = EXACT.key_plays(events.filter(is_known_play())).select(
        "ts", "userid", *MATCH_KEY
    )
    return salted_join(plays, songs, MATCH_KEY, "inner", scatter_by=["userid"])
