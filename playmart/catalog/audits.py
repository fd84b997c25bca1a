"""Audits of the join between plays and the catalogue.

Plays are pre-aggregated by logged song so that popular songs do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import all_not_null, is_known_play, is_play
from playmart.functions.keys import nulls_last_key
from playmart.functions.text import normalise_text
from playmart.operators.joins import adaptive_join
from playmart.star.matching import EXACT, LOGGED_SONG, MATCH_KEY, TOLERANT


def compute_daily_match_rates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute exact and tolerant match counts and rates for known users' plays per UTC date."""
    play_counts = (
        events.filter(is_known_play())
        .groupBy(utc_date(F.col("ts")).alias("play_date"), *LOGGED_SONG)
        .agg(F.count("*").alias("plays"))
    )
    for name, rule in (("exact", EXACT), ("tolerant", TOLERANT)):
        catalog_keys = rule.known_keys(catalog).withColumn(name, F.lit(True))
        play_counts = adaptive_join(
            rule.key_plays(play_counts), catalog_keys, MATCH_KEY, "left"
        ).drop(*MATCH_KEY)
    return (
        play_counts.groupBy("play_date")
        .agg(
            F.sum("plays").alias("plays"),
            F.expr("sum(if(exact, plays, 0)) AS exact_plays"),
            F.expr("sum(if(tolerant, plays, 0)) AS tolerant_plays"),
        )
        .selectExpr(
            "*",
            "exact_plays / plays AS exact_rate",
            "tolerant_plays / plays AS tolerant_rate",
        )
    )


def find_unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return play counts, listener counts and a likely cause for logged songs with no exact match."""
    play_counts = (
        events.filter(is_known_play())
        .groupBy(*LOGGED_SONG)
        .agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners"))
    )
    unmatched = adaptive_join(
        EXACT.key_plays(play_counts), EXACT.known_keys(catalog), MATCH_KEY, "left_anti"
    )

    # A cause applies if the play matches a catalogue row on that cause's join key.
    join_keys_by_cause = {
        "length_differs": F.struct("song", "artist"),
        "spelling": F.struct(normalise_text("song"), normalise_text("artist")),
        "unknown_title": normalise_text("artist"),
    }
    catalog_names = catalog.selectExpr("title AS song", "artist_name AS artist")
    cause = F.when(~all_not_null(*LOGGED_SONG), "missing_field")
    for name, join_key in join_keys_by_cause.items():
        unmatched = _with_match_flag(unmatched, catalog_names, join_key, name)
        cause = cause.when(F.col(name), name)
    return unmatched.select(
        *play_counts.columns, cause.otherwise("unknown_artist").alias("cause")
    )


def audit_join_fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report duplicate catalogue join keys and the number of extra fact rows they produce."""
    key_cols = ("title", "artist_name", "duration")
    duplicate_keys = (
        catalog.filter(all_not_null(*key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .filter("catalog_rows > 1")
    )
    play_counts = (
        events.filter(is_known_play())
        .groupBy(*LOGGED_SONG)
        .count()
        .toDF(*key_cols, "plays")
    )
    return (
        duplicate_keys.join(play_counts, list(key_cols), "left")
        .fillna({"plays": 0})
        .withColumn("extra_rows", F.col("plays") * (F.col("catalog_rows") - 1))
    )


def find_unplayed_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return song ids with no tolerant match to any play, each with its first title in sort order."""
    logged_songs = events.filter(is_play()).select(*LOGGED_SONG).distinct()
    played_keys = TOLERANT.key_plays(logged_songs).select(*MATCH_KEY).distinct()
    songs = catalog.filter(all_not_null("song_id"))
    matched_songs = adaptive_join(
        TOLERANT.key_catalog(songs), played_keys, MATCH_KEY, "left_semi"
    )
    return (
        songs.groupBy("song_id")
        .agg(F.min(nulls_last_key("title", "artist_name")).alias("least"))
        .join(matched_songs.select("song_id").distinct(), "song_id", "left_anti")
        .selectExpr("song_id AS songid", "least.title", "least.artist_name")
    )


def _with_match_flag(
    df: DataFrame, lookup: DataFrame, join_key: Column, flag_col: str
) -> DataFrame:
    flags = lookup.select(
        join_key.alias("_values"), F.lit(True).alias(flag_col)
    ).distinct()
    return adaptive_join(
        df.withColumn("_values", join_key), flags, ["_values"], "left"
    ).drop("_values")
