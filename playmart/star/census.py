"""Weighted versions of the star tables, so audits can compute counts without a full build.

Each row's `copies` column is the number of rows it represents in the full table. This avoids
numbering the fact rows, and avoids join fan-out when a play matches multiple catalogue rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.events import is_known_user, is_play
from playmart.sources.scratch import materialise
from playmart.star import facts
from playmart.star.matching import LOGGED_SONG, SongIndex
from playmart.star.profiles import Profile

_USER_COLUMNS = ("userid", "firstname", "lastname", "gender", "level")


def build_key_check_tables(
    profile: Profile, events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build the five tables with their keys and required columns; the fact uses its natural key."""
    plays = facts.logged_plays(events, profile.anonymous_plays)
    match_counts = (
        SongIndex.of(catalog, profile.rule).without_ids().count_matches(plays)
    )
    return _build_check_tables(profile, events, catalog, match_counts)


def build_null_count_tables(
    profiles: Iterable[Profile], events: DataFrame, catalog: DataFrame
) -> dict[str, dict[str, DataFrame]]:
    """Build each profile's five tables in a form that is only valid for row and null counts.

    Plays are pre-aggregated once for all profiles: by logged song and null pattern, and separately
    by user attributes. The natural key can replace the ordinal key here because both are null for
    exactly the same rows.
    """
    nullable_columns = ("start_time", "sessionid", "userid")
    play_counts = (
        facts.logged_plays(events, anonymous=True)
        .groupBy(*LOGGED_SONG, is_known_user(), *map(F.isnull, nullable_columns))
        .agg(
            F.count("*").alias("plays"),
            *[F.min(name).alias(name) for name in nullable_columns],
        )
        .select(*LOGGED_SONG, "plays", *nullable_columns)
    )
    recency_aggs = [
        F.max(name).alias(name) for name in ("ts", "sessionid", "iteminsession")
    ]
    deduplicated_plays = (
        events.filter(is_play()).groupBy("page", *_USER_COLUMNS).agg(*recency_aggs)
    )
    play_counts, user_plays = run_concurrently(
        events.sparkSession, materialise, [play_counts, deduplicated_plays]
    )

    def build_profile_tables(profile: Profile) -> dict[str, DataFrame]:
        plays = (
            play_counts
            if profile.anonymous_plays
            else play_counts.filter(is_known_user())
        )
        match_counts = SongIndex.of(catalog, profile.rule).count_matches(plays)
        weighted_counts = match_counts.withColumn(
            "copies", F.col("copies") * F.col("plays")
        )
        tables = _build_check_tables(profile, events, catalog, weighted_counts)
        return tables | {"users": with_unit_weight(profile.users(user_plays))}

    return {profile.name: build_profile_tables(profile) for profile in profiles}


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Set the `copies` weight to 1 for every row."""
    return df.withColumn("copies", F.lit(1))


def _build_check_tables(
    profile: Profile, events: DataFrame, catalog: DataFrame, match_counts: DataFrame
) -> dict[str, DataFrame]:
    plays = facts.logged_plays(events, profile.anonymous_plays)
    return {
        "songplays": match_counts.withColumn("playid", facts.natural_key()),
        "users": with_unit_weight(profile.users(events)),
        "songs": with_unit_weight(profile.songs(catalog)),
        "artists": with_unit_weight(profile.artists(catalog)),
        "time": (
            match_counts
            if profile.time_per_play
            else with_unit_weight(profile.time(plays))
        ),
    }
