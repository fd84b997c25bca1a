"""Build the play fact table with ordinal hash, serial or natural hash keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS, MINUTE_MS, start_time
from playmart.functions.events import is_known_play, is_play
from playmart.functions.keys import md5_key
from playmart.functions.numbers import truncating_div
from playmart.operators.numbering import RangePartitions, number_by_buckets, number_rows
from playmart.operators.ranking import ascending_nulls_last
from playmart.schemas import PLAY_COLUMNS
from playmart.session import get_shuffle_partitions
from playmart.sources.frames import is_broadcastable
from playmart.star.matching import (
    LOGGED_SONG,
    MatchRule,
    SongIndex,
    join_range_partitioned,
)

# Takes the output of `play_rows` and the number of play ids issued so far.
KeyAssigner = Callable[[DataFrame, int], DataFrame]

# Order by timestamp; the remaining columns are tie-breakers that keep the keys deterministic.
PLAY_ORDER = (
    "ts",
    "sessionid",
    "iteminsession",
    "userid",
    "level",
    "songid",
    "artistid",
    "location",
    "user_agent",
)


def logged_plays(events: DataFrame, anonymous: bool = False) -> DataFrame:
    """Select the play columns the fact table needs, for known users only unless `anonymous` is set."""
    return events.filter(is_play() if anonymous else is_known_play()).select(
        "ts",
        start_time(F.col("ts")).alias("start_time"),
        "userid",
        "level",
        "sessionid",
        "iteminsession",
        "location",
        F.col("useragent").alias("user_agent"),
        *LOGGED_SONG,
    )


def play_rows(
    events: DataFrame, catalog: DataFrame, rule: MatchRule, anonymous: bool = False
) -> DataFrame:
    """Left join plays to the catalogue, giving one unkeyed fact row per match or unmatched play."""
    joined_df = SongIndex.of(catalog, rule).join(logged_plays(events, anonymous))
    return joined_df.select("start_time", *PLAY_ORDER)


def assign_ordinal_hash_keys(rows: DataFrame, issued: int = 0) -> DataFrame:
    """Assign keys by hashing the session id, start time and global row number.

    Keys are unique even for duplicate rows, but a late-arriving play changes all subsequent keys.
    """
    bucket = _time_bucket(rows.sparkSession)
    return _hash_ordinals(
        number_by_buckets(rows, "ordinal", ascending_nulls_last(*PLAY_ORDER), bucket)
    )


def build_fact_with_ordinal_keys(
    events: DataFrame,
    catalog: DataFrame,
    rule: MatchRule,
    anonymous: bool = False,
    duplicate_index: SongIndex | None = None,
) -> DataFrame:
    """Combine `play_rows` and `assign_ordinal_hash_keys`, shuffling plays once even for a large catalogue."""
    plays = logged_plays(events, anonymous)
    range_partitions = None
    if not is_broadcastable(SongIndex.of(catalog, rule).entries):
        match_counts = (
            duplicate_index or SongIndex.of_repeats(catalog, rule)
        ).count_matches(plays)
        range_partitions = RangePartitions.of(
            match_counts, _time_bucket(events.sparkSession), F.col("copies")
        )
    if range_partitions is None:
        return assign_ordinal_hash_keys(play_rows(events, catalog, rule, anonymous))

    joined_df = join_range_partitioned(plays, catalog, rule, range_partitions)
    numbered_df = range_partitions.number(
        joined_df, "ordinal", ascending_nulls_last(*PLAY_ORDER)
    )
    # Recompute the start time here to keep it out of the shuffle.
    return _hash_ordinals(numbered_df.withColumn("start_time", start_time(F.col("ts"))))


def assign_serial_keys(rows: DataFrame, issued: int = 0) -> DataFrame:
    """Assign sequential integer keys starting at `issued + 1`, in no particular row order."""
    numbered_df = number_rows(rows.select(*PLAY_COLUMNS), "playid", start=issued + 1)
    return numbered_df.select("playid", *PLAY_COLUMNS)


def assign_natural_hash_keys(rows: DataFrame, issued: int = 0) -> DataFrame:
    """Hash session id and start time into stable keys; a session's plays in the same second collide."""
    return rows.select(natural_key().alias("playid"), *PLAY_COLUMNS)


def natural_key() -> Column:
    return md5_key("sessionid", "start_time")


def _time_bucket(spark: SparkSession) -> Column:
    # There must be many more buckets than the range partitions built from them.
    return truncating_div(
        F.col("ts"), max(MINUTE_MS, DAY_MS // get_shuffle_partitions(spark))
    )


def _hash_ordinals(numbered_df: DataFrame) -> DataFrame:
    playid = md5_key("sessionid", "start_time", "ordinal")
    return numbered_df.select(playid.alias("playid"), *PLAY_COLUMNS)
