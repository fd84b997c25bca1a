"""Select the single best catalogue match per play, unlike the fact table, which keeps all matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null, is_known_play
from playmart.functions.keys import nulls_last_key
from playmart.operators.joins import adaptive_join, salted_join
from playmart.sources.scratch import materialise
from playmart.star.matching import EXACT, LOGGED_SONG, MATCH_KEY, TOLERANT


def select_best_matches(logged_songs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct logged song's best catalogue match with a non-null song id, if any.

    Candidates rank by exact match, then closest duration, then lowest song id and artist id.
    """
    songs = catalog.filter(all_not_null("song_id"))
    exact_lookup = (
        EXACT.key_catalog(songs)
        .groupBy(*MATCH_KEY)
        .agg(F.min(nulls_last_key("song_id", "artist_id")).alias("exact"))
    )
    duration_diff = F.abs(F.col("match_seconds") - F.zeroifnull("duration"))
    nearest = F.min(
        F.struct(duration_diff, nulls_last_key("song_id", "artist_id").alias("ids"))
    )
    tolerant_lookup = (
        TOLERANT.key_catalog(songs)
        .groupBy(*MATCH_KEY)
        .agg(
            nearest["ids"].alias("nearest"),
            F.count_distinct("song_id").alias("candidates"),
        )
    )
    tolerant_matches = adaptive_join(
        TOLERANT.key_plays(logged_songs), tolerant_lookup, MATCH_KEY
    ).drop(*MATCH_KEY)
    return adaptive_join(
        EXACT.key_plays(tolerant_matches), exact_lookup, MATCH_KEY, "left"
    ).selectExpr(
        *LOGGED_SONG,
        "coalesce(exact, nearest).song_id AS songid",
        "coalesce(exact, nearest).artist_id AS artistid",
        "if(exact IS NULL, 'tolerant', 'exact') AS match_kind",
        "candidates",
    )


def join_plays_to_best_match(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join known users' plays to their best match, resolving each distinct logged song once."""
    plays = events.filter(is_known_play())
    # A struct key makes the join null-safe, so plays with a null length still match.
    join_key = F.struct(*LOGGED_SONG).alias("logged")
    best_matches = select_best_matches(plays.select(*LOGGED_SONG).distinct(), catalog)
    match_lookup = materialise(
        best_matches.select(join_key, "songid", "artistid", "match_kind", "candidates")
    )
    keyed_plays = plays.select("userid", "sessionid", "iteminsession", "ts", join_key)
    return (
        salted_join(keyed_plays, match_lookup, ["logged"], "left", scatter_by=["ts"])
        .drop("logged")
        .fillna({"match_kind": "none", "candidates": 0})
    )
