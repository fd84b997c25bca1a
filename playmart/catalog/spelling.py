"""Corrections for logged titles and artists that are misspelt or mis-encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null, is_play, normalised_track
from playmart.functions.text import repair_encoding
from playmart.operators.edit_join import edit_distance_join
from playmart.sources.scratch import materialise


def suggest_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the same artist's closest song, within two edits, for each unmatched played title.

    Names are compared and returned in normalised form. Ties are broken by the smallest song id.
    """
    catalog_titles = materialise(
        catalog.selectExpr("artist_name AS artist", "title AS song", "song_id")
        .groupBy(*normalised_track())
        .agg(F.min("song_id").alias("songid"))
        .filter("artist != '' AND song != ''")
    )
    unmatched_titles = materialise(
        events.filter(is_play())
        .groupBy("artist", "song")
        .count()
        .groupBy(*normalised_track())
        .agg(F.sum("count").alias("plays"))
        .filter("artist != '' AND song != ''")
        .join(catalog_titles, ["artist", "song"], "left_anti")
    )
    candidates = edit_distance_join(
        unmatched_titles.selectExpr("artist AS block", "song AS probe", "plays"),
        catalog_titles.filter(all_not_null("songid")).selectExpr(
            "artist AS block", "song AS target", "songid"
        ),
    )
    return (
        candidates.groupBy("block", "probe", "plays")
        .agg(F.min(F.struct("distance", "songid")).alias("best"))
        .selectExpr(
            "block AS artist", "probe AS song", "best.songid", "best.distance", "plays"
        )
    )


def build_encoding_corrections(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repair logged titles and artists decoded as Latin-1 and look them up in the catalogue."""

    def unpivot_names(
        df: DataFrame, song_col: str, artist_col: str, value_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"stack(2, 'song', {song_col}, 'artist', {artist_col}) AS (field, {value_col})"
        )

    corrections = (
        unpivot_names(events, "song", "artist", "original")
        .filter(F.octet_length("original") > F.length("original"))
        .groupBy("field", "original")
        .agg(F.count("*").alias("event_rows"))
        .select("*", F.inline(F.array(repair_encoding(F.col("original")))))
        .filter("rounds > 0")
    )
    catalog_names = unpivot_names(
        catalog, "title", "artist_name", "repaired"
    ).distinct()
    return (
        corrections.join(
            catalog_names.withColumn("in_catalog", F.lit(True)),
            ["field", "repaired"],
            "left",
        )
        .select("field", "original", "repaired", "rounds", "event_rows", "in_catalog")
        .fillna({"in_catalog": False})
    )
