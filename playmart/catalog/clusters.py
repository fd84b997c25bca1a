"""Cluster catalogue ids that refer to the same artist or recording.

Ids that share a key are linked to that key's minimum id rather than pairwise, so the edge count
grows linearly with catalogue size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null
from playmart.functions.text import normalise_text
from playmart.operators.components import connected_components
from playmart.operators.joins import adaptive_join
from playmart.star.matching import MATCH_KEY, TOLERANT


def cluster_artists(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids connected directly or transitively by a shared normalised name."""
    artists = catalog.filter(all_not_null("artist_id")).select(
        F.col("artist_id").alias("src"), normalise_text("artist_name").alias("name")
    )
    artist_names = artists.filter("name != ''").distinct()
    edges = adaptive_join(
        artist_names,
        artist_names.groupBy("name").agg(F.min("src").alias("dst")),
        ["name"],
    )
    nodes = artists.selectExpr("src AS node").distinct()
    return connected_components(nodes, edges).toDF(
        "artistid", "cluster_id", "cluster_size"
    )


def cluster_songs(catalog: DataFrame) -> DataFrame:
    """Cluster song ids connected transitively by tolerant matches between their catalogue rows."""
    songs = catalog.filter(all_not_null("song_id"))
    songs_as_plays = songs.selectExpr(
        "song_id", "title AS song", "artist_name AS artist", "duration AS length"
    )
    min_ids = (
        TOLERANT.key_plays(songs_as_plays)
        .groupBy(*MATCH_KEY)
        .agg(F.min("song_id").alias("dst"))
    )
    catalog_keys = (
        TOLERANT.key_catalog(songs)
        .select(*MATCH_KEY, F.col("song_id").alias("src"))
        .distinct()
    )
    nodes = songs.selectExpr("song_id AS node").distinct()
    clusters = connected_components(
        nodes, adaptive_join(catalog_keys, min_ids, MATCH_KEY)
    )
    return clusters.toDF("songid", "canonical_songid", "cluster_size")
