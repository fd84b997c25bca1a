"""Graph jobs over the staged events in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs import artists, listeners
from playmart.sources.datasets import read_events


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten artists by session co-occurrence, normalised for popularity."""
    return artists.rank_related_artists(read_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities as a proxy for genres, which the catalogue lacks."""
    return artists.detect_artist_communities(read_events(spark, data_dir))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions within sessions."""
    return artists.compute_artist_pagerank(read_events(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose played tracks have a Jaccard similarity of at least 0.5."""
    return listeners.find_similar_listeners(read_events(spark, data_dir))
