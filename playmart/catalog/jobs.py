"""Match audit and catalogue cleanup jobs over the staged data in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.catalog import audits, best_match, clusters, spelling
from playmart.sources.datasets import read_catalog, read_staged


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of plays that match a song under the exact and tolerant rules."""
    return audits.compute_daily_match_rates(*read_staged(spark, data_dir))


def unmatched_play_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged songs that have no exact match, with play counts and the likely cause."""
    return audits.find_unmatched_songs(*read_staged(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate catalogue entries that cause join fan-out in the fact table."""
    return audits.audit_join_fanout(*read_staged(spark, data_dir))


def unplayed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue songs that have no plays."""
    return audits.find_unplayed_songs(*read_staged(spark, data_dir))


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with exactly one row per play, joined to its best catalogue match."""
    return best_match.join_plays_to_best_match(*read_staged(spark, data_dir))


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a song by the same artist for each misspelt title."""
    return spelling.suggest_songs(*read_staged(spark, data_dir))


def repair_misencoded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a correction table for logged UTF-8 names decoded as Latin-1 one or more times."""
    return spelling.build_encoding_corrections(*read_staged(spark, data_dir))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids by shared names and map each to the smallest id in its cluster."""
    return clusters.cluster_artists(read_catalog(spark, data_dir))


def duplicate_song_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each song id to the smallest id among duplicates of the same recording."""
    return clusters.cluster_songs(read_catalog(spark, data_dir))
