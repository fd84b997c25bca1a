"""Job entry points that run the models on the tables in a data directory.

Models are trained only on data available before `cutoff`. Later data is used for evaluation, and
the metrics are logged and recorded in the output table's notes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    anomalies,
    embeddings,
    forecast,
    matcher,
    propensity,
    recommender,
    segments,
)
from playmart.models.history import DEFAULT_CUTOFF, get_events_before_cutoff
from playmart.sources.datasets import (
    MATCH_LABELS,
    read_catalog,
    read_dataset,
    read_events,
)
from playmart.sources.warehouse import Warehouse


def learned_song_matcher(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict whether each logged song labelled since `cutoff` matches its catalogue candidate."""
    labels = read_dataset(spark, data_dir, MATCH_LABELS)
    catalog = read_catalog(spark, data_dir)
    return matcher.train_and_score_matches(
        Warehouse(spark, warehouse), labels, catalog, cutoff
    )


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend ten unheard tracks for each listener."""
    return recommender.recommend(
        Warehouse(spark, warehouse), read_events(spark, data_dir), cutoff
    )


def song_embeddings(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build track embeddings in which tracks that co-occur in sessions are close together."""
    vectors = embeddings.track_vectors(
        get_events_before_cutoff(read_events(spark, data_dir), cutoff)
    )
    return Warehouse(spark, warehouse).table(embeddings.TRACK_VECTORS).replace(vectors)


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    snapshots: int = propensity.TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Predict each recent listener's probability of having no plays in the next two weeks."""
    events = read_events(spark, data_dir)
    return propensity.score_churn(
        Warehouse(spark, warehouse), events, cutoff, snapshots
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    snapshots: int = propensity.TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Predict each recent free-tier listener's probability of upgrading in the next two weeks."""
    events = read_events(spark, data_dir)
    return propensity.score_upgrades(
        Warehouse(spark, warehouse), events, cutoff, snapshots
    )


def forecast_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast next week's plays per hour and subscription level."""
    events = read_events(spark, data_dir)
    return forecast.store_forecast(Warehouse(spark, warehouse), events, cutoff)


def listener_segments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Group listeners into four segments by the time of day they listen."""
    return segments.segment_listeners(
        Warehouse(spark, warehouse), read_events(spark, data_dir)
    )


def unusual_listener_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot- or venue-like volume, timing, locations and repetition."""
    return anomalies.score_listeners(read_events(spark, data_dir))
