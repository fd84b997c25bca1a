"""Cluster listeners by the time of day at which they play music."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.calendar import hour_of_day
from playmart.functions.events import all_not_null, is_known_play
from playmart.functions.numbers import truncating_div
from playmart.schemas import TableSpec
from playmart.sources.scratch import materialise_with_metrics
from playmart.sources.warehouse import Warehouse

SHARES = ("night_share", "morning_share", "afternoon_share", "evening_share")
SEGMENT_MEANS = TableSpec(
    "segment_means",
    {"segment": "int", "listeners": "bigint", **dict.fromkeys(SHARES, "double")},
)

# k-means can converge to a poor local optimum, so fit several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_daypart_shares(events: DataFrame, min_plays: int = 10) -> DataFrame:
    """Return the share of plays per six-hour UTC daypart for listeners with at least `min_plays`."""
    daypart = truncating_div(hour_of_day(F.col("ts")), 24 // len(SHARES))
    shares = [
        F.avg((daypart == i).cast("int")).alias(name) for i, name in enumerate(SHARES)
    ]
    return (
        events.filter(is_known_play() & all_not_null("ts"))
        .groupBy("userid")
        .agg(*shares, F.count("*").alias("plays"))
        .filter(F.col("plays") >= min_plays)
        .drop("plays")
    )


def segment_listeners(
    warehouse: Warehouse, events: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Assign each regular listener a k-means `segment` and overwrite the segment means table."""
    shares, metrics = materialise_with_metrics(
        compute_daypart_shares(events), listeners=F.count("*")
    )
    features = shares.withColumn("features", array_to_vector(F.array(*SHARES)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, predictionCol="segment"
        ).fit(features)

    assignments = shares.withColumn("segment", F.lit(0))
    if metrics["listeners"]:
        models = run_concurrently(warehouse.spark, fit, _SEEDS)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(features).drop("features")
    means = [F.avg(name).alias(name) for name in SHARES]
    warehouse.table(SEGMENT_MEANS).replace(
        assignments.groupBy("segment").agg(F.count("*").alias("listeners"), *means)
    )
    return assignments
