"""Score accounts for bot- or venue-like behaviour so they can be excluded from charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import build_play_sequence
from playmart.functions.calendar import hour_of_day, utc_date
from playmart.functions.events import TRACK_KEY, all_not_null, is_known_play
from playmart.sources.scratch import materialise

# Grouped by volume, timing, location/device and repetition.
SIGNALS = (
    *("plays", "peak_day_plays", "plays_per_session"),
    *("hours_per_day", "regularity"),
    *("locations", "devices"),
    "plays_per_track",
)
ANOMALY_THRESHOLD = 3.5

# In a normal distribution the 84th percentile lies one standard deviation above the median.
_ONE_SIGMA_QUANTILE = 0.84
# Floor for low-variance signals, so that twice the median gives a z-score of at most about 2.
_MIN_DEVIATION = 0.35
_PAUSE_BUCKET_MS = 10_000


def compute_listening_signals(events: DataFrame) -> DataFrame:
    """Compute `SIGNALS` for every known user with at least one play."""
    plays = events.filter(is_known_play())
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day(F.col("ts")))
    daily_stats = (
        plays.groupBy("userid", utc_date(F.col("ts")).alias("date"))
        .agg(
            F.count("*").alias("plays"), F.bit_count(F.bit_or(hour_bit)).alias("hours")
        )
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            F.max(F.when(all_not_null("date"), F.col("plays"))).alias("peak_day_plays"),
            F.avg("hours").alias("hours_per_day"),
        )
    )
    session_count = F.greatest(F.count_distinct("sessionid"), F.lit(1))
    session_stats = (
        plays.groupBy("userid", "location", "useragent", "sessionid")
        .count()
        .groupBy("userid")
        .agg(
            F.count_distinct("location").alias("locations"),
            F.count_distinct("useragent").alias("devices"),
            (F.sum("count") / session_count).alias("plays_per_session"),
        )
    )
    repetition_stats = (
        plays.filter(all_not_null(*TRACK_KEY))
        .groupBy("userid")
        .agg((F.count("*") / F.count_distinct(*TRACK_KEY)).alias("plays_per_track"))
    )
    return (
        daily_stats.join(session_stats, "userid")
        .join(repetition_stats, "userid", "left")
        .join(_compute_regularity(events), "userid", "left")
        .fillna(0)
    )


def score_listeners(events: DataFrame) -> DataFrame:
    """Return each listener's signals with an anomaly `score`, `main_signal` and `is_unusual`.

    Each signal is log-transformed and converted to a robust z-score. Centre and scale are estimated
    from percentiles so that outliers cannot skew them. The score is the maximum z-score, floored
    at 0; all signals correlate with volume, so a sum would flag every heavy listener.
    """
    signals = materialise(compute_listening_signals(events))
    log_signals = {name: F.log(F.greatest(name, F.lit(1))) for name in SIGNALS}
    percentiles = signals.agg(
        *[
            F.percentile_approx(value, [0.5, _ONE_SIGMA_QUANTILE])
            for value in log_signals.values()
        ]
    ).first()
    z_scores = []
    for (name, value), quantiles in zip(log_signals.items(), percentiles):
        median, p84 = quantiles or (0.0, 0.0)
        z_score = (value - median) / max(p84 - median, _MIN_DEVIATION)
        z_scores.append(
            F.struct(z_score.alias("deviations"), F.lit(name).alias("signal"))
        )
    top_signal = F.greatest(*z_scores)
    return (
        signals.withColumn("score", F.greatest(top_signal["deviations"], F.lit(0)))
        .withColumn("main_signal", F.when(F.col("score") > 0, top_signal["signal"]))
        .withColumn("is_unusual", F.col("score") >= ANOMALY_THRESHOLD)
    )


def _compute_regularity(events: DataFrame) -> DataFrame:
    """Compute, per user, the percentage of pairs of inter-play intervals in the same bucket.

    A prior of 5 matches in 100 pairs smooths the value for users with few plays.
    """
    interval_bucket = F.expr(f"try_subtract(next.ts, ts) div {_PAUSE_BUCKET_MS}")
    counts = F.col("count")
    equal_pairs = F.sum(counts * (counts - 1.0))
    total_pairs = F.sum(counts) * (F.sum(counts) - 1.0)
    return (
        build_play_sequence(events)
        .filter(all_not_null("next"))
        .groupBy("userid", interval_bucket)
        .count()
        .groupBy("userid")
        .agg((100 * (equal_pairs + 5) / (total_pairs + 100)).alias("regularity"))
    )
