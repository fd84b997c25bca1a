"""Predict churn for recent listeners and upgrades for those on the free tier.

The same point-in-time features are computed as of the cutoff and several earlier snapshot dates.
Outcomes for the earlier snapshots fall before the cutoff and provide the training labels. The
`snapshots` parameter limits the training set size: it is the number of earlier snapshots, spaced
two weeks apart. Features are always computed from the full history available at each snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import (
    DOWNGRADE_PAGE,
    OFFER_PAGE,
    UPGRADE_PAGE,
    is_known_user,
    is_play,
)
from playmart.models import classifier
from playmart.models.history import get_events_from_cutoff, get_events_before_cutoff
from playmart.schemas import TableSpec
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import Warehouse

RECENT_DAYS = 28
HORIZON_DAYS = 14
TRAINING_SNAPSHOTS = 3

_BASE_SCORE_COLUMNS = {"userid": "bigint", "recent_plays": "bigint"}
CHURN_SCORES = TableSpec(
    "churn_scores", {**_BASE_SCORE_COLUMNS, "churn_probability": "double"}
)
UPGRADE_SCORES = TableSpec(
    "upgrade_scores", {**_BASE_SCORE_COLUMNS, "upgrade_probability": "double"}
)

# Aggregates over a user's daily activity as of a snapshot; `age` is 1 for the previous day. The two
# rates are smoothed with pseudo-counts (7 days, 50 events) to avoid extreme values for new users.
_FEATURE_EXPRS = {
    "recent_plays": f"sum(plays) FILTER (WHERE age <= {RECENT_DAYS})",
    "recent_days": f"count_if(plays > 0 AND age <= {HORIZON_DAYS})",
    "days_per_month": "28 * count_if(age <= 56) / (least(max(age), 56) + 7)",
    "days_silent": "min(age) FILTER (WHERE plays > 0)",
    "days_known": f"least(max(age), {RECENT_DAYS})",
    "offers_per_hundred": "100 * (sum(offers) + 0.7) / (sum(free_events) + 50)",
    "downgrades": "sum(downgrades)",
    "is_free": "int(coalesce(max(last_free) > max(last_other), max(last_free) IS NOT NULL))",
}


def score_churn(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: date,
    snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Store each recent listener's probability of having no plays within two weeks of `cutoff`."""
    snapshots_df = _build_snapshots(events, cutoff, snapshots)
    return _train_and_score(
        warehouse, CHURN_SCORES, snapshots_df, events, cutoff, ~F.col("played")
    )


def score_upgrades(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: date,
    snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Store each recent free-tier listener's upgrade probability within two weeks of `cutoff`."""
    snapshots_df = _build_snapshots(events, cutoff, snapshots).filter("is_free = 1")
    return _train_and_score(
        warehouse, UPGRADE_SCORES, snapshots_df, events, cutoff, F.col("upgraded")
    )


def _build_snapshots(
    events: DataFrame, cutoff: date, n_training_snapshots: int
) -> DataFrame:
    """Build features and outcomes per recent listener and snapshot, `back` days before `cutoff`."""
    is_free = F.col("level").eqNullSafe("free")
    count_aggs = {
        "plays": F.count_if(is_play()),
        "offers": F.count_if(F.col("page") == OFFER_PAGE),
        "upgrades": F.count_if(F.col("page") == UPGRADE_PAGE),
        "downgrades": F.count_if(F.col("page") == DOWNGRADE_PAGE),
        "free_events": F.count_if(is_free),
    }
    last_play_aggs = {
        "last_free": F.max(F.when(is_play() & is_free, F.col("ts"))),
        "last_other": F.max(F.when(is_play() & ~is_free, F.col("ts"))),
    }
    snapshot_offsets = [i * HORIZON_DAYS for i in range(n_training_snapshots + 1)]
    # Avoid leakage: exclude late-arriving events that were not yet delivered at the snapshot.
    is_available = "days_ago > back AND delivered_ago > back"
    in_label_window = f"days_ago <= back AND days_ago > back - {HORIZON_DAYS}"
    return (
        get_events_before_cutoff(events, cutoff)
        .filter(is_known_user())
        .groupBy(
            "userid",
            F.datediff(F.lit(cutoff), utc_date(F.col("ts"))).alias("days_ago"),
            F.datediff(F.lit(cutoff), "log_date").alias("delivered_ago"),
        )
        .agg(
            *[
                value.alias(name)
                for name, value in (count_aggs | last_play_aggs).items()
            ]
        )
        .withColumn("back", F.explode(F.lit(snapshot_offsets)))
        .groupBy("userid", "back", "days_ago")
        .agg(
            F.expr(f"max(days_ago - back) FILTER (WHERE {is_available}) AS age"),
            *[
                F.expr(f"sum({name}) FILTER (WHERE {is_available})").alias(name)
                for name in count_aggs
            ],
            *[
                F.expr(f"max({name}) FILTER (WHERE {is_available})").alias(name)
                for name in last_play_aggs
            ],
            F.expr(f"bool_or({in_label_window} AND plays > 0) AS played"),
            F.expr(f"bool_or({in_label_window} AND upgrades > 0) AS upgraded"),
        )
        .groupBy("userid", "back")
        .agg(
            *[F.expr(sql).alias(name) for name, sql in _FEATURE_EXPRS.items()],
            *[F.bool_or(name).alias(name) for name in ("played", "upgraded")],
        )
        .filter("recent_plays > 0")
    )


def _train_and_score(
    warehouse: Warehouse,
    spec: TableSpec,
    snapshots_df: DataFrame,
    events: DataFrame,
    cutoff: date,
    label: Column,
) -> DataFrame:
    """Train on the earlier snapshots, then score the latest one and publish the results.

    `label` is a boolean expression over the `played` and `upgraded` columns.
    """
    *_, probability_col = spec.columns
    features = classifier.assemble_features([F.log1p(name) for name in _FEATURE_EXPRS])
    features_df = materialise(
        snapshots_df.select(
            *_BASE_SCORE_COLUMNS, "back", features, label.alias("label")
        )
    )
    model = classifier.fit(features_df.filter("back > 0"), len(_FEATURE_EXPRS))
    scores = classifier.predict(
        model, features_df.filter("back = 0").drop("label"), probability_col
    )

    outcomes = (
        get_events_from_cutoff(events, cutoff, HORIZON_DAYS)
        .groupBy("userid")
        .agg(
            F.bool_or(is_play()).alias("played"),
            F.bool_or(F.col("page") == UPGRADE_PAGE).alias("upgraded"),
        )
    )
    eval_df = (
        scores.join(outcomes, "userid", "left").fillna(False).withColumn("label", label)
    )
    auc = classifier.roc_auc(eval_df, probability_col)
    return classifier.publish(warehouse, spec, scores, model, auc)
