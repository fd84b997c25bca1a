"""Audience reports: active users, retention, listener profiles and the upgrade funnel.

Windows partitioned by user run on daily or weekly rows, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date, week_start
from playmart.functions.events import (
    OFFER_PAGE,
    UPGRADE_PAGE,
    all_not_null,
    is_known_play,
    is_known_user,
    is_play,
)
from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise


def count_active_users(events: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 28-day trailing active user counts for each date with activity.

    Each user-day is forward-filled until the user's next active date, for at most 28 days. A user
    then appears at most once per date, which avoids distinct counts over sliding windows.
    """
    user_window = Window.partitionBy("userid").orderBy("active_date")
    days_to_next = F.datediff(F.lead("active_date").over(user_window), "active_date")
    days_covered = F.least(days_to_next, F.lit(28))
    age = F.col("age")
    return (
        _filter_dated_plays(events)
        .select("userid", utc_date(F.col("ts")).alias("active_date"))
        .distinct()
        .withColumns(
            {"covered": days_covered, "is_first": F.row_number().over(user_window) == 1}
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("active_date", age).alias("play_date"))
        .agg(
            F.count_if(age == 0).alias("users_1d"),
            F.count_if(age < 7).alias("users_7d"),
            F.count("*").alias("users_28d"),
            F.count_if((age == 0) & F.col("is_first")).alias("new_users"),
        )
        .filter("users_1d > 0")
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play."""
    cohort_size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users")))
    return (
        _filter_dated_plays(events)
        .select("userid", week_start(F.col("ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS week_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size.over(Window.partitionBy("cohort_week")))
        .select("cohort_week", "week_offset", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def build_listener_profiles(events: DataFrame) -> DataFrame:
    """Return each listener's play count, active days, longest daily streak and top artist."""
    plays = _filter_dated_plays(events)
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("userid").orderBy("date"))
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("plays", "paid")]
    activity = (
        plays.groupBy("userid", utc_date(F.col("ts")).alias("date"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid"),
        )
        .withColumn("streak", streak_key)
        .groupBy("userid", "streak")
        .agg(*sum_aggs, F.count("*").alias("days"), F.max("date").alias("date"))
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            (F.sum("paid") / F.sum("plays")).alias("paid_share"),
            F.sum("days").alias("active_days"),
            F.max("date").alias("last_date"),
            F.max("days").alias("longest_streak"),
        )
    )
    artist_stats = (
        plays.filter(all_not_null("artist"))
        .groupBy("userid", "artist")
        .count()
        .groupBy("userid")
        .agg(
            F.count("*").alias("artists"),
            F.min(F.struct(-F.col("count"), "artist"))["artist"].alias("top_artist"),
        )
    )
    return activity.join(artist_stats, "userid", "left").fillna({"artists": 0})


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return each free listener's funnel timestamps: free play, offer, upgrade and paid play.

    Each step is the earliest matching event at or after the previous step. A join and a min
    aggregation find it without collecting or sorting a user's events.
    """
    step_conditions = {
        "offer_ts": F.col("page") == OFFER_PAGE,
        "submit_ts": F.col("page") == UPGRADE_PAGE,
        "paid_play_ts": is_play() & (F.col("level") == "paid"),
    }
    user_events = events.filter(is_known_user() & all_not_null("ts"))
    free_plays = user_events.filter(is_play() & (F.col("level") == "free"))
    funnel = materialise(
        free_plays.groupBy("userid").agg(F.min("ts").alias("free_play_ts"))
    )
    # Null-timestamp rows keep every user in an inner join, which lets Spark split the skewed side.
    placeholders = funnel.selectExpr("userid", "NULL AS ts")
    for name, condition in step_conditions.items():
        follows_previous_step = F.col("ts") >= F.col(funnel.columns[-1])
        step_events = (
            user_events.filter(condition)
            .select("userid", "ts")
            .unionByName(placeholders)
        )
        funnel = (
            adaptive_join(step_events, funnel, ["userid"])
            .groupBy(*funnel.columns)
            .agg(F.min(F.when(follows_previous_step, F.col("ts"))).alias(name))
        )
    return funnel.withColumn(
        "steps_reached", F.size(F.array_compact(F.array(*step_conditions))) + 1
    )


def _filter_dated_plays(events: DataFrame) -> DataFrame:
    return events.filter(is_known_play() & all_not_null("ts"))
