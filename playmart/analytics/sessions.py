"""Session reports: summaries, skip rates, track transitions and concurrent sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import HOUR_MS
from playmart.functions.events import (
    SESSION_KEY,
    TRACK_KEY,
    all_not_null,
    is_known_user,
    is_play,
)
from playmart.functions.keys import nulls_last_key
from playmart.functions.numbers import sum_or_zero, truncating_div
from playmart.operators.ranking import ascending_nulls_last, top_n_per_key
from playmart.operators.sequences import (
    deduplicate_and_add_next,
    add_next_row,
    add_running_totals,
)
from playmart.sources.scratch import materialise

SKIP_THRESHOLD_MS = 30_000


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep known users' events that have a session id and timestamp."""
    return events.filter(is_known_user() & all_not_null("sessionid", "ts"))


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, play metrics, and entry and exit pages."""
    sort_key = nulls_last_key("ts", "iteminsession", "page")
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct(F.when(is_play(), F.col("artist"))).alias("artists"),
            sum_or_zero(F.when(is_play(), F.col("length"))).alias("song_seconds"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def build_play_sequence(events: DataFrame) -> DataFrame:
    """Deduplicate plays with a non-null track key and add the session's `next` play, if any."""
    order_cols = ("ts", "iteminsession", *TRACK_KEY)
    plays = (
        filter_session_events(events)
        .filter(is_play() & all_not_null(*TRACK_KEY))
        .select(*SESSION_KEY, *order_cols)
    )
    hour_bucket = truncating_div(F.col("ts"), HOUR_MS)
    return deduplicate_and_add_next(
        plays,
        SESSION_KEY,
        ascending_nulls_last(*order_cols),
        hour_bucket,
        ["ts", *TRACK_KEY],
    )


def compute_skip_rates(events: DataFrame) -> DataFrame:
    """Compute, per track, how often the session's next play started less than 30 seconds later."""
    return (
        build_play_sequence(events)
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count("next").alias("followed"),
            F.count_if(F.try_subtract("next.ts", "ts") < SKIP_THRESHOLD_MS).alias(
                "skipped"
            ),
        )
        .withColumn("skip_rate", F.try_divide("skipped", "followed"))
    )


def rank_next_tracks(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each track's top next tracks by transition probability, excluding self-transitions."""
    next_track_cols = ("next_artist", "next_song")
    transitions = materialise(
        build_play_sequence(events)
        .filter("next.artist != artist OR next.song != song")
        .selectExpr(*TRACK_KEY, "next.artist AS next_artist", "next.song AS next_song")
        .groupBy(*TRACK_KEY, *next_track_cols)
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_totals = transitions.groupBy(*TRACK_KEY).agg(
        F.sum("transitions").alias("leaving")
    )
    return (
        top_n_per_key(
            transitions, TRACK_KEY, [F.desc("transitions"), *next_track_cols], top_n
        )
        .join(outgoing_totals, list(TRACK_KEY))
        .selectExpr(
            *TRACK_KEY,
            "position",
            *next_track_cols,
            "transitions",
            "transitions / leaving AS probability",
        )
    )


def find_shared_accounts(events: DataFrame) -> DataFrame:
    """Find users with concurrent sessions and report overlap counts and peak concurrency.

    A sweep line over session start and end times counts overlapping pairs without enumerating them.
    """
    boundaries = materialise(
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("opened"), F.max("ts").alias("closed"))
        .selectExpr(
            "userid", "stack(2, opened, 1, 0, closed, 0, 1) AS (ts, opens, closes)"
        )
        .groupBy("userid", "ts")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    )
    window_args = (["userid"], ["ts"], truncating_div(F.col("ts"), HOUR_MS))
    running_counts = add_running_totals(
        boundaries, *window_args, {"still_open": F.expr("opens - closes")}
    )
    # A session has no overlap if no other is open at its start and it ends before the next starts.
    has_no_overlap = "opens = 1 AND open = 1 AND (closes = 1 OR next.opens = 0)"
    return (
        add_next_row(running_counts, *window_args, ["opens"])
        .withColumn("open", F.col("still_open") + F.col("closes"))
        .groupBy("userid")
        .agg(
            F.expr("sum(opens) AS sessions"),
            F.expr(f"sum(opens) - count_if({has_no_overlap}) AS overlapping_sessions"),
            F.expr(
                "sum(opens * (open - opens) + opens * (opens - 1) div 2) AS overlapping_pairs"
            ),
            F.expr("max(open) AS peak_open"),
        )
        .filter("peak_open > 1")
    )
