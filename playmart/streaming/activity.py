"""Maintain hourly play counts, visits and pre-upgrade plays from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    DAY_MS,
    MINUTE_MS,
    WEEK_MS,
    epoch_hour,
    hour_start,
)
from playmart.functions.events import (
    TRACK_KEY,
    UPGRADE_PAGE,
    all_not_null,
    is_known_play,
    is_known_user,
    is_play,
)
from playmart.functions.numbers import floor_div, sum_or_zero
from playmart.operators.joins import adaptive_join
from playmart.operators.sequences import merge_spans
from playmart.schemas import TableSpec
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import (
    StoredTable,
    Warehouse,
    split_folders_by_partition,
)
from playmart.streaming.distinct import deduplicate_locally
from playmart.streaming.sink import MicroBatch, process_available_batches

VISIT_GAP_MS = 30 * MINUTE_MS
UPGRADE_LOOKBACK_MS = 30 * MINUTE_MS

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "listeners": "bigint",
        "song_seconds": "bigint",
    },
)
VISITS = TableSpec(
    "visits",
    dict.fromkeys(("userid", "start_ts", "end_ts", "events", "plays"), "bigint"),
)
UPGRADE_MOMENTS = TableSpec(
    "upgrade_moments",
    {
        "userid": "bigint",
        "ts": "bigint",
        **dict.fromkeys(TRACK_KEY, "string"),
        "is_upgrade": "boolean",
    },
)
UPGRADE_PLAYS = TableSpec(
    "upgrade_plays",
    {
        "userid": "bigint",
        "upgrade_ts": "bigint",
        "play_ts": "bigint",
        "artist": "string",
        "song": "string",
    },
)


def update_hourly_plays(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert plays, exact distinct listeners and seconds per hour and level into `hourly_plays`.

    Streaming does not support distinct aggregations, so listeners are deduplicated per hour and
    level and then counted.
    """
    table = warehouse.table(HOURLY_PLAYS)
    group_keys = ("hour_start", "level")
    plays = events.filter(is_known_play() & all_not_null("ts")).select(
        hour_start(epoch_hour(F.col("ts"))).alias("hour_start"),
        "level",
        "userid",
        "length",
    )
    listeners_df = deduplicate_locally(
        plays.select(*group_keys, "userid")
    ).dropDuplicates()
    hourly_df = (
        plays.drop("userid")
        .unionByName(listeners_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count_if(F.isnull("userid")).alias("plays"),
            F.count("userid").alias("listeners"),
            sum_or_zero("length").alias("song_seconds"),
        )
    )

    def upsert_hourly_counts(batch: MicroBatch) -> None:
        # Play counts only increase, so the row with the highest count is the latest.
        latest_metrics = F.max(F.struct("plays", "listeners", "song_seconds")).alias(
            "newest"
        )
        combined_df = batch.rows.unionByName(table.read())
        batch.replace(
            table,
            combined_df.groupBy(*group_keys)
            .agg(latest_metrics)
            .select(*group_keys, "newest.*"),
        )

    process_available_batches(
        hourly_df,
        warehouse,
        HOURLY_PLAYS.name,
        upsert_hourly_counts,
        output_mode="update",
    )
    return table.read()


def update_visits(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sessionise each user's events into `visits` using a 30-minute inactivity gap.

    The table serves as the state. Each event is merged with the stored visits as a zero-length
    interval, so a late event can extend a visit or merge two. Visits are partitioned by start and
    end week, and only partitions within the gap of a batch's events are rewritten.
    """
    table = warehouse.table(VISITS)
    event_spans_df = events.filter(is_known_user() & all_not_null("ts")).select(
        "userid",
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.lit(1).alias("events"),
        F.when(is_play(), 1).otherwise(0).alias("plays"),
    )
    week_range = F.concat_ws(
        "_", *[floor_div(F.col(ts_col), WEEK_MS) for ts_col in ("start_ts", "end_ts")]
    )

    def merge_visits(batch: MicroBatch) -> None:
        affected_weeks = _get_overlapping_periods(
            batch.rows, "start_ts", VISIT_GAP_MS, WEEK_MS
        )

        def is_affected(partition: str) -> bool:
            start_week, end_week = map(int, partition.split("_"))
            return any(start_week <= week <= end_week for week in affected_weeks)

        affected_folders, unchanged_folders = split_folders_by_partition(
            table.current().folders, is_affected
        )
        spans_df = batch.rows.unionByName(table.read_folders(affected_folders))
        visits = merge_spans(
            spans_df,
            ["userid"],
            "start_ts",
            "end_ts",
            VISIT_GAP_MS,
            ["events", "plays"],
        )
        rebalanced_df = visits.withColumn("weeks", week_range).hint(
            "rebalance", "weeks"
        )
        batch.publish(
            table, unchanged_folders + table.write(rebalanced_df, part=F.col("weeks"))
        )

    process_available_batches(event_spans_df, warehouse, VISITS.name, merge_visits)
    return table.read()


def append_upgrade_plays(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each upgrade to the user's plays in the prior 30 minutes and append to `upgrade_plays`.

    Plays and upgrades are stored in `upgrade_moments`, partitioned by day, and each batch reads only
    the days within 30 minutes of its events. Joining on user and 30-minute time bucket limits skew
    from very active users.
    """
    table = warehouse.table(UPGRADE_PLAYS)
    history_table = warehouse.table(UPGRADE_MOMENTS)
    is_upgrade = F.col("page") == UPGRADE_PAGE
    activity_df = events.filter(
        is_known_user() & all_not_null("ts") & (is_play() | is_upgrade)
    ).select("userid", "ts", *TRACK_KEY, is_upgrade.alias("is_upgrade"))

    def append_by_day(
        batch: MicroBatch, target: StoredTable, df: DataFrame, ts_col: str
    ) -> None:
        rebalanced_df = df.withColumn("day", floor_div(F.col(ts_col), DAY_MS)).hint(
            "rebalance", "day"
        )
        batch.publish(
            target, target.write(rebalanced_df, part=F.col("day")), append=True
        )

    def append_new_matches(batch: MicroBatch) -> None:
        append_by_day(batch, history_table, batch.rows.distinct(), "ts")
        affected_days = set(
            map(
                str,
                _get_overlapping_periods(batch.rows, "ts", UPGRADE_LOOKBACK_MS, DAY_MS),
            )
        )
        history_df, existing_df = (
            source.read_folders(
                split_folders_by_partition(
                    source.current().folders, affected_days.__contains__
                )[0]
            )
            for source in (history_table, table)
        )
        append_by_day(
            batch,
            table,
            _join_plays_to_upgrades(history_df).subtract(existing_df),
            "upgrade_ts",
        )

    process_available_batches(
        activity_df, warehouse, UPGRADE_PLAYS.name, append_new_matches
    )
    return table.read()


def _join_plays_to_upgrades(events: DataFrame) -> DataFrame:
    bucket = floor_div(F.col("ts"), UPGRADE_LOOKBACK_MS)
    # Materialise the small upgrades side so its size is known, which usually avoids shuffling plays.
    upgrades = materialise(
        events.filter("is_upgrade").select("userid", "ts").distinct()
    ).select(
        "userid",
        F.col("ts").alias("upgrade_ts"),
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
    )
    plays = events.filter("NOT is_upgrade").withColumn("slot", bucket)
    return (
        adaptive_join(plays, upgrades, ["userid", "slot"])
        .filter((F.col("upgrade_ts") - F.col("ts")).between(0, UPGRADE_LOOKBACK_MS))
        .selectExpr("userid", "upgrade_ts", "ts AS play_ts", *TRACK_KEY)
    )


def _get_overlapping_periods(
    df: DataFrame, ts_col: str, margin_ms: int, period_ms: int
) -> list[int]:
    """Return the indexes of the periods (days or weeks) within `margin_ms` of any row."""
    periods = [
        floor_div(F.try_add(ts_col, F.lit(offset)), period_ms)
        for offset in (-margin_ms, 0, margin_ms)
    ]
    return [
        row[0]
        for row in df.select(F.explode(F.array(*periods))).dropna().distinct().collect()
    ]
