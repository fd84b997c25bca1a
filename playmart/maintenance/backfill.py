"""Backfill daily logs, including late-arriving plays, into a table partitioned by play date.

The table is plain, append-only partitioned Parquet, so partitions that receive no new rows are
left unchanged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import all_not_null, is_known_play
from playmart.schemas import TableSpec
from playmart.sources.datasets import APP_EVENTS
from playmart.sources.warehouse import Warehouse

DAILY_PLAYS = TableSpec("daily_plays", {**APP_EVENTS.columns, "play_date": "date"})

_BY_DATE_PATH = f"{DAILY_PLAYS.name}/by_date"


def backfill_log_day(
    warehouse: Warehouse, events: DataFrame, day: date | None
) -> DataFrame:
    """Append the plays logged on `day` and any missing from earlier days, and return the table.

    Every stored row keeps its log date, and incoming rows are compared with the stored rows for
    the same log dates. Reruns are idempotent: an interrupted load adds only the missing rows, and
    a changed batch adds only its new rows. Each stored day has a checksum, so an earlier day is
    compared only if it is new or its plays have changed.
    """
    table = warehouse.table(DAILY_PLAYS)
    if day is None:
        return table.read()
    log_date = F.col("log_date")
    plays = events.filter((log_date <= day) & is_known_play() & all_not_null("ts"))
    stored_checksums = table.current().notes.get("stored_days", {})
    checksums = _compute_daily_checksums(plays)
    changed_days = [
        date.fromisoformat(key)
        for key in checksums
        if checksums[key] != stored_checksums.get(key)
    ]
    for date_filter in (
        log_date.isin(changed_days) & (log_date < day),
        log_date == day,
    ):
        _append_missing(warehouse, plays, date_filter)
    table.publish([_BY_DATE_PATH], stored_days=stored_checksums | checksums)
    return table.read()


def _compute_daily_checksums(plays: DataFrame) -> dict[str, str]:
    """Return an order-independent checksum of the plays for each log date."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*APP_EVENTS.columns, *map(F.isnull, APP_EVENTS.columns))
    daily_totals = plays.groupBy("log_date").agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    )
    return {
        day.isoformat(): f"{count}:{hash_sum}"
        for day, count, hash_sum in daily_totals.collect()
    }


def _append_missing(
    warehouse: Warehouse, plays: DataFrame, date_filter: Column
) -> None:
    plays = plays.filter(date_filter).select(
        *APP_EVENTS.columns, utc_date(F.col("ts")).alias("play_date")
    )
    folder = warehouse.folder / _BY_DATE_PATH
    if folder.exists():
        plays = plays.exceptAll(
            warehouse.table(DAILY_PLAYS)
            .read_folders([_BY_DATE_PATH])
            .filter(date_filter)
        )
    writer = (
        plays.hint("rebalance", "play_date")
        .write.mode("append")
        .partitionBy("play_date")
    )
    writer.parquet(folder.path)


def summarize_backfill(plays: DataFrame, day: date | None) -> DataFrame:
    """Count existing rows, rows added by the log of `day` and distinct listeners per play date."""
    is_added = F.col("log_date") == F.lit(day)
    return (
        plays.groupBy("play_date")
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.count_distinct("userid").alias("listeners"),
        )
        .withColumn("touched", F.col("rows_added") > 0)
    )
