"""Maintain a deduplicated event history that handles redelivered and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_hour, utc_date
from playmart.operators.merging import deduplicate_rows, find_new_rows
from playmart.schemas import EVENT_COLUMNS, TableSpec
from playmart.sources.frames import union_all
from playmart.sources.scratch import materialise_with_metrics
from playmart.sources.warehouse import (
    StoredTable,
    Warehouse,
    get_partition_value,
    split_folders_by_partition,
)

EVENT_HISTORY = TableSpec("event_history", {**EVENT_COLUMNS, "event_date": "date"})

_DATE_PARTITION_EXPR = "coalesce(string(event_date), 'undated')"
_PREFILTER_COLUMNS = ("ts", "userid")


def merge_events(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Atomically append the batch's new events to the history and return row counts per date."""
    table = warehouse.table(EVENT_HISTORY)
    existing = table.read()
    incoming = _add_event_date(batch)
    folders = write_new_events(table, batch)
    if folders:
        table.publish(folders, append=True)

    inserted = table.read_folders(folders)
    dfs_by_metric = {
        "rows_before": existing,
        "delivered_rows": incoming,
        "inserted_rows": inserted,
    }
    tagged_dfs = [
        df.select("event_date", F.lit(name).alias("of"))
        for name, df in dfs_by_metric.items()
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("event_date")
        .agg(*[F.count_if(F.col("of") == name).alias(name) for name in dfs_by_metric])
        .withColumn("rows_after", F.col("rows_before") + F.col("inserted_rows"))
    )


def write_new_events(table: StoredTable, batch: DataFrame) -> list[str]:
    """Write the events missing from a date-partitioned table and return their unpublished folders.

    Duplicates of an event share its date, so only the partitions for the batch's dates are
    compared. Existing files are never rewritten.
    """
    partition_expr = F.expr(_DATE_PARTITION_EXPR)
    overlapping_folders = []
    if folders := table.current().folders:
        overlapping_events = _add_event_date(batch).filter(
            partition_expr.isin(set(map(get_partition_value, folders)))
        )
        duplicate_candidates, metrics = materialise_with_metrics(
            overlapping_events.select("event_date", *_PREFILTER_COLUMNS),
            dates=F.collect_set(partition_expr),
        )
        overlapping_folders, _ = split_folders_by_partition(
            folders, set(metrics["dates"]).__contains__
        )
    if overlapping_folders:
        existing = _add_event_hour(table.read_folders(overlapping_folders))
        new_events = find_new_rows(
            _add_event_hour(batch), existing, _PREFILTER_COLUMNS, duplicate_candidates
        )
    else:
        new_events = deduplicate_rows(_add_event_hour(batch))
    return table.write(_add_event_date(new_events), part=partition_expr)


def _add_event_date(events: DataFrame) -> DataFrame:
    return events.select(utc_date(F.col("ts")).alias("event_date"), *EVENT_COLUMNS)


def _add_event_hour(events: DataFrame) -> DataFrame:
    # Put the hour first so a range of rows spans few date partitions and keeps sessions together.
    return events.select(epoch_hour(F.col("ts")).alias("event_hour"), *EVENT_COLUMNS)
