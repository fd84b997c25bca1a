"""Maintain the staged events, the fact table and the user dimension from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.maintenance.event_history import write_new_events
from playmart.operators.ranking import latest_per_key
from playmart.schemas import EVENT_COLUMNS, TableSpec
from playmart.session import get_shuffle_partitions
from playmart.sources.warehouse import Warehouse, split_folders_by_partition
from playmart.star.dimensions import PLAY_RECENCY_COLUMNS, select_user_plays
from playmart.star.facts import logged_plays
from playmart.star.matching import TOLERANT, SongIndex
from playmart.streaming.sink import MicroBatch, process_available_batches

UNIQUE_EVENTS = TableSpec("unique_events", EVENT_COLUMNS)
LIVE_PLAYS = TableSpec("live_plays", schemas.PLAY_COLUMNS)
LIVE_USERS = TableSpec(
    "live_users",
    {
        **schemas.USERS.columns,
        "ts": "bigint",
        "sessionid": "bigint",
        "iteminsession": "int",
    },
)


def append_unique_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each event to `unique_events` and return the table.

    The table is the only state, and each batch is deduplicated against only the dates it contains.
    """
    table = warehouse.table(UNIQUE_EVENTS)

    def append_new_events(batch: MicroBatch) -> None:
        batch.publish(table, write_new_events(table, batch.rows), append=True)

    process_available_batches(events, warehouse, UNIQUE_EVENTS.name, append_new_events)
    return table.read()


def append_plays(
    events: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Match plays using the tolerant rule, append them to `live_plays` and return the table."""
    table = warehouse.table(LIVE_PLAYS)
    song_index = SongIndex.of(catalog, TOLERANT).stored()

    def match_and_append(batch: MicroBatch) -> None:
        batch.append(table, song_index.join(batch.rows))

    process_available_batches(
        logged_plays(events), warehouse, LIVE_PLAYS.name, match_and_append
    )
    return table.read()


def upsert_users(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each user's latest play into `live_users` and return the table.

    Each row stores its play's timestamp and session position, so an older, late-arriving play
    cannot overwrite it. Users are hash-bucketed, with the bucket count fixed to the number of
    shuffle partitions at table creation. Each batch rewrites only the buckets containing its users.
    """
    table = warehouse.table(LIVE_USERS)
    if not table.exists():
        table.publish([], buckets=get_shuffle_partitions(warehouse.spark))
    bucket = F.pmod(F.xxhash64("userid"), F.lit(table.current().notes["buckets"]))

    def upsert_latest(batch: MicroBatch) -> None:
        affected_buckets = {
            str(row[0]) for row in batch.rows.select(bucket).distinct().collect()
        }
        affected_folders, unchanged_folders = split_folders_by_partition(
            table.current().folders, affected_buckets.__contains__
        )
        combined_df = batch.rows.unionByName(table.read_folders(affected_folders))
        latest_df = latest_per_key(combined_df, ["userid"], PLAY_RECENCY_COLUMNS)
        rebalanced_df = latest_df.withColumn("bucket", bucket).hint(
            "rebalance", "bucket"
        )
        batch.publish(
            table, unchanged_folders + table.write(rebalanced_df, part=F.col("bucket"))
        )

    process_available_batches(
        select_user_plays(events), warehouse, LIVE_USERS.name, upsert_latest
    )
    return table.read()
