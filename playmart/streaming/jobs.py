"""Streaming jobs that process all available rows of a table in `data_dir` and return their output.

Rerunning a job with the same warehouse resumes from its checkpoint. `batch_bytes` limits the total
input file size per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.functions.events import TRACK_KEY
from playmart.ingest.feeds import EVENTS
from playmart.schemas import TableSpec
from playmart.sources.datasets import APP_EVENTS, LOG_LINES, dataset_path, read_catalog
from playmart.sources.warehouse import Warehouse
from playmart.star.matching import LOGGED_SONG
from playmart.streaming import activity, ingest, star_tables
from playmart.streaming.replay import BATCH_BYTES, replay_table


def stream_songplays(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Match plays to the catalogue as they arrive and append them to a fact table."""
    target = Warehouse(spark, warehouse)
    extra_columns = (
        "level",
        "sessionid",
        "iteminsession",
        "location",
        "useragent",
        *LOGGED_SONG,
    )
    events = _replay_events(target, data_dir, batch_bytes, "plays", *extra_columns)
    return star_tables.append_plays(events, read_catalog(spark, data_dir), target)


def stream_users_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert the user dimension. A late-arriving play never overwrites a newer one."""
    target = Warehouse(spark, warehouse)
    extra_columns = (
        "sessionid",
        "iteminsession",
        "firstname",
        "lastname",
        "gender",
        "level",
    )
    events = _replay_events(target, data_dir, batch_bytes, "users", *extra_columns)
    users = star_tables.upsert_users(events, target)
    return users.selectExpr(*schemas.USERS.columns, "ts AS last_ts")


def stream_dedupe_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate an at-least-once event stream into a table of unique events."""
    target = Warehouse(spark, warehouse)
    events = _replay_events(
        target, data_dir, batch_bytes, "events", *schemas.EVENT_COLUMNS
    )
    return star_tables.append_unique_events(events, target)


def stream_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly play and listener counts per level, updating them as late events arrive."""
    target = Warehouse(spark, warehouse)
    events = _replay_events(target, data_dir, batch_bytes, "hours", "level", "length")
    return activity.update_hourly_plays(events, target)


def stream_listening_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionise each user's events into visits, ignoring the app's session ids."""
    target = Warehouse(spark, warehouse)
    return activity.update_visits(
        _replay_events(target, data_dir, batch_bytes, "visits"), target
    )


def stream_plays_before_upgrade(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join each upgrade to the songs the user played in the prior 30 minutes."""
    target = Warehouse(spark, warehouse)
    events = _replay_events(target, data_dir, batch_bytes, "upgrades", *TRACK_KEY)
    return activity.append_upgrade_plays(events, target)


def stream_ingest_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    alert_rate: float = ingest.ALERT_RATE,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Route raw event lines to staging or quarantine and flag files with a high reject rate."""
    target = Warehouse(spark, warehouse)
    spec = TableSpec("replay_for_lines", LOG_LINES.columns)
    lines = replay_table(target, dataset_path(data_dir, LOG_LINES), spec, batch_bytes)
    return ingest.ingest_lines(lines.filter(EVENTS.files.selects()), target, alert_rate)


def _replay_events(
    warehouse: Warehouse,
    data_dir: str,
    batch_bytes: int,
    table_suffix: str,
    *extra_columns: str,
) -> DataFrame:
    """Replay the staged events as a stream of `userid`, `page`, `ts` and `extra_columns`."""
    columns = {
        name: APP_EVENTS.columns[name]
        for name in ("userid", "page", "ts", *extra_columns)
    }
    spec = TableSpec(f"replay_for_{table_suffix}", columns)
    return replay_table(
        warehouse, dataset_path(data_dir, APP_EVENTS), spec, batch_bytes
    )
