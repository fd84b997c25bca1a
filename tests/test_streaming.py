"""Tests for streaming job correctness with out-of-order data and restarts after failures."""

import shutil
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.calendar import DAY_MS, WEEK_MS
from playmart.sources.datasets import APP_EVENTS, read_events
from playmart.sources.warehouse import Warehouse
from playmart.streaming import jobs, sql
from playmart.streaming.activity import UPGRADE_LOOKBACK_MS, VISIT_GAP_MS
from playmart.streaming.replay import replay_table
from playmart.streaming.sink import MicroBatch, process_available_batches
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import events, play, write_table

STREAMS = {
    "stream_songplays": "app_events",
    "stream_users_upsert": "app_events",
    "stream_dedupe_events": "app_events",
    "stream_hourly_plays": "app_events",
    "stream_listening_visits": "app_events",
    "stream_plays_before_upgrade": "app_events",
    "stream_ingest_quality": "log_lines",
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_with_failures_before_and_after_publish(
    spark, warehouse, awkward_data, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    landing_dir = data_dir / f"{STREAMS[name]}.parquet"
    landing_dir.mkdir(parents=True)
    shutil.copy(Path(awkward_data, "song_catalog.parquet"), data_dir)
    rows = pyarrow.parquet.read_table(Path(awkward_data, landing_dir.name))
    for file_index in range(2):
        pyarrow.parquet.write_table(
            rows[file_index::2], landing_dir / f"{file_index}.parquet"
        )

    publish = MicroBatch.publish
    failure_points = ["before", "after"]

    def fail_in_second_batch(batch, *args, **kwargs):
        failure_point = (
            failure_points.pop(0) if failure_points and batch.number == 1 else None
        )
        if failure_point != "before":
            publish(batch, *args, **kwargs)
        if failure_point:
            raise OSError("made-up outage")

    monkeypatch.setattr(MicroBatch, "publish", fail_in_second_batch)
    job = getattr(jobs, name)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            job(spark, str(data_dir), warehouse.folder.path)
    result_df = job(spark, str(data_dir), warehouse.folder.path)
    assert_matches_sql(result_df, getattr(sql, name.upper()), awkward_data)

    if name == "stream_ingest_quality":
        loaded_count, rejected_count = (
            result_df.groupBy().sum("loaded", "rejected").first()
        )
        assert warehouse.read("staging_events").count() == loaded_count
        assert warehouse.read("rejected_events").count() == rejected_count


def test_date_partitioned_table_is_streamed_in_place(
    spark, warehouse, awkward_data, tmp_path
):
    events_df = read_events(spark, awkward_data)
    events_df.write.partitionBy("log_date").parquet(
        str(tmp_path / "app_events.parquet")
    )
    result_df = jobs.stream_hourly_plays(spark, str(tmp_path), warehouse.folder.path)
    assert_matches_sql(result_df, sql.STREAM_HOURLY_PLAYS, awkward_data)
    assert warehouse.table_names() == ["hourly_plays"]

    offsets = sorted(
        Path(warehouse.folder.path, "_streams/hourly_plays/offsets").glob("[0-9]*")
    )
    assert len(offsets) >= 3 and "RocksDBStateStoreProvider" in offsets[0].read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that adds an event file, reruns a job and returns its full sorted output."""
    landing_dir = tmp_path / "data" / "app_events.parquet"

    def append_and_run(job, rows):
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            APP_EVENTS,
            rows,
        )
        return sorted(
            to_multiset(
                job(spark, str(landing_dir.parent), warehouse.folder.path)
            ).elements()
        )

    return append_and_run


def test_late_event_merges_visits_without_rewriting_unaffected_partitions(
    warehouse, deliver
):
    middle_ts, far_ts = 10 * WEEK_MS, 20 * WEEK_MS + 1
    start_ts = middle_ts - VISIT_GAP_MS
    end_ts = middle_ts + VISIT_GAP_MS
    visits = deliver(
        jobs.stream_listening_visits, [play(ts=ts) for ts in (start_ts, end_ts, far_ts)]
    )
    assert len(visits) == 3
    initial_files = set(warehouse.read("visits").inputFiles())

    next_ts = end_ts + VISIT_GAP_MS + 1
    visits = deliver(
        jobs.stream_listening_visits,
        [play(ts=middle_ts, page="Home"), play(ts=next_ts)],
    )
    assert visits == [
        (1, start_ts, end_ts, 3, 2),
        (1, next_ts, next_ts, 1, 1),
        (1, far_ts, far_ts, 1, 1),
    ]
    assert len(initial_files & set(warehouse.read("visits").inputFiles())) == 1


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, warehouse
):
    table = warehouse.table(APP_EVENTS)
    events_df = events(spark, [play()])
    MicroBatch("plays", 5, events_df).append(table, events_df)
    with pytest.raises(RuntimeError, match="ahead"):
        MicroBatch("plays", 0, events_df).append(table, events_df)


def test_upgrade_join_matches_plays_regardless_of_arrival_order(deliver):
    upgrade_ts = 5 * UPGRADE_LOOKBACK_MS + 7
    upgrade = play(ts=upgrade_ts, page="Submit Upgrade")
    job = jobs.stream_plays_before_upgrade
    assert deliver(job, [play(ts=upgrade_ts), play(ts=upgrade_ts + 1)]) == []
    assert len(deliver(job, [upgrade])) == 1
    earlier_plays = [
        play(ts=upgrade_ts - UPGRADE_LOOKBACK_MS),
        play(ts=upgrade_ts - UPGRADE_LOOKBACK_MS - 1),
    ]
    pairs = deliver(job, [*earlier_plays, upgrade, play(ts=upgrade_ts)])
    assert [pair[2] for pair in pairs] == [upgrade_ts - UPGRADE_LOOKBACK_MS, upgrade_ts]


def test_upgrade_join_matches_plays_across_date_boundary(deliver):
    job = jobs.stream_plays_before_upgrade
    midnight = 9 * DAY_MS
    assert deliver(job, [play(ts=midnight + 1, page="Submit Upgrade")]) == []
    assert len(deliver(job, [play(ts=midnight - 1)])) == 1
    assert len(deliver(job, [play(ts=midnight - DAY_MS // 2)])) == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_dedupe_events, "unique_events"),
        (jobs.stream_plays_before_upgrade, "upgrade_moments"),
        (jobs.stream_users_upsert, "live_users"),
    ],
)
def test_small_batch_prunes_unrelated_date_partitions_and_buckets(
    spark, warehouse, tmp_path, configure, job, table
):
    configure({"spark.sql.shuffle.partitions": "64"})
    landing_dir = tmp_path / "data" / "app_events.parquet"
    write_table(landing_dir / "0.parquet", APP_EVENTS, [play(userid=1, ts=5 * DAY_MS)])
    job(spark, str(landing_dir.parent), warehouse.folder.path)

    # Temporarily corrupt the existing file so the second batch fails if it reads it.
    (existing_file,) = Path(warehouse.folder.path, table).rglob("*.parquet")
    original_bytes = existing_file.read_bytes()
    existing_file.write_bytes(bytes(len(original_bytes)))
    write_table(landing_dir / "1.parquet", APP_EVENTS, [play(userid=2, ts=50 * DAY_MS)])
    job(spark, str(landing_dir.parent), warehouse.folder.path)
    existing_file.write_bytes(original_bytes)
    assert sorted(row.userid for row in warehouse.read(table).collect()) == [1, 2]


def test_batch_size_is_limited_by_bytes(spark, warehouse, tmp_path):
    for user_id in range(1, 7):
        write_table(tmp_path / f"{user_id}.parquet", APP_EVENTS, [play(userid=user_id)])
    stream = replay_table(warehouse, str(tmp_path), APP_EVENTS, batch_bytes=100)
    sizes = []
    process_available_batches(
        stream,
        Warehouse(spark),
        "sizes",
        lambda batch: sizes.append(batch.rows.count()),
    )
    assert sizes == [1] * 6


def test_replay_raises_when_single_file_source_has_changed(warehouse, tmp_path):
    write_table(tmp_path / "one.parquet", APP_EVENTS, [play()])
    replay_table(warehouse, str(tmp_path / "one.parquet"), APP_EVENTS)
    write_table(tmp_path / "one.parquet", APP_EVENTS, [play(), play(userid=2)])
    with pytest.raises(RuntimeError, match="has changed"):
        replay_table(warehouse, str(tmp_path / "one.parquet"), APP_EVENTS)
