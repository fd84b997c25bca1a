"""Tests for the tables written by the maintenance jobs, including idempotency on reruns."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from playmart.functions.calendar import DAY_MS
from playmart.maintenance import jobs
from playmart.maintenance.event_history import (
    EVENT_HISTORY,
    merge_events,
    write_new_events,
)
from playmart.schemas import EVENT_COLUMNS
from tests.comparing import to_multiset
from tests.plan_rules import aggregates_before_shuffling
from tests.rows import SUNDAY_MS, events, play, song, write_data_folder


@pytest.mark.parametrize(
    ("job", "table"), [(jobs.upsert_users, "users"), (jobs.upsert_artists, "artists")]
)
def test_upsert_writes_result_and_is_idempotent(
    spark, warehouse, awkward_data, job, table
):
    merged_df = job(spark, awkward_data, warehouse.folder.path)
    stored_df = warehouse.read(table)
    assert to_multiset(stored_df) == to_multiset(merged_df.select(*stored_df.columns))
    rerun_df = job(spark, awkward_data, warehouse.folder.path)
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
    assert to_multiset(warehouse.read(table)) == to_multiset(stored_df)


def test_reload_dimensions_is_idempotent(spark, warehouse, awkward_data):
    first_run = to_multiset(
        jobs.reload_dimensions(spark, awkward_data, warehouse.folder.path)
    )
    reloaded = {(row[0], row[2]) for row in first_run}
    assert reloaded == {("users", True), ("songs", False), ("artists", False)}
    assert (
        to_multiset(jobs.reload_dimensions(spark, awkward_data, warehouse.folder.path))
        == first_run
    )


def test_song_sync_applies_changes_and_skips_conflicts(spark, warehouse, tmp_path):
    def make_prior_song(songid):
        return song(songid=songid, artistid="AR1")

    data_dir = write_data_folder(
        tmp_path / "data",
        prior_songs=[
            make_prior_song(name) for name in ("same", "renamed", "gone", "disputed")
        ],
        song_catalog=[
            song(song_id="same"),
            song(song_id="renamed", title="South", year=None),
            song(song_id="new"),
            *[
                song(song_id=name, title=title)
                for name in ("disputed", "unborn")
                for title in "AB"
            ],
        ],
    )
    changes_df = jobs.sync_song_changes(spark, data_dir, warehouse.folder.path)
    assert to_multiset(warehouse.read("song_changes")) == to_multiset(changes_df)
    assert {
        row.songid: (row.change, row.changed_columns) for row in changes_df.collect()
    } == {
        "renamed": ("update", "title,year"),
        "new": ("insert", None),
        "gone": ("delete", None),
        "disputed": ("conflict", None),
        "unborn": ("conflict", None),
    }
    assert sorted(row[:2] for row in warehouse.read("songs").collect()) == [
        ("disputed", "North"),
        ("new", "North"),
        ("renamed", "South"),
        ("same", "North"),
    ]


def test_merge_new_events_is_idempotent(spark, warehouse, awkward_data):
    first_run = jobs.merge_new_events(
        spark, awkward_data, warehouse.folder.path
    ).collect()
    files = set(warehouse.read("event_history").inputFiles())
    rerun = jobs.merge_new_events(spark, awkward_data, warehouse.folder.path).collect()
    assert any(row.inserted_rows for row in first_run) and not any(
        row.inserted_rows for row in rerun
    )
    history_df = warehouse.read("event_history")
    assert set(history_df.inputFiles()) == files
    assert Counter(to_multiset(history_df).values()) == {
        1: sum(row.rows_after for row in first_run)
    }


def test_rematch_replaces_only_newly_matched_plays_and_is_idempotent(
    spark, warehouse, tmp_path
):
    song_json = (
        '{"song_id":"%s","title":"%s","artist_name":"Ada Lane","duration":200.2}'
    )
    titles = ["North", "Nameless", "Fresh", "Unlisted"]
    data_dir = write_data_folder(
        tmp_path / "data",
        app_events=[play(song=title) for title in titles],
        song_catalog=[song(), song(song_id=None, title="Nameless")],
        song_files=[
            {
                "file_path": f"song_data/A/A/A/{i}.json",
                "content": song_json % (f"NEW{i}", title),
            }
            for i, title in enumerate(["North", "Nameless", "Fresh", "Fresh"])
        ],
    )
    expected = [
        ("North", "SO1"),
        ("Nameless", None),
        ("Fresh", "NEW2"),
        ("Fresh", "NEW3"),
    ]
    for expected_count in (2, 0):
        rematched_df = jobs.rematch_after_delivery(
            spark, data_dir, warehouse.folder.path
        )
        assert rematched_df.count() == expected_count
        stored_df = warehouse.read("logged_plays").select("song", "songid")
        assert to_multiset(stored_df) == Counter([*expected, ("Unlisted", None)])


def test_backfill_preserves_existing_files_and_resumes_partial_load(
    spark, warehouse, tmp_path
):
    def make_play(play_day, log_day):
        return play(
            ts=SUNDAY_MS + (play_day - 3) * DAY_MS, log_date=date(2024, 11, log_day)
        )

    rows = [
        make_play(3, 3),
        make_play(4, 4),
        make_play(3, 5),
        make_play(3, 5),
        make_play(5, 5),
    ]
    data_dir = write_data_folder(tmp_path / "data", app_events=rows)
    table_dir = Path(warehouse.folder.path, "daily_plays", "by_date")

    def run_backfill(day):
        jobs.backfill_late_days(
            spark, data_dir, warehouse.folder.path, date(2024, 11, day)
        )
        return {path: path.stat().st_mtime_ns for path in table_dir.glob("*/*.parquet")}

    mtimes_before = run_backfill(4)
    mtimes_after = run_backfill(5)
    added = sorted(mtimes_after.keys() - mtimes_before.keys())
    assert mtimes_before.items() < mtimes_after.items()
    assert [path.parent.name for path in added] == [
        "play_date=2024-11-03",
        "play_date=2024-11-05",
    ]
    assert run_backfill(5) == mtimes_after

    all_plays = to_multiset(warehouse.read("daily_plays"))
    assert all_plays.total() == len(rows)
    added[0].unlink()
    run_backfill(5)
    assert to_multiset(warehouse.read("daily_plays")) == all_plays


def test_backfill_loads_new_batch_with_same_row_count_once(spark, warehouse, tmp_path):
    for user_ids in ([1, 2], [3, 4], [3, 4]):
        data_dir = write_data_folder(
            tmp_path / str(user_ids[0]), app_events=[play(userid=u) for u in user_ids]
        )
        jobs.backfill_late_days(spark, data_dir, warehouse.folder.path)
    assert sorted(row.userid for row in warehouse.read("daily_plays").collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_backfill_loads_late_arriving_rows_for_earlier_log_dates(
    spark, warehouse, tmp_path
):
    for run, days in enumerate([[3, 5], [3, 4, 5], [3, 3, 4, 5], [3, 3, 4, 5]]):
        rows = [play(log_date=date(2024, 11, day)) for day in days]
        data_dir = write_data_folder(tmp_path / str(run), app_events=rows)
        jobs.backfill_late_days(spark, data_dir, warehouse.folder.path)
        assert (
            sorted(row.log_date.day for row in warehouse.read("daily_plays").collect())
            == days
        )


def test_merge_avoids_map_side_aggregation_of_full_events(spark, warehouse, written):
    initial = [play(), play(), play(ts=None)]
    merge_events(warehouse, events(spark, initial))
    report_df = merge_events(
        warehouse, events(spark, [*initial, play(level=None), play(level=None)])
    )
    assert not any(aggregates_before_shuffling(df, "useragent") for df in written)
    assert to_multiset(report_df) == {
        (date(2024, 11, 3), 1, 4, 1, 2): 1,
        (None, 1, 1, 0, 1): 1,
    }


def test_write_new_events_scans_batch_three_times_and_deduplicates_edge_cases(
    spark, warehouse, count_reads
):
    timestamps = [SUNDAY_MS, None, -1, 2**63 - 1, 9 * 10**15, -9 * 10**15]
    existing = [
        {},
        *(play(ts=ts, userid=user) for ts in timestamps for user in (1, None)),
    ]
    new = [play(ts=SUNDAY_MS + DAY_MS), *(play(ts=ts, song=None) for ts in timestamps)]
    table = warehouse.table(EVENT_HISTORY)
    table.publish(write_new_events(table, events(spark, existing)))

    batch_df, rows_read = count_reads(events(spark, 2 * (existing + new)))
    added_df = table.read_folders(write_new_events(table, batch_df))

    assert to_multiset(added_df.select(*EVENT_COLUMNS)) == to_multiset(
        events(spark, new).select(*EVENT_COLUMNS)
    )
    assert rows_read.value == 3 * 2 * len(existing + new)


def test_empty_batch_writes_nothing(spark, warehouse):
    table = warehouse.table(EVENT_HISTORY)
    assert write_new_events(table, events(spark, [])) == []
    table.publish(write_new_events(table, events(spark, [play()])))
    assert write_new_events(table, events(spark, [])) == []
