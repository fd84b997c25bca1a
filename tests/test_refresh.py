"""Tests for full and incremental refreshes from raw file directories."""

import json
import os
from pathlib import Path

import pytest

from playmart.ingest.feeds import EVENTS, SONGS
from playmart.ingest.sql import STAGE_EVENTS
from playmart.plans import refresh as refresh_module
from playmart.plans.incremental import IncrementalRefresh
from playmart.plans.refresh import Refresh, RetryPolicy, refresh
from playmart.quality.suite import NOT_NULL_COLUMNS_BY_TABLE
from playmart.sources import folders
from playmart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import SUNDAY_MS, raw_play, song, write_files

NO_RETRIES = RetryPolicy(times=0)


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    lines = [
        raw_play(),
        "{cut",
        raw_play(ts=SUNDAY_MS + 5000, userId="2", song="Unlisted"),
    ]
    return (
        write_files(tmp_path / "logs", {"day-2.json": lines}),
        write_files(
            tmp_path / "songs", {"A/B/C/north.json": [json.dumps(song(duration=200.4))]}
        ),
    )


def read_table_contents(warehouse):
    return {
        name: to_multiset(warehouse.read(name))
        for name in [*NOT_NULL_COLUMNS_BY_TABLE, "rejected_events"]
    }


def get_load_statuses(report):
    return {load.table_name: load.status for load in report.loads}


@pytest.mark.parametrize("profile", ["main", "template"])
def test_refresh_is_idempotent(spark, warehouse, inputs, profile):
    report = refresh(spark, *inputs, warehouse.folder.path, profile)
    assert report.failure is None
    assert [(load.built_rows, load.matched_rows) for load in report.loads] == [
        (1, None),
        (2, None),
        (2, 1),
        (2, None),
        (1, None),
        (1, None),
        (2, None),
    ]
    before = read_table_contents(warehouse)
    refresh(spark, *inputs, warehouse.folder.path, profile)
    assert read_table_contents(warehouse) == before


def test_refused_load_keeps_existing_rows_skips_downstream_and_fails_run(
    warehouse, inputs
):
    assert Refresh(warehouse, *inputs, "tolerant").run().failure is None
    before = read_table_contents(warehouse)
    write_files(
        Path(inputs[0]), {"day-3.json": [raw_play(ts=SUNDAY_MS + 9000, level="paid")]}
    )

    report = Refresh(warehouse, *inputs, "tolerant", run_id="second").run()

    assert report.failure == "refused users"
    assert [get_load_statuses(report)[name] for name in ("users", "songs", "time")] == [
        "refused",
        "published",
        "skipped",
    ]
    after = read_table_contents(warehouse)
    assert (after["users"], after["time"]) == (before["users"], before["time"])
    assert sorted(row[0] for row in after["songplays"]) == [3, 4, 5]
    assert (warehouse.folder / "_runs/second").read_json("outcome.json")[
        "status"
    ] == "failed"


def test_refresh_without_input_files_fails_first_quality_check(warehouse, tmp_path):
    report = Refresh(
        warehouse, str(tmp_path / "no_logs"), str(tmp_path / "no_songs")
    ).run()
    assert report.failure == "staging_songs has 0 rows"


def test_resumed_run_skips_completed_loads(spark, warehouse, inputs, monkeypatch):
    reload_table = refresh_module.reload_table
    attempted_tables = []

    def fail_on_songs_once(table, df):
        attempted_tables.append(table.spec.name)
        if table.spec.name == "songs" and attempted_tables.count("songs") == 1:
            raise OSError("made-up outage")
        return reload_table(table, df)

    monkeypatch.setattr(refresh_module, "reload_table", fail_on_songs_once)
    with pytest.raises(OSError):
        Refresh(warehouse, *inputs, run_id="night", retries=NO_RETRIES).run()
    assert warehouse.read("songs").isEmpty()
    fact_files = warehouse.read("songplays").inputFiles()

    assert Refresh(warehouse, *inputs, run_id="night").run().failure is None

    assert attempted_tables[3:] == ["songs", "time"]
    assert warehouse.read("songplays").inputFiles() == fact_files
    baseline_warehouse = Warehouse(spark)
    Refresh(baseline_warehouse, *inputs).run()
    assert read_table_contents(warehouse) == read_table_contents(baseline_warehouse)


@pytest.mark.parametrize(("failures", "succeeds"), [(5, True), (6, False)])
def test_load_is_retried_five_times(failures, succeeds):
    attempts = []

    def load():
        attempts.append(None)
        if len(attempts) <= failures:
            raise OSError("made-up outage")
        return "done"

    if succeeds:
        assert RetryPolicy(pause_seconds=0).run("users", load) == "done"
    else:
        with pytest.raises(OSError):
            RetryPolicy(pause_seconds=0).run("users", load)
    assert len(attempts) == 6


def test_incremental_refresh_matches_full_refresh(spark, warehouse, inputs):
    IncrementalRefresh(warehouse, *inputs, retries=NO_RETRIES).run()
    initial_files = set(warehouse.read("staging_events").inputFiles())

    log_dir = Path(
        write_files(Path(inputs[0]), {"day-1.json": [raw_play(ts=1000)] * 2 + ["[]"]})
    )
    os.utime(log_dir / "day-1.json", (1e9, 1e9))
    assert (
        IncrementalRefresh(warehouse, *inputs, retries=NO_RETRIES).run().failure is None
    )

    baseline_warehouse = Warehouse(spark)
    Refresh(baseline_warehouse, *inputs).run()
    assert read_table_contents(warehouse) == read_table_contents(baseline_warehouse)
    staged_files = set(warehouse.read("staging_events").inputFiles())
    assert initial_files < staged_files

    IncrementalRefresh(warehouse, *inputs, retries=NO_RETRIES).run()
    assert set(warehouse.read("staging_events").inputFiles()) == staged_files
    assert read_table_contents(warehouse) == read_table_contents(baseline_warehouse)


def test_alternating_full_and_incremental_refreshes_do_not_duplicate_rows(
    warehouse, inputs
):
    refresh_classes = [Refresh, IncrementalRefresh, Refresh, IncrementalRefresh]
    for added_rows, refresh_cls in enumerate(refresh_classes, 1):
        write_files(Path(inputs[0]), {f"more-{added_rows}.json": [raw_play()]})
        refresh_cls(warehouse, *inputs, retries=NO_RETRIES).load_through(
            "staging_events"
        )
        assert warehouse.read("staging_events").count() == 2 + added_rows
        assert warehouse.read("rejected_events").count() == 1


@pytest.mark.parametrize("name", ["no_logs", "no_logs.parquet"])
def test_incremental_refresh_without_log_files_stages_no_events(
    warehouse, inputs, tmp_path, name
):
    run = IncrementalRefresh(
        warehouse, str(tmp_path / name), inputs[1], retries=NO_RETRIES
    )
    assert run.load_through("staging_events")[1].built_rows == 0


def test_incremental_refresh_ingests_archive_once(warehouse, awkward_data):
    for _ in range(2):
        archives = EVENTS.archive_in(awkward_data), SONGS.archive_in(awkward_data)
        IncrementalRefresh(warehouse, *archives, retries=NO_RETRIES).load_through(
            "staging_events"
        )
    assert_matches_sql(warehouse.read("staging_events"), STAGE_EVENTS, awkward_data)


def test_file_with_transient_read_error_is_reported_then_staged_once(
    warehouse, inputs, monkeypatch
):
    write_files(Path(inputs[0]), {"_day-3.json": [raw_play()] * 3})
    block_lines = folders._block_lines

    def fail_mid_read(filesystem, root, block):
        for lines in block_lines(filesystem, root, block):
            if block["name"] == "_day-3.json":
                yield lines[:1]
                raise OSError("made-up outage")
            yield lines

    def stage_events():
        IncrementalRefresh(warehouse, *inputs, retries=NO_RETRIES).load_through(
            "staging_events"
        )
        unreadable_df = warehouse.read("rejected_events").filter(
            "reason = 'unreadable'"
        )
        return warehouse.read("staging_events").count(), [
            row.file_path for row in unreadable_df.collect()
        ]

    with monkeypatch.context() as patch:
        patch.setattr(folders, "_block_lines", fail_mid_read)
        assert stage_events() == (3, ["log_data/_day-3.json"])
    assert stage_events() == stage_events() == (5, [])


def test_incremental_refresh_without_new_files_publishes_nothing(warehouse, inputs):
    def run_refresh():
        report = IncrementalRefresh(
            warehouse, *inputs, "tolerant", retries=NO_RETRIES
        ).run()
        return report, set(Path(warehouse.folder.path).glob("*/_versions/*.json"))

    assert run_refresh() == run_refresh()
    assert sorted(row.playid for row in warehouse.read("songplays").collect()) == [1, 2]

    write_files(
        Path(inputs[1]),
        {"A/A/A/new.json": [json.dumps(song(song_id="SO2", title="New"))]},
    )
    run_refresh()
    assert warehouse.read("songs").count() == 2


def test_template_profile_refuses_only_artists_load_on_null_artist_id(
    warehouse, inputs
):
    invalid_song = song(song_id="SO2", title="South", artist_id=None)
    write_files(Path(inputs[1]), {"A/B/C/south.json": [json.dumps(invalid_song)]})
    report = Refresh(warehouse, *inputs, "template", retries=NO_RETRIES).run()
    assert report.failure == "refused artists"
    assert get_load_statuses(report) == dict.fromkeys(
        NOT_NULL_COLUMNS_BY_TABLE, "published"
    ) | {"artists": "refused"}
