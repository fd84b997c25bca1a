"""Tests that retention cleanup deletes only superseded and refused loads."""

import json
from pathlib import Path

from playmart.plans.refresh import Refresh
from playmart.schemas import TableSpec
from playmart.sources.retention import RetentionResult, remove_expired_folders
from playmart.sources.warehouse import Warehouse
from playmart.star.loading import reload_table
from tests.rows import make_df, raw_play, song, write_files

IDS = TableSpec("ids", {"id": "int"}, key="id")


def test_removes_only_expired_and_refused_loads_owned_by_application(spark, warehouse):
    table = warehouse.table(IDS)
    loads = [
        reload_table(table, make_df(spark, "id int", zip(ids)))
        for ids in ([1], [2], [3], [4, 4])
    ]
    first, second, _, refused = (table.path_of(load.folders[0]) for load in loads)
    pending_folders = table.write(make_df(spark, "id int", [(5,)]))

    other_handle = Warehouse(spark, warehouse.folder.path)
    assert remove_expired_folders(other_handle, keep_versions=2) == RetentionResult(
        [], sorted([first, refused])
    )
    assert remove_expired_folders(warehouse, keep_versions=2) == RetentionResult(
        sorted([first, refused]), []
    )
    assert remove_expired_folders(warehouse, keep_versions=2) == RetentionResult([], [])
    assert (
        remove_expired_folders(warehouse).removed == [second]
        and not Path(second).exists()
    )

    assert table.read().collect() == [(3,)]
    table.publish(pending_folders)
    assert table.read().collect() == [(5,)]


def test_refresh_retains_one_version_and_preserves_incomplete_run(warehouse, tmp_path):
    events_dir = write_files(tmp_path / "logs", {"a.json": ["", raw_play(), "{cut"]})
    songs_dir = write_files(tmp_path / "songs", {"A/A/A/a.json": [json.dumps(song())]})

    def count_loads(table_name):
        folder = Path(warehouse.folder.path, table_name)
        return len(
            {file.relative_to(folder).parts[0] for file in folder.rglob("*.parquet")}
        )

    Refresh(warehouse, events_dir, songs_dir, run_id="paused").load_through(
        "staging_events"
    )
    Refresh(warehouse, events_dir, songs_dir, keep_versions=1).run()
    assert count_loads("staging_events") == 2
    assert (
        Refresh(warehouse, events_dir, songs_dir, run_id="paused", keep_versions=1)
        .run()
        .failure
        is None
    )
    assert (
        count_loads("staging_events")
        == count_loads("songplays")
        == count_loads("time")
        == 1
    )
