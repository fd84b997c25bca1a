"""Tests for reading folders of raw files. The corrupt files are deliberately synthetic."""

import gzip
import json
import random

import pytest

from playmart.ingest import jobs, ledger
from playmart.ingest.feeds import EVENTS, SONGS
from playmart.ingest.reports import compute_feed_metrics
from playmart.ingest.staging import stage_files, stage_lines
from playmart.sources import folders
from playmart.sources.raw_files import EVENT_FILES, SONG_FILES, open_location
from tests.comparing import to_multiset
from tests.plan_rules import get_physical_plan
from tests.rows import raw_play, song, write_data_folder, write_files


def read_lines_by_file(spark, folder):
    rows = open_location(spark, folder, EVENT_FILES).lines().collect()
    return sorted(
        (row.file_path.removeprefix("log_data/"), row.line_no, row.line) for row in rows
    )


def test_folder_and_archive_produce_same_lines_and_metrics(spark, tmp_path):
    contents = {
        "_a": "{}\n",
        ".b": "x\r\n\ny\r",
        "empty": "",
        "blank": "\n",
        "bom": "\ufeff{}",
    }
    files = {f"song_data/A/A/A/{name}.json": text for name, text in contents.items()}
    files["song_data/_other/c.json"] = "{}"
    write_files(tmp_path, {path: text.encode() for path, text in files.items()})
    archive_rows = [
        {"file_path": path, "content": text} for path, text in files.items()
    ]
    data_dir = write_data_folder(tmp_path / "data", song_files=archive_rows)
    folder = str(tmp_path / "song_data")

    lines = to_multiset(open_location(spark, folder, SONG_FILES).lines())
    assert lines == to_multiset(jobs.scan_song_files(spark, data_dir))
    assert [line for *_, line in sorted(lines.elements())] == [
        "x",
        "",
        "y\r",
        "{}",
        "",
        "\ufeff{}",
    ]
    for location in (folder, SONGS.archive_in(data_dir)):
        assert compute_feed_metrics(spark, SONGS, location).first() == (
            "songs",
            5,
            1,
            0,
            4,
            1,
            1,
            3,
        )


def test_reads_only_files_matching_glob_pattern(spark, tmp_path):
    names = ["a.json", "a.json.tmp", "old/b.json", "a=b.json/c.json", "my logs+/d.json"]
    folder = write_files(tmp_path / "my logs+", {name: [name] for name in names})
    assert read_lines_by_file(spark, folder) == [("a.json", 1, "a.json")]
    metrics = compute_feed_metrics(spark, EVENTS, folder).first()
    assert (metrics.files_found, metrics.files_ignored, metrics.lines_rejected) == (
        1,
        4,
        1,
    )


@pytest.mark.parametrize("bad_line", [None, 1500])
def test_large_file_lines_are_numbered_in_blocks_without_shuffling_text(
    spark, tmp_path, monkeypatch, bad_line
):
    monkeypatch.setattr(folders, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(folders, "_OPEN_COST_BYTES", 0)
    lines = ["é" * 1500] + [
        f"{number}" if number % 7 else "" for number in range(2, 2001)
    ]
    encoded = [
        b"\xff" if i == bad_line else line.encode() for i, line in enumerate(lines, 1)
    ]
    folder = write_files(
        tmp_path, {"large.json": b"\r\n".join(encoded), "small.json": ["only"]}
    )
    expected_lines = [*lines[: bad_line - 1], None] if bad_line else lines
    expected = [
        ("large.json", number, line) for number, line in enumerate(expected_lines, 1)
    ]
    assert read_lines_by_file(spark, folder) == [*expected, ("small.json", 1, "only")]

    plan = get_physical_plan(open_location(spark, folder, EVENT_FILES).lines())
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_lines_end_at_lf_or_crlf_but_not_at_cr(spark, tmp_path):
    folder = write_files(tmp_path, {"a.json": b"one\r\ntwo\rstill two\nthree"})
    assert [line for *_, line in read_lines_by_file(spark, folder)] == [
        "one",
        "two\rstill two",
        "three",
    ]


def test_stops_reading_file_at_first_invalid_utf8_line(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.json": b"kept\nbad \xff\nlost\n", "b.json": ["fine"]}
    )
    expected = [("a.json", 1, "kept"), ("a.json", 2, None), ("b.json", 1, "fine")]
    assert read_lines_by_file(spark, folder) == expected


def test_unreadable_file_is_reported_and_other_files_load(warehouse, tmp_path):
    files = {
        "broken.json.gz": b"this is not gzip",
        "good.json": [raw_play(), "", "{cut"],
    }
    feed = EVENTS.with_pattern("*.{json,json.gz}")
    assert stage_files(warehouse, feed, write_files(tmp_path / "logs", files)) == {
        "files_found": 2,
        "files_ignored": 0,
        "files_unreadable": 1,
        "lines_read": 2,
        "records_parsed": 1,
        "records_loaded": 1,
        "lines_rejected": 1,
    }
    quarantined = (
        warehouse.read("rejected_events").select("line_no", "line", "reason").collect()
    )
    assert set(map(tuple, quarantined)) == {
        (0, None, "unreadable"),
        (3, "{cut", "malformed"),
    }


def test_truncated_gzip_file_is_reported(spark, warehouse, tmp_path):
    lines = [
        raw_play(song=random.Random(seed).randbytes(99).hex()) for seed in range(10_000)
    ]
    gzipped = gzip.compress("\n".join(lines).encode())
    folder = write_files(
        tmp_path / "logs",
        {"cut.json.gz": gzipped[: len(gzipped) // 2], "b.json.gz": gzipped},
    )
    metrics = stage_files(warehouse, EVENTS.with_pattern("*.json.gz"), folder)
    assert 10_000 < metrics["records_loaded"] < 15_000
    assert (metrics["files_unreadable"], metrics["lines_rejected"]) == (1, 0)


def test_song_glob_pattern_is_configurable(warehouse, tmp_path):
    names = [
        "A/A/A/1.json",
        "A/B/C/2.json",
        "A/C/A/3.json",
        "A/A/4.json",
        "A/A/A/5.json.bak",
    ]
    folder = write_files(
        tmp_path / "songs", {n: [json.dumps(song(title=n))] for n in names}
    )

    def stage_and_get_titles(pattern):
        stage_files(warehouse, SONGS.with_pattern(pattern), folder)
        return sorted(row.title for row in warehouse.read("staging_songs").collect())

    assert stage_and_get_titles(None) == names[:2]
    assert stage_and_get_titles("*/*/?/*.json") == names[:3]


def test_staging_table_is_emptied_when_no_files_match(warehouse, tmp_path):
    stage_files(
        warehouse, EVENTS, write_files(tmp_path / "logs", {"a.json": [raw_play()]})
    )
    assert stage_files(warehouse, EVENTS, str(tmp_path / "absent"))["files_found"] == 0
    staged_df = warehouse.read("staging_events")
    assert staged_df.columns == list(EVENTS.staging.columns) and staged_df.isEmpty()


def test_ledger_reconciles_every_file_and_detects_missing_lines(
    spark, warehouse, tmp_path, monkeypatch
):
    files = {
        "_a.json": [raw_play(), "", "{cut"],
        "b.json": [],
        "c.json": ["[]"],
        "d.tmp": ["{}"],
    }
    write_files(tmp_path / "log_data", files)
    write_files(
        tmp_path / "song_data", {"A/A/A/e.json": ["{}"], "A/A/A/f.json": b"\xff"}
    )
    assert sorted(
        to_multiset(jobs.reconcile_delivered_files(spark, str(tmp_path)))
    ) == [
        ("events", "log_data/_a.json", "partial", 2, 1, 1),
        ("events", "log_data/b.json", "empty", 0, 0, 0),
        ("events", "log_data/c.json", "rejected", 1, 0, 1),
        ("events", "log_data/d.tmp", "ignored", 0, 0, 0),
        ("songs", "song_data/A/A/A/e.json", "loaded", 1, 1, 0),
        ("songs", "song_data/A/A/A/f.json", "unreadable", 0, 0, 0),
    ]

    def stage_with_missing_line(target, feed, lines_df):
        stage_lines(target, feed, lines_df.filter("line_no != 3"))

    monkeypatch.setattr(ledger, "stage_lines", stage_with_missing_line)
    with pytest.raises(ledger.ReconciliationError, match="log_data/_a.json"):
        jobs.reconcile_delivered_files(spark, str(tmp_path), warehouse.folder.path)
    assert warehouse.table(ledger.FILE_LEDGER).current().notes["failed"]
