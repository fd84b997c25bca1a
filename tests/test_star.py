import hashlib
from collections import Counter
from datetime import datetime

import pytest

from playmart.functions.calendar import DAY_MS
from playmart.quality.jobs import quality_suite
from playmart.quality.suite import QualityError
from playmart.star import dimensions, facts, jobs, sql
from playmart.star.matching import EXACT, TOLERANT, TolerantMatchRule
from tests.comparing import assert_matches_sql
from tests.rows import SUNDAY_MS, make_catalog_df, events, play, song, write_data_folder

CATALOG = [
    song(),
    song(song_id="SO3", title="Echo"),
    song(song_id="SO3", title="Echo"),
    song(song_id="SO4", title="Blip", duration=1),
]
PLAYS = {
    "same": play(),
    "padded": play(song=" north ", artist="ADA LANE"),
    "tabbed": play(song="North\t"),
    "one second off": play(length=201),
    "two seconds off": play(length=202),
    "listed twice": play(song="Echo"),
    "no length": play(song="Blip", length=None),
    "no title": play(song=None),
}


@pytest.mark.parametrize(
    ("rule", "also_matched"),
    [
        (EXACT, []),
        (TOLERANT, ["padded", "one second off", "no length"]),
        (
            TolerantMatchRule(seconds=3),
            ["padded", "one second off", "no length", "two seconds off"],
        ),
    ],
)
def test_match_rules(spark, rule, also_matched):
    events_df = events(spark, [row | {"location": name} for name, row in PLAYS.items()])
    rows = facts.play_rows(events_df, make_catalog_df(spark, CATALOG), rule).collect()
    match_counts = Counter(row.location for row in rows if row.songid)
    assert match_counts == Counter(
        ["same", "listed twice", "listed twice", *also_matched]
    )
    assert len(rows) == len(PLAYS) + 1


def test_play_ids_hash_session_truncated_timestamp_and_ordinal(spark):
    events_df = events(
        spark,
        [play(ts=SUNDAY_MS + 1999), play(ts=SUNDAY_MS + 1796), play(sessionid=None)],
    )
    plays_df = facts.play_rows(events_df, make_catalog_df(spark, []), EXACT)

    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    natural_key = "102024-11-03 00:00:01"
    ordinal_hashes = Counter(
        row.playid for row in facts.assign_ordinal_hash_keys(plays_df).collect()
    )
    natural_hashes = Counter(
        row.playid for row in facts.assign_natural_hash_keys(plays_df).collect()
    )
    assert ordinal_hashes == Counter(
        [None, md5(f"{natural_key}2"), md5(f"{natural_key}3")]
    )
    assert natural_hashes == Counter([None, md5(natural_key), md5(natural_key)])


def test_calendar_fields_are_utc_with_iso_week_and_sunday_as_zero(spark):
    dst_gap_ms = 1_741_487_400_000
    timestamps = [SUNDAY_MS, SUNDAY_MS + 57 * DAY_MS, dst_gap_ms, -999, 2**63 - 1]
    plays_df = facts.logged_plays(events(spark, [play(ts=ts) for ts in timestamps]))
    assert set(map(tuple, dimensions.build_time_dimension(plays_df).collect())) == {
        (datetime(2024, 11, 3), 0, 3, 44, 11, 2024, 0),
        (datetime(2024, 12, 30), 0, 30, 1, 12, 2024, 1),
        (datetime(2025, 3, 9, 2, 30), 2, 9, 10, 3, 2025, 0),
        (datetime(1970, 1, 1), 0, 1, 1, 1, 1970, 4),
    }


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_tolerant_fact_table_has_all_matches_and_contiguous_ids(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fact_df = jobs.load_songplays_tolerant(spark, data_dir)
    assert_matches_sql(fact_df.drop("playid"), sql.TOLERANT_PLAYS, data_dir)
    ids = fact_df.select("playid").toArrow()["playid"].to_pylist()
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_serial_ids_continue_from_last_published_id(spark, warehouse, tmp_path):
    def reload(name, plays):
        data_dir = write_data_folder(
            tmp_path / name, app_events=plays, song_catalog=[song()]
        )
        jobs.load_songplays_tolerant(spark, data_dir, warehouse.folder.path)
        return sorted(row.playid for row in warehouse.read("songplays").collect())

    assert reload("first", [play()] * 2) == [1, 2]
    assert reload("refused", [play(ts=None)]) == [1, 2]
    assert reload("empty", []) == []
    assert reload("last", [play()] * 3) == [3, 4, 5]


@pytest.mark.parametrize(
    ("plays", "message"),
    [
        ([], "staging_events has 0 rows"),
        ([play(), play(ts=None), play(sessionid=None)], "songplays.playid has 2 nulls"),
    ],
)
def test_strict_quality_suite_reports_first_failure(spark, tmp_path, plays, message):
    data_dir = write_data_folder(tmp_path, app_events=plays, song_catalog=[song()])
    with pytest.raises(QualityError, match=message):
        quality_suite(spark, data_dir, strict=True)


def test_strict_quality_suite_passes_on_valid_data(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, app_events=[play()], song_catalog=[song()])
    assert [
        row.passed for row in quality_suite(spark, data_dir, strict=True).collect()
    ] == [True] * 26
