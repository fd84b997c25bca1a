"""Tests for detecting orphan keys without shuffling every play for the catalog join."""

import pytest

from playmart.quality.jobs import orphan_fact_keys
from playmart.star import matching
from playmart.star.facts import logged_plays
from playmart.star.matching import EXACT, SongIndex
from tests.comparing import to_multiset
from tests.plan_rules import get_physical_plan, get_shuffled_columns
from tests.rows import make_catalog_df, events, play, song, write_data_folder

EXPECTED = {
    ("users", "1", 10, 3): 1,
    ("users", "3", 1, None): 1,
    ("songs", "SO1", 6, 5): 1,
    ("songs", "SO3", 1, None): 1,
    ("artists", "AR1", 9, 5): 1,
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write a dataset where "North" matches four catalog rows and most songs have no plays."""
    north_songs = [
        song(),
        song(),
        song(song_id="SO2", artist_id="AR2"),
        song(song_id=None),
    ]
    other_songs = [
        song(title="Echo", song_id="SO3", artist_id=None),
        song(title=None, song_id="SO4"),
    ]
    unplayed_songs = [song(title=f"Take {n}", song_id=f"SO-{n}") for n in range(5000)]
    plays = [play(ts=7), play(ts=7), play(ts=3, song=None), play(ts=None, length=201)]
    plays += [play(userid=2, ts=5), play(userid=3, ts=None, song="Echo")]
    ignored_events = [
        play(userid=None, ts=1),
        play(userid=0, ts=1),
        play(page="Home", ts=1),
        {},
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("orphans"),
        app_events=plays + ignored_events,
        song_catalog=north_songs + other_songs + unplayed_songs,
        prior_users=[{"userid": 2}, {"userid": 2}, {}],
        prior_songs=[{"songid": "SO2"}, {}],
        prior_artists=[{"artistid": "AR2"}],
    )


def test_large_catalog_with_few_duplicates_avoids_shuffling_plays(
    spark, data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    orphans_df = orphan_fact_keys(spark, data)
    assert not any(
        {"userid", "match_title"} <= columns
        for columns in get_shuffled_columns(orphans_df)
    )
    assert to_multiset(orphans_df) == EXPECTED


@pytest.mark.parametrize("lots", [1, 1000])
def test_semi_join_prefilters_plays_and_tolerates_bucket_collisions(
    spark, data, no_broadcasts, monkeypatch, lots
):
    monkeypatch.setattr(matching, "_LOTS", lots)
    orphans_df = orphan_fact_keys(spark, data)
    assert "LeftSemi, BuildRight" in get_physical_plan(orphans_df)
    assert to_multiset(orphans_df) == EXPECTED


def test_candidates_exclude_plays_of_songs_not_in_catalog(spark):
    plays_df = logged_plays(
        events(spark, [play(), play(), play(song="Echo"), play(song=None)])
    )
    candidates_df = SongIndex.of(
        make_catalog_df(spark, [song(), song()]), EXACT
    ).candidates(plays_df)
    assert to_multiset(candidates_df) == to_multiset(plays_df.filter("song = 'North'"))


def test_empty_tables_have_no_orphans(spark, empty_data, no_broadcasts):
    assert not to_multiset(orphan_fact_keys(spark, empty_data))
