"""Tests for loading the fact table when the catalogue is too large to broadcast."""

from playmart import schemas
from playmart.functions.calendar import DAY_MS
from playmart.star.loading import reload_fact
from playmart.star.matching import SongIndex
from playmart.star.profiles import MAIN
from tests.comparing import to_multiset
from tests.rows import SUNDAY_MS, make_catalog_df, events, play, song


def test_reload_shuffles_plays_once_and_assigns_same_keys(spark, warehouse, shuffles):
    timestamps = [None, -5, *(SUNDAY_MS + day * DAY_MS for day in range(12))]
    titles = ["North", "North", "Echo", "Unlisted", None]
    events_df = events(
        spark, [play(ts=ts, song=title) for ts in timestamps for title in titles]
    )
    songs = [
        song(),
        song(),
        song(song_id="SO0"),
        song(song_id=None),
        song(title="Echo"),
    ]
    catalog_df = make_catalog_df(spark, [*songs, song(title=None)])

    table = warehouse.table(schemas.SONGPLAYS)
    result = reload_fact(table, MAIN, events_df, catalog_df)

    assert sum("user_agent" in columns for columns in shuffles()) == 1
    assert (result.built_rows, result.violating_rows) == (11 * len(timestamps), 11)
    expected_df = MAIN.assign_keys(MAIN.play_rows(events_df, catalog_df), 0)
    assert to_multiset(table.read_folders(result.folders)) == to_multiset(expected_df)


def test_reusing_duplicate_song_index_assigns_same_keys(spark, written, no_broadcasts):
    plays = [play(ts=SUNDAY_MS + day * DAY_MS) for day in range(12)]
    events_df = events(spark, [*plays, play(song=None), play(ts=None)])
    catalog_df = make_catalog_df(
        spark, [song(), song(), song(song_id=None), song(title=None)]
    )

    fact_df = MAIN.fact(
        events_df, catalog_df, repeats=SongIndex.of_repeats(catalog_df, MAIN.rule)
    )

    assert len(written) == 1
    assert to_multiset(fact_df) == to_multiset(MAIN.fact(events_df, catalog_df))
