"""Check that jobs with linear-size output stay fast when both sides of a join have hot keys.

Enumerating all row pairs for the hot keys below would take billions of steps, so any job that
does so times out and is cancelled.
"""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from playmart.graphs import jobs as graphs
from tests.rows import SUNDAY_MS, play, song, write_data_folder

HOT_KEY_ROWS = 60_000
TIMEOUT_SECONDS = 120

EXPECTED_ROWS = {
    "load_metrics": 15,
    "quality_suite": 26,
    # Duplicate play IDs and timestamps, one duplicate song ID, and three columns with nulls.
    "constraint_violations": 2 * HOT_KEY_ROWS + 1 + 3,
    "orphan_fact_keys": 2 * HOT_KEY_ROWS + 1,
    # Saturday, Sunday and plays with a null timestamp.
    "match_rate_by_day": 3,
    "join_fanout_audit": 1,
    "songplays_best_match": 2 * HOT_KEY_ROWS,
    "unplayed_songs": 1,
    "artist_identity_clusters": HOT_KEY_ROWS + 1,
    "duplicate_song_clusters": HOT_KEY_ROWS + 1,
    "overlapping_sessions": 1,
    "related_artists": 0,
    "learned_song_matcher": HOT_KEY_ROWS,
}


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory) -> str:
    """Write skewed data: one user plays a song with many IDs, and one session has many artists."""
    hot_song_plays = [
        play(ts=SUNDAY_MS + 1000 * n, sessionid=100 + n) for n in range(HOT_KEY_ROWS)
    ]
    hot_session_plays = [
        play(artist=f"Artist {n}", ts=None) for n in range(HOT_KEY_ROWS - 2)
    ]
    hot_session_plays += [
        play(artist="Bo", ts=SUNDAY_MS + 1000 * n) for n in (-1, HOT_KEY_ROWS)
    ]
    same_title_songs = [
        song(song_id=f"SO-{n}", artist_id=f"AR-{n}") for n in range(HOT_KEY_ROWS)
    ]
    same_id_songs = [song(title=f"Take {n}") for n in range(HOT_KEY_ROWS)]
    labels = [
        {
            "label_id": n,
            "song": f"Try {n}",
            "song_id": "SO1",
            "reviewed_on": date(2025, 2, 1),
        }
        for n in range(HOT_KEY_ROWS)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("hot"),
        app_events=hot_song_plays + hot_session_plays,
        song_catalog=same_title_songs + same_id_songs,
        match_labels=labels,
    )


def run_with_timeout(spark, job, data_dir):
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: job(spark, data_dir).toArrow())
        try:
            return future.result(timeout=TIMEOUT_SECONDS)
        finally:
            spark.sparkContext.cancelAllJobs()


def test_three_hot_sessions_with_identical_artists(spark, tmp_path):
    plays = [
        play(artist=f"{n:05}", sessionid=session)
        for n in range(HOT_KEY_ROWS)
        for session in range(3)
    ]
    data_dir = write_data_folder(tmp_path, app_events=plays)
    related = run_with_timeout(spark, graphs.related_artists, data_dir)
    assert (
        related.num_rows == 10 * HOT_KEY_ROWS
        and max(related["related_artist"].to_pylist()) == "00010"
    )
    assignments = (
        run_with_timeout(spark, graphs.artist_communities, data_dir)
        .drop_columns("artist")
        .to_pylist()
    )
    expected_row = {
        "strength": 3 * (HOT_KEY_ROWS - 1),
        "community": "00000",
        "community_size": HOT_KEY_ROWS,
    }
    assert assignments == [expected_row] * HOT_KEY_ROWS


def test_similar_listeners_when_every_song_is_a_hot_key(spark, tmp_path):
    rng = random.Random(1)
    songs_by_user = [rng.sample(range(150), 12) for _ in range(30_000)]
    for user in range(0, 1000, 2):
        songs_by_user[user + 1] = songs_by_user[user][:8] + rng.sample(
            sorted({*range(150)} - {*songs_by_user[user]}), 4
        )
    plays = [
        play(userid=user, song=str(n))
        for user, songs in enumerate(songs_by_user, 1)
        for n in songs
    ]
    pairs = run_with_timeout(
        spark, graphs.similar_listeners, write_data_folder(tmp_path, app_events=plays)
    )
    actual = [tuple(row.values()) for row in pairs.to_pylist()]
    assert all(
        n_shared == len({*songs_by_user[a - 1]} & {*songs_by_user[b - 1]}) >= 8
        for a, b, n_shared, _ in actual
    )
    assert (
        len({(user, user + 1, 8, 0.5) for user in range(1, 1000, 2)} & {*actual})
        >= 0.97 * 500
    )
