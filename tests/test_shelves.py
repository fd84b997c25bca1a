"""Tests for the recommender's shuffles. `test_models` covers its recommendations."""

from playmart.models import recommender
from tests.comparing import to_multiset
from tests.plan_rules import get_shuffled_columns
from tests.rows import make_df


def test_candidate_shuffles_exclude_song_names_and_skewed_users_are_split(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(recommender, "_PIECE_TRACKS", 3, raising=False)
    history = [
        (user, "a", f"{n:02}")
        for user, count in enumerate([20, 9, 1])
        for n in range(count)
    ]
    pools = recommender.CandidatePools(
        make_df(spark, "userid int, artist string, song string", history),
        make_df(spark, "artist string, genre string", [("a", "G")]),
        2,
    )
    affinity_df = make_df(
        spark, "userid int, shelf string, weight double", [(1, "a", 0.4), (1, "G", 0.6)]
    )
    candidates_df = pools.best_unheard(affinity_df).select("userid", "position", "song")
    assert not any(
        {"userid", "song"} <= columns for columns in get_shuffled_columns(candidates_df)
    )
    expected = [(1, 1, "09"), (1, 2, "10"), (2, 1, "01"), (2, 2, "02")]
    assert sorted(to_multiset(candidates_df).elements()) == expected
