"""Tests for shuffle behaviour in co-occurrence counting. See `test_graphs` for the resulting graphs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from playmart.graphs import jobs, sql
from playmart.operators import cooccurrence, holders
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import make_df, play, write_data_folder


def test_pairs_are_shuffled_as_arrays_and_hot_owners_keep_all_pairs(
    spark, monkeypatch, shuffles
):
    monkeypatch.setattr(cooccurrence, "_BUSY_OWNER", 15, raising=False)
    monkeypatch.setattr(holders, "TILE", 4)
    rng = random.Random(9)
    groups = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 10))) for _ in range(40)
    ]
    rows = [(owner, token) for token, owners in enumerate(groups) for owner in owners]
    result_df = cooccurrence.count_shared_tokens(
        make_df(spark, "owner string, token int", rows), 5
    )
    assert {"b", "partners", "piece"} in shuffles(result_df)
    pair_counts = Counter(pair for owners in groups for pair in combinations(owners, 2))
    assert to_multiset(result_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )


def test_related_artists_shuffles_pairs_as_arrays(spark, tmp_path, shuffles):
    rng = random.Random(10)
    plays = [
        play(artist=a, sessionid=n)
        for n in range(40)
        for a in rng.sample("abcdefghijklm", 6)
    ]
    data_dir = write_data_folder(tmp_path, app_events=plays)
    related_df = jobs.related_artists(spark, data_dir)
    assert {"b", "partners", "piece"} in shuffles(related_df)
    assert_matches_sql(related_df, sql.RELATED_ARTISTS, data_dir)


def test_artist_session_rows_are_shuffled_only_once(spark, tmp_path, shuffles):
    plays = [play(artist=artist, sessionid=n) for n in range(3) for artist in "abc"]
    related_df = jobs.related_artists(
        spark, write_data_folder(tmp_path, app_events=plays)
    )
    assert sum({"owner", "token"} <= columns for columns in shuffles(related_df)) == 1


def test_one_frequent_token_does_not_materialize_spurious_pairs(spark, written):
    cells = [(x, y) for x in range(11) for y in range(11)]
    # Any two cells of this grid share at most one row, column or diagonal.
    rows = [
        (11 * x + y, token)
        for x, y in cells
        for token in (x, 11 + y, 22 + (x + y) % 11)
    ]
    rows += [(owner, token) for owner in (0, 1) for token in (40, 41)]
    rows += [
        (owner, token) for owner in range(200, 220) for token in (40, owner, -owner)
    ]
    result_df = cooccurrence.count_shared_tokens(
        make_df(spark, "owner int, token int", rows), 3, 20
    )
    assert to_multiset(result_df) == {(0, 1, 3): 1}
    assert max(table.count() for table in written) <= len(rows)


@pytest.mark.parametrize("common_from", [9, 1000])
def test_top_k_pairs_match_brute_force_with_ties_broken_by_name(spark, common_from):
    rng = random.Random(11)
    token_sets = {
        name: set(rng.sample(range(12), rng.randint(1, 9)))
        for name in "aBcDéF🎵hIjＫlMnÖp"
    }
    expected = set()
    for source, source_tokens in token_sets.items():
        candidates = [
            other
            for other in token_sets
            if other != source and len(source_tokens & token_sets[other]) >= 2
        ]
        ranked = sorted(
            (
                -len(source_tokens & token_sets[c])
                / len(source_tokens | token_sets[c]),
                c,
            )
            for c in candidates
        )
        expected |= {
            (
                *sorted((source, c)),
                len(source_tokens & token_sets[c]),
                round(-neg_jaccard, 9),
            )
            for neg_jaccard, c in ranked[:3]
        }
    rows = [(owner, token) for owner, tokens in token_sets.items() for token in tokens]
    owner_tokens_df = make_df(spark, "owner string, token int", rows)
    assert to_multiset(
        cooccurrence.count_shared_tokens(owner_tokens_df, 2, common_from, closest=3)
    ) == Counter(expected)
