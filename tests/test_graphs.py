import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest

from playmart.graphs import artists, jobs, sql
from playmart.operators import crowds, holders
from playmart.operators.communities import find_communities
from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import count_shared_tokens
from playmart.operators.pagerank import pagerank
from playmart.operators.set_similarity import find_similar_sets
from tests import plain_graphs
from tests.comparing import to_multiset, run_sql
from tests.rows import make_df, play, write_data_folder

EDGES_SCHEMA = "src int, dst int, weight bigint"


def make_owner_tokens_df(spark, token_sets):
    rows = [
        (owner, token) for owner, tokens in enumerate(token_sets) for token in tokens
    ]
    return make_df(spark, "owner int, token int", rows)


def assert_valid_communities(rows, edges):
    """Assert that communities are connected and have the correct labels and sizes.

    Modularity may be at most 0.05 below that of sequential Louvain.
    """
    community = {node: label for node, _, label, _ in rows}
    strength = Counter()
    for a, b, weight in edges:
        strength.update({a: weight, b: weight})
    internal_edges = [(a, b) for a, b, _ in edges if community[a] == community[b]]
    sizes = Counter(community.values())
    assert community == plain_graphs.components(strength, internal_edges)
    assert sorted(rows) == sorted(
        (n, strength[n], c, sizes[c]) for n, c in community.items()
    )
    reference_modularity = plain_graphs.modularity(edges, plain_graphs.louvain(edges))
    assert plain_graphs.modularity(edges, community) >= reference_modularity - 0.05


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, leaf) for leaf in range(350, 500)
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    result_df = connected_components(
        make_df(spark, "node int", [(node,) for node in range(720)]),
        make_df(spark, "src int, dst int", edges),
    )
    expected = plain_graphs.components(range(720), edges)
    sizes = Counter(expected.values())
    assert to_multiset(result_df) == Counter(
        (node, component, sizes[component]) for node, component in expected.items()
    )


def test_pagerank_with_sinks_self_loops_closed_cycle_and_isolated_nodes(spark):
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 5), (2, 3, 1), (4, 4, 2), (4, 2, 1)]
    edges += [(node, node + 1, 1) for node in range(5, 12)]
    nodes_df = make_df(spark, "node int", [(node,) for node in range(15)])
    scores = dict(pagerank(nodes_df, make_df(spark, EDGES_SCHEMA, edges)).collect())
    assert scores == pytest.approx(plain_graphs.pagerank(range(15), edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_artist_pagerank_on_sample_data(spark, sample_data):
    transitions = list(to_multiset(run_sql(sql.ARTIST_TRANSITIONS, sample_data)))
    edges = [transition for transition in transitions if transition[1] is not None]
    expected = plain_graphs.pagerank({artist for artist, *_ in transitions}, edges)
    in_weights = Counter()
    for _, target, weight in edges:
        in_weights[target] += weight
    rows = jobs.artist_pagerank(spark, sample_data).collect()
    assert {row.artist: row.score for row in rows} == pytest.approx(expected, rel=1e-3)
    assert all(row.in_weight == in_weights[row.artist] for row in rows)


def test_communities_on_graphs_where_synchronous_updates_oscillate(spark):
    ring = [(node, (node + 1) % 30, 3) for node in range(30)]
    bipartite = [(a, b, 3) for a in range(40, 44) for b in range(44, 48)]
    star = [(50, leaf, 4) for leaf in range(51, 60)]
    edges = [*ring, *bipartite, *star, (70, 71, 3), (50, 0, 3)]
    assert_valid_communities(
        list(to_multiset(find_communities(make_df(spark, EDGES_SCHEMA, edges)))), edges
    )


def test_artist_communities_on_sample_data(spark, sample_data):
    edges = [
        row[:3]
        for row in to_multiset(run_sql(sql.SHARED_SESSIONS, sample_data))
        if row[0] < row[1]
    ]
    assert_valid_communities(
        list(to_multiset(jobs.artist_communities(spark, sample_data))), sorted(edges)
    )


def test_communities_do_not_depend_on_row_order_or_partitioning(spark):
    rng = random.Random(5)
    pairs = combinations(range(24), 2)
    edges = [
        (a, b, 3) for a, b in pairs if rng.random() < (0.7 if a // 8 == b // 8 else 0.1)
    ]
    expected = to_multiset(
        find_communities(make_df(spark, EDGES_SCHEMA, edges).coalesce(1))
    )
    assert (
        to_multiset(
            find_communities(
                make_df(spark, EDGES_SCHEMA, reversed(edges)).repartition(5)
            )
        )
        == expected
    )


@pytest.mark.parametrize("common_from", [1, 12, 1000])
def test_shared_token_counts_match_brute_force_with_token_common_to_all_owners(
    spark, monkeypatch, common_from
):
    monkeypatch.setattr(holders, "TILE", 5)
    rng = random.Random(6)
    token_sets = [
        {0, *(int(rng.paretovariate(0.5)) for _ in range(rng.randrange(14)))}
        for _ in range(70)
    ]
    pair_counts = {
        (a, b, len(token_sets[a] & token_sets[b]))
        for a, b in combinations(range(len(token_sets)), 2)
    }
    result_df = count_shared_tokens(
        make_owner_tokens_df(spark, token_sets), 3, common_from
    )
    assert to_multiset(result_df) == Counter(
        pair for pair in pair_counts if pair[2] >= 3
    )


def test_two_hot_tokens_do_not_cause_pair_explosion(spark):
    """Enumerating all pairs of the 200,000 owners of either hot token would take hours."""
    hot_tokens_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(1L, 2L)) AS token"
    )
    owner_tokens_df = hot_tokens_df.union(
        make_df(spark, "owner bigint, token bigint", [(5, 3), (9, 3)])
    )
    assert to_multiset(count_shared_tokens(owner_tokens_df, 3)) == {(5, 9, 3): 1}


@pytest.mark.parametrize(
    ("threshold", "smallest"), [(Fraction(1, 2), 10), (Fraction(1, 3), 1)]
)
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold, smallest):
    monkeypatch.setattr(holders, "TILE", 9)
    rng = random.Random(7)
    vocab_sizes = [rng.choice([3, 20, 30, 90]) for _ in range(150)]
    token_sets = [
        set(rng.sample(range(vocab_size), rng.randint(1, vocab_size)))
        for vocab_size in vocab_sizes
    ]
    expected = Counter()
    for (a, x), (b, y) in combinations(enumerate(token_sets), 2):
        if (
            min(len(x), len(y)) >= smallest
            and Fraction(len(x & y), len(x | y)) >= threshold
        ):
            expected[a, b, len(x & y), round(len(x & y) / len(x | y), 9)] += 1
    assert expected
    assert (
        to_multiset(
            find_similar_sets(
                make_owner_tokens_df(spark, token_sets), threshold, smallest
            )
        )
        == expected
    )


def test_clique_compression_preserves_related_artists_and_community_quality(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowds, "SMALLEST_CROWD", 5)
    monkeypatch.setattr(
        artists, "find_shared", partial(crowds.find_shared, common_from=15)
    )
    rng = random.Random(8)
    hot_sessions_by_artist = [(0, 1, 2)] * 20 + [(0, 1, 2, 3)] * 15 + [(3, 4, 5)] * 15
    hot_sessions_by_artist += [
        rng.sample(range(6), rng.randrange(7)) for _ in range(20)
    ]
    artist_sessions = [
        (artist, session)
        for artist, session_ids in enumerate(hot_sessions_by_artist)
        for session in session_ids
    ]
    artist_sessions += [
        (artist, session)
        for session in range(10, 70)
        for artist in rng.sample(range(70), 5)
    ]
    plays = [
        play(artist=f"{artist * 37 % 71}", sessionid=session)
        for artist, session in artist_sessions
    ]
    data_dir = write_data_folder(tmp_path, app_events=plays)

    assert to_multiset(jobs.related_artists(spark, data_dir)) == to_multiset(
        run_sql(sql.RELATED_ARTISTS, data_dir)
    )
    edges = [
        row[:3]
        for row in to_multiset(run_sql(sql.SHARED_SESSIONS, data_dir))
        if row[0] < row[1]
    ]
    assert_valid_communities(
        list(to_multiset(jobs.artist_communities(spark, data_dir))), sorted(edges)
    )


def get_validated_community_sizes(spark, output_dir, sessions):
    """Detect communities in synthetic sessions, validate them and return their sorted sizes."""
    plays = [
        play(artist=f"{a:03}", sessionid=n)
        for n, session in enumerate(sessions)
        for a in session
    ]
    data_dir = write_data_folder(output_dir, app_events=plays)
    rows = list(to_multiset(jobs.artist_communities(spark, data_dir)))
    pair_counts = Counter(
        pair for session in sessions for pair in combinations(session, 2)
    )
    assert_valid_communities(
        rows, [(f"{a:03}", f"{b:03}", n) for (a, b), n in pair_counts.items() if n >= 3]
    )
    return sorted(Counter(community for _, _, community, _ in rows).values())


def test_genres_sharing_three_hot_sessions_remain_separate_communities(spark, tmp_path):
    genres = [range(start, start + 30) for start in range(0, 300, 30)]
    assert (
        get_validated_community_sizes(spark, tmp_path, genres * 30 + [range(300)] * 3)
        == [30] * 10
    )


def test_cliques_with_weak_substructure_form_one_community_each(spark, tmp_path):
    pairs = [range(start, start + 2) for start in range(0, 596, 2)]
    hot_sessions = [range(300), range(300, 600)] * 3
    assert get_validated_community_sizes(
        spark, tmp_path, pairs + hot_sessions + [(700, 701)] * 3
    ) == [2, 300, 300]
