"""Tests for the data PageRank shuffles. See `test_graphs` for score correctness."""

import pytest

from playmart.analytics.sessions import build_play_sequence
from playmart.operators import pagerank
from tests import plain_graphs
from tests.comparing import to_multiset
from tests.plan_rules import get_shuffled_columns
from tests.rows import events, make_df, play


def test_pagerank_uses_numeric_ids_and_splits_hub_adjacency_lists(
    spark, monkeypatch, written
):
    monkeypatch.setattr(pagerank, "_LIST_EDGES", 4, raising=False)
    nodes = [f"Artist {number}" for number in range(30)]
    edges = [(nodes[0], node, weight) for weight, node in enumerate(nodes[1:], 1)]
    scores_df = pagerank.pagerank(
        make_df(spark, "node string", zip(nodes)),
        make_df(spark, "src string, dst string, weight bigint", edges),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        plain_graphs.pagerank(nodes, edges), rel=1e-3
    )
    assert {dict(df.dtypes)["src"] for df in written if "src" in df.columns} == {
        "bigint"
    }
    (adjacency_df,) = [df for df in written if "targets" in df.columns]
    assert 1 < max(len(row.targets) for row in adjacency_df.collect()) < 15


def test_unskewed_sessions_are_sequenced_with_one_shuffle(spark):
    sequence_df = build_play_sequence(
        events(spark, [play(song=title) for title in "bab"])
    )
    assert len(get_shuffled_columns(sequence_df)) == 1
    assert to_multiset(sequence_df.selectExpr("song", "next.song AS next")) == {
        ("a", "b"): 1,
        ("b", None): 1,
    }
