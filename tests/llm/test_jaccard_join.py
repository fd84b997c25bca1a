from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import linking
from playmart.llm.chosen_path import ChosenPath, find_candidate_groups
from playmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from playmart.llm.shingles import Shingles
from tests.llm import plain
from tests.llm.plain import (
    make_documents_df,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)


def test_jaccard_similarities_are_exact():
    base_text = generate_text(1, 6000)
    texts = [
        "",
        " ",
        "a",
        "a\0",
        "a b c d e",
        "a\tb\nc  d e f",
        "b a c d e",
        "a " * 99,
        "é" * 9999,
    ]
    texts += [base_text, replace_random_words(base_text, 1, 100), base_text[:9000]]
    similarities = Shingles.of(pa.array(texts), 5).similarities(
        slice(None), slice(None)
    )
    shingle_sets = list(map(plain.get_shingles, texts))
    assert similarities.tolist() == [
        [len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets
    ]


def test_higher_recall_requires_more_runs():
    assert (
        1
        == ChosenPath(threshold=1).runs
        < ChosenPath(recall=0.9).runs
        < ChosenPath().runs
        < 40
    )


@pytest.mark.parametrize("recall", [0.8, 0.995])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    full_texts = [generate_text(pair_id, 54) for pair_id in range(1000)]
    texts = full_texts + [text.rsplit(" ", 10)[0] for text in full_texts]
    sketches = map(np.ndarray.tobytes, Shingles.of(pa.array(texts), 5).sketches())
    sketches_df = make_df(spark, enumerate(sketches), "doc_id bigint, sketch binary")
    groups = defaultdict(set)
    for row in find_candidate_groups(sketches_df, ChosenPath(recall=recall)).collect():
        groups[row.group].add(row.doc_id % 1000)
    assert (
        all(len(pair_ids) == 1 for pair_ids in groups.values())
        and len(groups) >= recall * 1000
    )


def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "_BLOCK_SETS", 40)
    base_text = generate_text(1, 120)
    template = generate_text(2, 60)
    long_text = generate_text(4, 60_000)
    chain_words = generate_text(3, 500).split()
    texts = [replace_random_words(base_text, n, n % 4) for n in range(300)]
    texts += [f"{template} {generate_text(-n, 4 + n % 40)}" for n in range(10, 210)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 8)]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        long_text,
        replace_random_words(long_text, 1, 500),
        base_text.upper(),
    ]
    texts_by_id = {(n * 7919) % 1009 - 500: text for n, text in enumerate(texts)}

    docs_df = with_conflicting_columns(make_documents_df(spark, texts_by_id.items()))
    search_config = ChosenPath(recall=0.9999, small_bucket=8, task_bucket=100)
    rows = cluster_near_duplicates(docs_df, search_config).collect()
    assert {row.doc_id: row[1:] for row in rows} == plain.compute_similarity_clusters(
        texts_by_id
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(self, tile):
        raise AssertionError(f"{len(tile)} texts were compared")

    monkeypatch.setattr(linking.SimilarityVerifier, "link_tile", fail_if_called)
    base_text = generate_text(1, 120)
    docs_df = make_documents_df(
        spark, [(n, replace_random_words(base_text, n, 1)) for n in range(5000)]
    )
    assert cluster_near_duplicates(docs_df).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 4999, 5000)]


def test_keeps_one_row_per_cluster(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    expected_rows = [(1, a), (4, b), (5, c), (6, None), (None, a), (None, a)]
    duplicate_rows = [
        (2, a),
        (3, replace_random_words(a, 1, 1)),
        (3, replace_random_words(a, 1, 1)),
        (4, b),
        (7, ""),
    ]
    actual_rows = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, duplicate_rows + expected_rows)
        )
    ).collect()
    assert sorted(
        [row[:2] for row in actual_rows], key=repr
    ) == expected_rows and preserves_conflicting_columns(actual_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
