from collections import Counter

import pytest

from playmart.llm import mixing
from tests.comparing import to_multiset
from tests.llm.plain import (
    make_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHTS_SCHEMA = "source string, source_size bigint, weight double"


@pytest.mark.parametrize(
    ("sizes", "weights", "share", "targets"),
    [
        ([100, 100], [1, 2], 1.5, [100, 200]),
        ([10, 60, 130], [3, 2, 1], 1.5, [20, 120, 160]),
        ([10, 20], [1, 1], 5, [20, 40]),
        ([0, None, 50, 50, 100], [3, 1, 0, None, 1], 0.5, [0, 0, 0, 0, 100]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, sizes, weights, share, targets
):
    sources_df = make_df(spark, zip("abcde", sizes, weights), SOURCE_WEIGHTS_SCHEMA)
    plan_rows = sorted(mixing.plan_mix(sources_df, share, max_repeats=2).collect())
    assert [row.target for row in plan_rows] == pytest.approx(targets)


def test_assigns_weights_round_robin_by_code_point_with_nulls_last(spark):
    source_names = ["", "B", "a", "a10", "a2", "\uff5e", "😀", None]
    weighted_df = mixing.with_round_robin_weights(
        make_df(spark, zip(source_names[::-1]), "source string"), [3, 1, 2]
    )
    assert dict(weighted_df.collect()) == dict(zip(source_names, [3, 1, 2] * 3))


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    sources = ["hot", "hot", "hot", None, None, "small"]
    rows = [(n, "word " * (n % 7), sources[n % 6]) for n in range(12_000)]
    edge_case_rows = [
        (None, None, "small"),
        (-1, "", "small"),
        (-1, "", "small"),
        (-2, "w " * 1000, "small"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA)
    )
    weighted_df = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs_df, mixing.word_count()), [2, 9, 3]
    )
    plan_df = mixing.plan_mix(weighted_df, budget_share=1.2, max_repeats=2)
    mixed_rows = mixing.mix_documents(docs_df, plan_df).collect()

    copies_by_id = Counter(row.doc_id for row in mixed_rows)
    for plan_row in plan_df.collect():
        n_sampled_words = sum(
            len((row.text or "").split())
            for row in mixed_rows
            if row.source == plan_row.source
        )
        assert n_sampled_words == pytest.approx(plan_row.target, rel=0.03)
        copy_counts = {
            copies_by_id[doc_id]
            for doc_id, _, source_name in rows
            if source_name == plan_row.source
        }
        assert (
            copy_counts == {"hot": {0, 1}, None: {1, 2}, "small": {2}}[plan_row.source]
        )
    assert (copies_by_id[None], copies_by_id[-1], copies_by_id[-2]) == (
        2,
        4,
        2,
    ) and preserves_conflicting_columns(mixed_rows)
    assert to_multiset(
        mixing.mix_documents(docs_df.repartition(5), plan_df)
    ) == Counter(map(tuple, mixed_rows))
    assert to_multiset(mixing.mix_documents(docs_df, plan_df, seed=1)) != Counter(
        map(tuple, mixed_rows)
    )


def test_empty_plan_samples_no_documents(spark):
    docs_df = make_df(spark, [(1, "a text", "unplanned")], DOCUMENTS_SCHEMA)
    sizes_df = mixing.compute_source_sizes(docs_df.filter("false"), mixing.word_count())
    plan_df = mixing.plan_mix(mixing.with_round_robin_weights(sizes_df, [1]), 1.5, 2)
    assert mixing.mix_documents(docs_df, plan_df).collect() == []
