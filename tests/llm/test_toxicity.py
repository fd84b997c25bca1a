import random

import pyarrow as pa
import pytest

from playmart.llm import toxicity
from tests.llm.plain import (
    make_documents_df,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for insults.
TOXIC_WORDS = ["grobnak", "zwölch", "snarfle"]
VOCABULARY = generate_text(0, 300).split()


def text(seed: int, n_words: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n_words) + rng.choices(
        TOXIC_WORDS, k=is_toxic * (2 + n_words // 50)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(n, 20 + n % 200, n % 5 == 0)) for n in range(800)] + [
        (800, None),
        (None, "no id"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(800)] + [
        (800, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows + rows[:9]))
    return toxicity.train(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=600
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    lengths = [10, 100, 1000] * 20 + [100_000]
    rows = [
        (label, text(~n, n_words, label))
        for n, n_words in enumerate(lengths, 1000)
        for label in (0, 1)
    ]
    rows += [(1, text(-1, 50, True).upper().replace(" ", "! "))]
    rows += [(1, f"{text(-2, 20_000, False)} {' '.join(TOXIC_WORDS * 150)}")]
    scored_rows = (
        toxicity.add_toxicity_scores(make_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert all((score >= 0.5) == is_toxic for is_toxic, score in scored_rows)


def test_scores_do_not_depend_on_batching_or_chunking(model, monkeypatch):
    texts = pa.array([text(n, 10 * n, n % 2) for n in range(20)])
    expected = model.scores(texts)
    monkeypatch.setattr(toxicity, "_BYTES_AT_ONCE", 37)
    assert model.scores(texts) == expected


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = [(1, None), (2, ""), (None, "?!"), (3, "a"), (3, "a")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (4, text(1, 30, True))])
    )
    scores = {
        row.text: row.score
        for row in toxicity.add_toxicity_scores(docs_df, model).collect()
    }
    assert 0 < scores[None] == scores[""] == scores["?!"] < 0.5

    retained_rows = toxicity.drop_toxic(
        docs_df.selectExpr("*", "9 AS score"), model
    ).collect()
    assert [row[:2] for row in retained_rows] == clean_rows
    assert preserves_conflicting_columns(retained_rows) and {
        row.score for row in retained_rows
    } == {9}


@pytest.mark.parametrize(
    ("labels", "n_kept"),
    [([], 2), ([(1, 0)], 2), ([(1, 1), (2, 1)], 0), ([(1, 0), (2, 1)], 2)],
)
def test_degenerate_training_data_gives_uniform_scores(spark, labels, n_kept):
    docs_df = make_documents_df(spark, [(1, ""), (2, None)])
    model = toxicity.train(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs_df, model).count() == n_kept


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    model = toxicity.train(docs_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert toxicity.add_toxicity_scores(docs_df, model).collect() == []
