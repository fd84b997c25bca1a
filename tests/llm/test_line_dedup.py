import numpy as np
import pytest

from playmart.llm import bloom, line_dedup
from playmart.llm.line_dedup import InMemoryBloomFilter, drop_repeated_lines
from tests.llm.plain import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = "\n".join(f"line number {number}" for number in range(40_000))

# Each case is (doc_id, input text, expected text, expected number of dropped lines).
CASES = [
    (
        -3,
        "Shared Notice\nshared notice\nnine char",
        "Shared Notice\nshared notice\nnine char",
        0,
    ),
    (
        2,
        " \tSHARED notice\r\nown words here\nnine char\n",
        "own words here\nnine char\n",
        1,
    ),
    (3, "shared notice\x0b\nshared notice", "", 2),
    (
        4,
        "shared  notice\n\u00a0shared notice",
        "shared  notice\n\u00a0shared notice",
        0,
    ),
    (5, "ÉÉÉÉÉÉÉÉÉÉ\nüüüüüüüüü", "ÉÉÉÉÉÉÉÉÉÉ\nüüüüüüüüü", 0),
    (6, "éééééééééé\nüüüüüüüüü\nÉÉÉÉÉÉÉÉÉÉ", "éééééééééé\nüüüüüüüüü", 1),
    (7, "a row that comes twice\nshared notice", "a row that comes twice", 1),
    (7, "a row that comes twice\nshared notice", "a row that comes twice", 1),
    (7, "shared notice\nsame id, other text", "same id, other text", 1),
    (8, None, None, 0),
    (9, "", "", 0),
    (None, "shared notice\nown words here", "shared notice\nown words here", 0),
    (10, LONG_TEXT, LONG_TEXT, 0),
    (11, f"first\n{LONG_TEXT}\nlast", "first\nlast", 40_000),
]


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_keeps_duplicate_lines_only_in_first_document(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BYTES", max_broadcast)
    docs_df = make_documents_df(spark, CASES).selectExpr(
        "*", "text AS original", "'old' AS n_lines"
    )
    rows = drop_repeated_lines(with_conflicting_columns(docs_df)).collect()
    actual = [(row.doc_id, row.original, row.text, row.n_dropped) for row in rows]
    assert sorted(actual, key=repr) == sorted(CASES, key=repr)
    assert all(row.n_lines == (row.original or "").count("\n") + 1 for row in rows)
    assert preserves_conflicting_columns(rows)


def test_deduplicates_long_document_in_linear_time(spark):
    unique_text = "\n".join(f"line number {number}" for number in range(300_000))
    docs_df = make_documents_df(
        spark, [(1, "a shared line"), (2, f"a shared line\n{unique_text}")]
    )
    assert drop_repeated_lines(docs_df).filter("doc_id = 2").first().text == unique_text


def test_candidate_duplicates_have_few_false_positives(spark):
    texts = [
        f"{generate_text(n, 8)}\n{generate_text(n + 3000, 8)}\nthe same footer everywhere"
        for n in range(3000)
    ]
    lines_df = line_dedup._explode_keyed_lines(
        make_documents_df(spark, enumerate(texts)), min_key_chars=10
    )
    assert 3000 <= line_dedup._find_candidate_duplicates(lines_df).count() < 3100


def test_in_memory_bloom_filter_has_no_false_negatives():
    bloom_filter = InMemoryBloomFilter(capacity=20_000)
    assert not bloom_filter.add(np.arange(-10_000, 0)).any()
    assert bloom_filter.add(np.arange(10_000)).mean() < 0.01
    assert bloom_filter.add(np.arange(-10_000, 10_000)).all()


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []
