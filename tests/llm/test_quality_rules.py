import random
from collections import Counter

import numpy as np
import pytest

from playmart.llm.quality_rules import (
    STATISTIC_COLUMNS,
    fit_beta_prior,
    evaluate_document_quality,
    compute_text_statistics,
)
from tests.llm.plain import (
    make_documents_df,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "a b c\na b c\na b c \n",
        "é\u00a0😀 #<>",
    ]
    texts += [
        "".join(rng.choices("aab# \t\n\r", k=rng.randint(1, 200))) for _ in range(300)
    ]
    texts += [generate_text(1, 150_000), "to and fro " * 30_000]
    rows = compute_text_statistics(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    ).collect()
    actual = {
        row.doc_id: tuple(row[name] for name in STATISTIC_COLUMNS) for row in rows
    }
    assert actual == dict(
        enumerate(map(compute_text_stats, texts))
    ) and preserves_conflicting_columns(rows)


def test_rejects_host_only_with_sufficient_evidence(spark):
    passing_text = generate_text(1, 60)
    failing_text = "too short"
    texts_by_host = {
        f"typical{n}": [failing_text] * (n % 9) + [passing_text] * 40 for n in range(40)
    }
    texts_by_host |= {
        "spam": [failing_text] * 300 + [passing_text] * 100,
        "unlucky": [failing_text] * 3 + [passing_text],
        None: [None] * 90 + [passing_text],
    }
    docs_df = make_df(
        spark,
        [(None, text, host) for host, texts in texts_by_host.items() for text in texts],
        DOCUMENTS_SCHEMA,
    )
    rows = evaluate_document_quality(
        with_conflicting_columns(docs_df).selectExpr("*", "1 AS host")
    ).collect()

    assert len(rows) == sum(map(len, texts_by_host.values()))
    assert not any(row.kept for row in rows if row.base_failed)
    assert {row.host for row in rows if not row.base_failed and not row.kept} == {
        "spam"
    }
    failure_rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        failure_rates["unlucky"] < 0.5 < 0.7 < failure_rates["spam"] < 0.75
        and failure_rates[None] is None
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = "a b c d e f g h i j k l m n o "
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        2 * repeated_phrase + generate_text(2, 30),
        2 * repeated_phrase + generate_text(2, 29),
    ]
    docs_df = make_df(
        spark, [(n, text, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    assert [
        row.kept for row in sorted(evaluate_document_quality(docs_df).collect())
    ] == [False, True, True, False]


def test_fit_beta_prior_recovers_distribution_parameters():
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 200, 50_000)
    failure_rates = (
        rng.binomial(host_sizes, rng.beta(3, 12, len(host_sizes))) / host_sizes
    )
    assert fit_beta_prior(
        failure_rates.mean(), failure_rates.var(), (1 / host_sizes).mean()
    ) == pytest.approx((3, 12), rel=0.1)


def test_handles_empty_input(spark):
    assert (
        evaluate_document_quality(make_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
    )
