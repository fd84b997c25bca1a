import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.arrays import sliding_uint64_view
from playmart.llm.suffix_buckets import (
    TextChunks,
    Splitters,
    pack_suffixes,
    find_repeated_spans_in_bucket,
)
from playmart.llm.suffix_dedup import SAMPLES_PER_BUCKET, remove_repeated_spans
from playmart.llm.suffixes import multikey_quicksort
from tests.llm.plain import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    without_repeats,
)


def make_excerpt_batch(rows) -> pa.RecordBatch:
    types = {
        "doc_key": pa.int64(),
        "text_key": pa.int32(),
        "start": pa.int32(),
        "text": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


def deal(
    texts: list[str], window: int, n_samples: int, samples_per_bucket: int, seed: int
):
    """Return the splitters and packed suffixes for `texts`, simulating tasks with 50-row batches."""
    encoded = [text.encode() for text in texts]
    starts = [
        (doc, offset)
        for doc, data in enumerate(encoded)
        for offset in range(len(data) - window + 1)
    ]
    sampled_starts = random.Random(seed).sample(starts, min(n_samples, len(starts)))
    sample_batch = make_excerpt_batch(
        [
            (doc, 0, offset, encoded[doc][offset : offset + window])
            for doc, offset in sampled_starts
        ]
    )
    splitters = Splitters.choose(
        TextChunks.of(sample_batch), window, samples_per_bucket
    )
    corpus = pa.table(
        make_excerpt_batch([(doc, 0, 0, data) for doc, data in enumerate(encoded)])
    )
    return splitters, pa.Table.from_batches(
        pack_suffixes(corpus.to_batches(50), splitters)
    )


def test_multikey_quicksort_matches_builtin_sort():
    data = bytes(
        random.Random(1).choices(
            b"\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x01\xff", k=2000
        )
    )
    strings = [data[offset : offset + 21] for offset in range(1980)]
    ranks = multikey_quicksort(
        sliding_uint64_view(np.frombuffer(data, np.uint8)), np.arange(1980), 21
    )
    assert ranks.tolist() == list(map(sorted(strings).index, strings))


@pytest.mark.parametrize("seed", range(40))
def test_finds_all_repeated_spans_regardless_of_bucket_boundaries(seed):
    rng = random.Random(seed)
    window = rng.choice([8, 12, 30, 200])
    alphabet = rng.choice(["a\0", "abcdefgé "])
    fragments = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 2 * window))) for _ in range(25)
    ]
    fragments += ["a" * (window - 1), "abc" * window]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(60)]
    splitters, packed_suffixes = deal(
        texts, window, rng.choice([0, 10, 150]), rng.choice([1, 5]), seed
    )

    removed_offsets = [set() for _ in texts]
    for bucket in set(packed_suffixes["bucket"].to_pylist()):
        bucket_rows = packed_suffixes.filter(
            packed_suffixes["bucket"].to_numpy() == bucket
        )
        for span in find_repeated_spans_in_bucket(bucket_rows, splitters).to_pylist():
            removed_offsets[span["doc_key"]].update(range(span["start"], span["end"]))
    expected = without_repeats(texts, window)
    assert removed_offsets == [
        {offset for span in spans for offset in range(*span)} for _, spans in expected
    ]


def test_duplicates_and_common_passages_do_not_skew_buckets():
    passage = generate_text("passage", 45)
    duplicate_text = generate_text("copied", 80)
    texts = [
        (
            duplicate_text
            if n % 3 == 0
            else f"{generate_text(n, 15)} {passage} {generate_text(n + 3000, 15)}"
        )
        for n in range(3000)
    ]
    _, packed_suffixes = deal(
        texts, 200, 100 * SAMPLES_PER_BUCKET, SAMPLES_PER_BUCKET, seed=1
    )
    bucket_bytes = np.bincount(packed_suffixes["bucket"], packed_suffixes["n_bytes"])
    corpus_bytes = sum(len(text.encode()) for text in texts)
    assert (
        bucket_bytes.sum() < 12 * corpus_bytes
        and bucket_bytes.max() < corpus_bytes / 10
    )


def test_removes_exactly_the_repeated_bytes_from_edge_case_documents(spark):
    passage = generate_text(0, 60).encode()[:300].decode(errors="ignore")
    long_text = generate_text(1, 40_000)
    ascii_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = [
        (1, f"é{passage}é"),
        (2, f"{generate_text(2, 50)} ©{passage}è {generate_text(3, 50)}"),
        (3, f"<{ascii_text[:200]}|{ascii_text[200:]}>"),
        (4, ascii_text),
        (5, f"({ascii_text[:199]})"),
        (6, "x" * 200),
        (7, "y" * 201),
        (8, "z" * 150_000),
        (9, long_text + long_text[65_400:65_700]),
        (10, None),
        (11, ""),
        (12, generate_text(4, 60)),
        (12, generate_text(4, 60)),
        (12, generate_text(5, 60)),
        (None, generate_text(6, 60) + passage),
        (None, generate_text(7, 60)),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "text AS original", "0 AS kept_bytes"
    )
    actual = remove_repeated_spans(
        with_conflicting_columns(docs_df), bucket_suffixes=50_000
    ).collect()

    texts = [text for _, text in rows]
    expected = dict(zip(texts, without_repeats(texts, 200)))
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (row.kept_bytes, list(map(tuple, row.removed_spans))) == expected[
            row.original
        ]
        assert row.text == (row.original and row.kept_bytes.decode(errors="replace"))
    assert [len(expected[text][1]) for text in texts[:7]] == [1, 1, 2, 1, 0, 0, 1]


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_corpus_without_a_full_window_is_unchanged(spark, rows):
    result_df = remove_repeated_spans(make_documents_df(spark, rows))
    assert sorted(result_df.select("doc_id", "text").collect()) == rows
