import random

import pytest

from playmart.llm import alignment, decontamination
from playmart.llm.alignment import PassageIndex
from playmart.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    mark_contaminated,
)
from playmart.llm.folding import FoldedTexts, build_folding_table
from tests.llm.plain import (
    make_documents_df,
    substring_edit_distance,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def add_typos(text: str, rng: random.Random, n_edits: int) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        offset = rng.randrange(len(text))
        n_deleted, inserted = rng.choice([(0, "q"), (1, ""), (1, "q")])
        text = text[:offset] + inserted + text[offset + n_deleted :]
    return text


@pytest.mark.parametrize("seed", range(12))
def test_filtered_banded_search_matches_full_alignment(seed, monkeypatch):
    monkeypatch.setattr(alignment, "_HITS_AT_ONCE", 50)
    monkeypatch.setattr(alignment, "_CHARS_AT_ONCE", 170)
    rng = random.Random(seed)

    def generate_letters(n: int) -> str:
        return "".join(rng.choices("ab" if seed % 2 else "abcdefé", k=n))

    passages = [generate_letters(length) for length in (8, 30, 41, 80)]
    texts = [
        generate_letters(rng.choice([0, 1, 25]))
        + edited[start:]
        + generate_letters(rng.choice([0, 20]))
        for passage in passages
        for edited in [
            add_typos(passage, rng, rng.randint(0, len(passage) // 7)) for _ in range(5)
        ]
        for start in (0, 3)
    ] + ["", passages[3][:40], passages[3][40:], passages[3][:-8], passages[3][:-9]]

    full_passages = [
        OverlapCriteria(quote_chars=80).passages(passage) for passage in passages
    ]
    index = PassageIndex.of(passages, full_passages)
    min_edits = {}
    for text_idx, passage_idx, edits, _ in index.search(
        FoldedTexts.of(texts, build_folding_table())
    ).tolist():
        min_edits[text_idx, passage_idx] = min(
            edits, min_edits.get((text_idx, passage_idx), edits)
        )
    assert min_edits == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, text)) <= len(passage) // 10
    }


@pytest.mark.parametrize("block_chars", [1000, 1_000_000])
def test_detects_exact_fuzzy_and_partial_matches(spark, block_chars):
    first_item = generate_text(1, 40)
    second_item = generate_text(2, 30)
    short_item = "a question of some forty characters, only"
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, short_item),
        (3, "yes"),
        (4, None),
        (5, ""),
    ]
    expected = {
        f"{generate_text(3, 20)} {first_item} {generate_text(4, 20)}": [1],
        first_item.upper().replace(" ", " ,\n"): [1],
        add_typos(second_item, random.Random(1), 12): [2],
        f"{first_item[70:190]} {second_item}": [1, 2],
        f"{generate_text(5, 200_000)} {second_item}": [2],
        short_item: [None],
        f"yes {first_item[:60]} {generate_text(6, 50)} {second_item[-60:]}": [1, 2],
        f"yes {first_item[:40]} {generate_text(6, 50)} {second_item[-40:]}": [],
        " ".join(reversed(first_item.split())): [],
        "": [],
        None: [],
    }
    rows = [(doc_id, text) for text in expected for doc_id in (7, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    marked_rows = mark_contaminated(
        docs_df, benchmark_df, OverlapCriteria(block_chars=block_chars)
    ).collect()
    assert len(marked_rows) == len(rows) and preserves_conflicting_columns(marked_rows)
    for row in marked_rows:
        assert [leak.item_id for leak in row.leaks] == expected[row.text]
        assert row.contaminated == bool(row.leaks)


@pytest.mark.parametrize("seed", range(4))
def test_search_matches_brute_force_over_all_offsets(seed, monkeypatch):
    monkeypatch.setattr(alignment, "_HITS_AT_ONCE", 200)
    monkeypatch.setattr(alignment, "_CHARS_AT_ONCE", 170)
    monkeypatch.setattr(decontamination, "_PIECE_CHARS", 11)
    rng = random.Random(seed)
    criteria = OverlapCriteria()
    item = "".join(rng.choices("ab" if seed % 2 else "abcdefé", k=200))
    texts = [
        add_typos(
            item[rng.randrange(200 - size) :][:size], rng, rng.randint(2, size // 7)
        )
        for size in (47, 50, 55, 80, 80, 90)
    ]
    chunks = list(criteria.pieces(item))
    min_edits = {}
    index = PassageIndex.of(chunks, [criteria.passages(chunk) for chunk in chunks])
    for text, _, edits, _ in index.search(
        FoldedTexts.of(texts, build_folding_table())
    ).tolist():
        min_edits[text] = min(edits, min_edits.get(text, edits))

    passages = [
        item[i : i + size] for size in (50, 80) for i in range(len(item) - size + 1)
    ]
    for text_idx, text in enumerate(texts):
        match_distances = [
            n
            for passage in passages
            if (n := substring_edit_distance(passage, text)) <= len(passage) // 10
        ]
        assert min_edits.get(text_idx) == min(match_distances, default=None)


def test_detects_edited_excerpts_and_ten_word_quotes_at_every_offset(spark):
    item = generate_text(7, 40).replace(" ", "")
    words = [word[:3] for word in generate_text(8, 30).split()] + generate_text(
        9, 30
    ).split()
    # The eight edits are centred in each synthetic excerpt, so every shorter passage includes them.
    contaminated_texts = [
        f"{item[i : i + 36]}00000000{item[i + 44 : i + 80]}" for i in range(120)
    ]
    contaminated_texts += [" ".join(words[i : i + 10]) for i in range(len(words) - 9)]
    clean_texts = [f"{item[7:43]}000000000{item[52:87]}", " ".join(words[:9])]
    docs_df = make_documents_df(spark, enumerate(contaminated_texts + clean_texts))
    benchmark_df = make_df(spark, [(1, item), (2, " ".join(words))], ITEMS_SCHEMA)
    assert [
        row.text for row in sorted(drop_contaminated(docs_df, benchmark_df).collect())
    ] == clean_texts


def test_reports_leak_end_offset_and_drops_only_contaminated_rows(spark):
    item = "which of these rivers is the longest one"
    rows = [
        (1, "É -- Which of these rivers is the largest one?! More."),
        (2, "clean"),
        (2, "clean"),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_df(spark, [(9, item)], ITEMS_SCHEMA)
    leak = (
        mark_contaminated(docs_df, benchmark_df).filter("contaminated").first().leaks[0]
    )
    assert tuple(leak) == (9, 2, rows[0][1].index("?"))
    assert drop_contaminated(docs_df, benchmark_df).collect() == rows[1:]


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_df(spark, [], ITEMS_SCHEMA)
        ).collect()
        == rows
    )
