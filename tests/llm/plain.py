"""Brute-force reference implementations of the operators, and synthetic test data helpers."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from playmart.sources.frames import create_small_df

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "text_key",
    "key",
    "hash",
    "_key",
    "_block",
    "size",
    "rate",
    "a.b",
]


def make_df(spark, rows, ddl):
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return create_small_df(spark, [dict(zip(column_names, row)) for row in rows], ddl)


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed, n_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> frozenset:
    words = split_words((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def compute_similarity_clusters(texts: dict) -> dict:
    """Map each document ID to its cluster ID and degree at a Jaccard threshold of 0.8."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 5 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]

    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {doc_id: (cluster_ids[doc_id], degrees[doc_id]) for doc_id in shingle_sets}


def without_repeats(texts: list, window: int) -> list[tuple[bytes, list]]:
    """Remove all repeated byte windows and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(data) - window + 1) for data in encoded]
    counts = Counter(
        data[i : i + window]
        for data, starts in zip(encoded, window_starts)
        for i in starts
    )
    results = []
    for data, starts in zip(encoded, window_starts):
        removal_mask = bytearray(len(data))
        for i in starts:
            if counts[data[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                remaining_bytes,
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
            )
        )
    return results


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the edit distance from `pattern` to the closest substring of `text`."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)
