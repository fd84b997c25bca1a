"""Deduplicate lines across documents, such as menus and licence notices.

Every line hash is checked against a Bloom filter of seen hashes, and repeats are added to a second,
duplicate filter. The first filter scales with the corpus, so it is split into task-local shards.
The second contains only repeats and prefilters the lines: only candidate duplicates are shuffled as
text, to verify them exactly and to choose the document that keeps each one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import splitmix64
from playmart.llm.bloom import BlockedBloomFilter, bloom_filtered_join
from playmart.llm.documents import (
    ASCII_WHITESPACE,
    ROW_KEY,
    pack_with_row_key,
    lower_ascii,
    null_to_empty,
    unpack_rows,
)
from playmart.operators.joins import adaptive_join
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialise, materialise_with_metrics

MIN_KEY_CHARS = 10

_LINES_PER_SHARD = 32_000_000
_HASHES_PER_WORD = 4
_BITS_PER_HASH = 6


def drop_repeated_lines(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` and `n_dropped`.

    Lines are split on LF. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least `min_key_chars` code points, the document with the smallest
    `doc_id` keeps all its occurrences and the other documents drop theirs.

    A null or empty text counts as one empty line and is returned unchanged. Rows that share an id
    are treated as one document and are not deduplicated against each other. Rows with a null id
    pass through unchanged and do not affect other rows.
    """
    candidates = materialise(
        _find_candidate_duplicates(_explode_keyed_lines(docs, min_key_chars))
    )
    canonical_docs = candidates.groupBy("key").agg(F.min("doc_key").alias("keeper"))
    lines_to_drop = (
        adaptive_join(candidates, canonical_docs, ["key"])
        .filter("doc_key != keeper")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line_no").alias("dropped"))
    )

    joined = bloom_filtered_join(
        pack_with_row_key(docs), lines_to_drop, ROW_KEY, "left"
    )
    joined = joined.withColumn("lines", F.split(null_to_empty("row.text"), "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    is_unchanged = F.col("dropped").isNull()
    return unpack_rows(
        joined,
        text=F.when(is_unchanged, F.col("row.text")).otherwise(deduplicated_text),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.when(is_unchanged, 0).otherwise(F.size("dropped")).cast("bigint"),
    )


class InMemoryBloomFilter:
    """An in-memory Bloom filter in which each hash sets a few bits of a single 64-bit word."""

    def __init__(self, capacity: int) -> None:
        self._words = np.zeros(capacity // _HASHES_PER_WORD + 1, np.uint64)

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Add distinct hashes and return a mask of those that may already have been present."""
        mixed_hashes = splitmix64(hashes)
        word_indices = mixed_hashes % len(self._words)
        pattern = splitmix64(mixed_hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for bit in range(_BITS_PER_HASH):
            masks |= np.uint64(1) << ((pattern >> (6 * bit)) & 63)
        seen = self._words[word_indices] & masks == masks
        np.bitwise_or.at(self._words, word_indices, masks)
        return seen


def _explode_keyed_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    stripped = F.btrim(F.col("line"), F.lit(ASCII_WHITESPACE))
    return (
        pack_with_row_key(docs.filter(F.col("doc_id").isNotNull()))
        .select(
            *ROW_KEY, F.posexplode(F.split("row.text", "\n")).alias("line_no", "line")
        )
        .filter(F.length(F.left(stripped, F.lit(min_key_chars))) == min_key_chars)
        .select(*ROW_KEY, "line_no", lower_ascii(stripped).alias("key"))
    )


def _find_candidate_duplicates(lines: DataFrame) -> DataFrame:
    """Return every line whose key occurs in multiple documents, plus some false positives."""
    key_hash = F.xxhash64("key")
    line_hashes, metrics = materialise_with_metrics(
        lines.withColumn("hash", key_hash).drop("key"), lines=F.count("*")
    )
    duplicate_filter = _build_duplicate_filter(line_hashes, metrics["lines"])
    if duplicate_filter.fits_broadcast:
        return duplicate_filter.possible_hits(lines, key_hash)

    # The filter is too large to broadcast, so shuffle the hashes to it instead of the full lines.
    candidate_hashes = duplicate_filter.possible_hits(line_hashes, F.col("hash"))
    return adaptive_join(lines, candidate_hashes, [*ROW_KEY, "line_no"], "left_semi")


def _build_duplicate_filter(line_hashes: DataFrame, n_lines: int) -> BlockedBloomFilter:
    n_shards = max(
        get_shuffle_partitions(line_hashes.sparkSession),
        math.ceil(n_lines / _LINES_PER_SHARD),
    )
    repeated_hashes = (
        line_hashes.select("hash", "doc_key")
        .mapInArrow(_deduplicate_batch_hashes, "hash bigint, shared boolean")
        .repartition(n_shards, "hash")
        .mapInArrow(
            partial(_find_repeated_hashes, capacity=n_lines // n_shards), "hash bigint"
        )
    )
    distinct_hashes, metrics = materialise_with_metrics(
        repeated_hashes.distinct(), hashes=F.count("*")
    )
    return BlockedBloomFilter(distinct_hashes, F.col("hash"), metrics["hashes"])


def _deduplicate_batch_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate hashes within each batch so that a very common line does not skew its shard."""
    for batch in batches:
        groups = pa.table(batch).group_by("hash", use_threads=False)
        key_ranges = groups.aggregate([("doc_key", "min"), ("doc_key", "max")])
        is_shared = (
            key_ranges["doc_key_min"].to_numpy() != key_ranges["doc_key_max"].to_numpy()
        )
        yield pa.record_batch(
            {"hash": key_ranges["hash"].to_numpy(), "shared": is_shared}
        )


def _find_repeated_hashes(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    seen_filter = InMemoryBloomFilter(capacity)
    for batch in batches:
        hashes, inverse = np.unique(batch["hash"].to_numpy(), return_inverse=True)
        counts = np.bincount(
            inverse, 1 + batch["shared"].to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch({"hash": hashes[seen_filter.add(hashes) | (counts > 1)]})
