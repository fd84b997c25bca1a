"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The Chosen Path join then finds candidate groups,
which are verified by exact comparison of their texts (see `chosen_path` and `linking`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import split_text_batches
from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.chosen_path import ChosenPath, find_candidate_groups
from playmart.llm.documents import pack_with_row_key, null_to_empty, unpack_rows
from playmart.llm.linking import SimilarityVerifier, count_links, assign_primary_leaders
from playmart.llm.sharing import limit_arrow_batches
from playmart.llm.shingles import Shingles
from playmart.operators.components import connected_components
from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise

SHINGLE_WORDS = 5

_SKETCH_SCHEMA = (
    "doc_id bigint, text_key int, digest binary, n_shingles bigint, sketch binary"
)
_BYTES_AT_ONCE = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each `doc_id` with its cluster (`class_id`) and link count (`n_links`).

    Two documents are linked if the Jaccard similarity of their lowercased word shingles is at
    least `search.threshold`. `n_links` counts a document's neighbours, including exact duplicates,
    and `class_id` is the minimum id in its connected component.

    A text with too few words becomes a single shingle, so null, empty and blank texts are
    duplicates of one another. Rows that share an id are treated as one document, represented by
    one of their texts. Rows with a null id are excluded, and other columns are ignored.
    """
    return _assign_clusters(docs, search, shingle_words).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per cluster (see `cluster_near_duplicates`), plus all rows with a null id."""
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates = materialise(
        _assign_clusters(docs, search, shingle_words)
        .filter(~is_canonical | (F.col("n_rows") > 1))
        .select(
            F.col("doc_id").alias("doc_key"), "text_key", is_canonical.alias("stays")
        )
    )
    packed = pack_with_row_key(docs)
    deduplicated = bloom_filtered_join(
        packed, duplicates.select("doc_key"), ["doc_key"], "left_anti"
    )
    canonical_keys = duplicates.filter("stays").drop("stays")
    if not canonical_keys.isEmpty():
        canonical_rows = bloom_filtered_join(
            packed, canonical_keys, canonical_keys.columns, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_rows.dropDuplicates(["doc_key"])
        )
    return unpack_rows(deduplicated)


def _assign_clusters(
    docs: DataFrame, search: ChosenPath, shingle_words: int
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    texts = pack_with_row_key(docs.filter(F.col("doc_id").isNotNull())).select(
        F.col("doc_key").alias("doc_id"), "text_key", F.col("row.text").alias("text")
    )
    sketches = _lowercase_text(texts).mapInArrow(
        partial(_sketch_batches, shingle_words), _SKETCH_SCHEMA
    )
    unique_docs = materialise(
        _deduplicate_with_count(sketches, "doc_id", count_as="n_rows")
    )
    unique_sets = materialise(
        _deduplicate_with_count(unique_docs.drop("n_rows"), "digest", count_as="copies")
    )

    groups = find_candidate_groups(unique_sets, search)
    candidate_sets = unique_sets.drop("digest", "sketch").join(
        assign_primary_leaders(groups, search.small_bucket), "doc_id"
    )
    candidates = bloom_filtered_join(
        texts, candidate_sets, ["doc_id", "text_key"], "inner"
    )
    candidates = materialise(_lowercase_text(candidates.dropDuplicates(["doc_id"])))
    links = count_links(
        candidates, groups, SimilarityVerifier(search.threshold, shingle_words)
    )

    degrees = links.groupBy(F.col("doc_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(
        degrees, links.selectExpr("doc_id AS src", "root AS dst")
    )
    clusters = unique_sets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "digest",
        F.coalesce("component", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return adaptive_join(
        unique_docs.select("doc_id", "text_key", "n_rows", "digest"),
        clusters,
        ["digest"],
    )


def _lowercase_text(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.lower(null_to_empty("text")))


def _deduplicate_with_count(df: DataFrame, key: str, count_as: str) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name != key])
    deduplicated = df.groupBy(key).agg(
        F.min(values).alias("first"), F.count("*").alias(count_as)
    )
    return deduplicated.select(key, "first.*", count_as)


def _sketch_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BYTES_AT_ONCE):
        shingles = Shingles.of(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "digest": shingles.digests(),
                "n_shingles": np.diff(shingles.offsets),
                "sketch": [sketch.tobytes() for sketch in shingles.sketches()],
            }
        )
