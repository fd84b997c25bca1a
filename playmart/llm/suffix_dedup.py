"""Exact substring deduplication: remove all long repeated passages using a suffix sort.

Suffixes are range-partitioned by their leading bytes, using splitters chosen from a sample. Each
bucket is sorted with multikey quicksort and checked for matches across its boundaries. Bytes are
marked for removal where suffixes match for a full window. Matching compares bytes, never hashes.

Suffixes are shuffled in runs that share their bytes (see `suffixes`), which reduces the
uncompressed shuffle size from two hundred times the text size to about three times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.documents import (
    ROW_KEY,
    pack_with_row_key,
    null_to_empty,
    unpack_rows,
)
from playmart.llm.sharing import BroadcastValue, limit_arrow_batches
from playmart.llm.suffix_buckets import (
    MAX_WINDOW,
    SUFFIX_BATCH_SCHEMA,
    SPAN_SCHEMA,
    TextChunks,
    Splitters,
    pack_suffixes,
    find_repeated_spans_in_bucket,
)
from playmart.session import get_shuffle_partitions
from playmart.sources.frames import create_small_df

WINDOW_BYTES = 200
SAMPLES_PER_BUCKET = 128


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_suffixes: int = 4_000_000,
    max_sample_size: int = 250_000,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never
    cross document boundaries. All occurrences are removed. Adds `removed_spans`, the maximal
    removed byte ranges as `start` and `end`, and `kept_bytes`. `text` is replaced with the
    remaining bytes, using U+FFFD for partially removed characters.

    A null text stays null and has empty `kept_bytes`. Duplicate rows count as separate
    occurrences, and ids may be null or non-unique.

    Each bucket targets `bucket_suffixes` suffixes, at about 30 bytes of memory per suffix. Up to
    roughly `max_sample_size` windows are collected to choose splitters; if more buckets than that
    are needed, the buckets grow instead. Neither setting affects the result.
    """
    if window > MAX_WINDOW:
        raise ValueError(f"A window holds at most {MAX_WINDOW} bytes")
    keyed_docs = pack_with_row_key(docs)
    text_bytes = null_to_empty("row.text").cast("binary")
    texts = keyed_docs.select(
        *ROW_KEY, F.lit(0).alias("start"), text_bytes.alias("text")
    )
    spans = _find_repeated_spans(texts, window, bucket_suffixes, max_sample_size)
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    docs_with_spans = bloom_filtered_join(
        keyed_docs, _merge_overlapping_spans(spans_by_doc), ROW_KEY, "left"
    ).select(
        "row",
        text_bytes.alias("bytes"),
        F.coalesce("spans", F.array()).alias("removed_spans"),
    )
    docs_with_spans = docs_with_spans.withColumn(
        "kept_bytes", _remove_spans(F.col("bytes"), F.col("removed_spans"))
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return unpack_rows(
        docs_with_spans,
        "removed_spans",
        "kept_bytes",
        text=F.when(F.col("row.text").isNotNull(), kept_text),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_suffixes: int, max_sample_size: int
) -> DataFrame:
    spark = texts.sparkSession
    limit_arrow_batches(spark)
    n_suffixes = F.greatest(F.length("text") - window + 1, F.lit(0))
    total_suffixes = texts.agg(F.sum(n_suffixes)).first()[0]
    if not total_suffixes:
        return create_small_df(spark, [], SPAN_SCHEMA)

    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_suffixes / bucket_suffixes)
    )
    stride = math.ceil(
        total_suffixes / min(n_partitions * SAMPLES_PER_BUCKET, max_sample_size)
    )
    sample = _sample_windows(texts, window, stride).toArrow()
    splitters = BroadcastValue(
        spark,
        Splitters.choose(
            TextChunks.of(sample), window, max(1, len(sample) // n_partitions)
        ),
    )
    return (
        texts.mapInArrow(
            lambda batches: pack_suffixes(batches, splitters.value), SUFFIX_BATCH_SCHEMA
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda records: find_repeated_spans_in_bucket(records, splitters.value),
            SPAN_SCHEMA,
        )
    )


def _sample_windows(texts: DataFrame, window: int, stride: int) -> DataFrame:
    """Sample every `stride`-th window of each text, starting at a per-row offset."""
    last_start = F.length("text") - window
    # Hash a generated row id so that identical rows get independent offsets.
    first_start = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(stride))
    starts = F.explode(F.sequence("first", last_start.cast("bigint"), F.lit(stride)))
    return (
        texts.withColumn("first", first_start)
        .filter(F.col("first") <= last_start)
        .withColumn("start", starts)
        .withColumn("start", F.col("start").cast("int"))
        .select(
            *ROW_KEY,
            "start",
            F.substring("text", F.col("start") + 1, window).alias("text"),
        )
    )


def _merge_overlapping_spans(spans_by_doc: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans`.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """
    bounds = spans_by_doc.select(
        *ROW_KEY,
        F.sort_array("spans.start").alias("starts"),
        F.sort_array("spans.end").alias("ends"),
    )
    is_outermost = F.lit(True)
    starts = F.filter(
        "starts", lambda start, i: F.nvl(start > F.get("ends", i - 1), is_outermost)
    )
    ends = F.filter(
        "ends", lambda end, i: F.nvl(end < F.get("starts", i + 1), is_outermost)
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return bounds.select(*ROW_KEY, spans.alias("spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    kept_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", kept_segments).cast("binary")
