"""Build a globally sorted index of captures across WARC archives with an external merge sort.

Each partition is sorted locally and materialised as a run. Sampled boundaries range-partition the
runs, and each range's task merges its segments of all runs with a loser tree. Boundaries use the
full sort key, so even the captures of a single URL can be spread across many tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playmart.llm.arrays import iter_run_slices
from playmart.llm.loser_tree import merge_runs
from playmart.llm.url_filter import canonicalize_url
from playmart.operators.joins import adaptive_join
from playmart.operators.numbering import number_rows
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialise_with_metrics

INDEX_ORDER = ["url_key", "date", "record_id", "file", "offset"]

_SAMPLES_PER_RANGE = 16
_MAX_SAMPLE = 1_000_000


def url_key(url: Column) -> Column:
    """Return the canonical URL with its host reversed (`org,example)/a`) so URLs sort by site."""
    canonical = canonicalize_url(url)
    host_labels = F.split(F.regexp_extract(canonical, "^[^/?]*", 0), r"\.")
    path_and_query = F.regexp_replace(canonical, "^[^/?]*/?", ")/")
    return F.concat(F.array_join(F.reverse(host_labels), ","), path_and_query)


def build_sorted_index(captures: DataFrame, range_captures: int = 250_000) -> DataFrame:
    """Add `url_key` and `position`, a 1-based row number in `INDEX_ORDER`, to archive captures.

    Each task holds about `range_captures` captures. Empty input produces an empty index.
    """
    spark = captures.sparkSession
    keyed = captures.withColumn("url_key", url_key(F.col("url")))
    runs, metrics = materialise_with_metrics(
        keyed.withColumn("run", F.spark_partition_id()).sortWithinPartitions(
            *INDEX_ORDER
        ),
        captures=F.count("*"),
    )
    n_ranges = max(
        get_shuffle_partitions(spark), math.ceil(metrics["captures"] / range_captures)
    )
    sample_modulus = max(
        1, metrics["captures"] // min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLE)
    )
    sample = runs.filter(F.xxhash64("file", "offset") % sample_modulus == 0).select(
        *INDEX_ORDER
    )
    sample_keys = sorted(map(tuple, sample.collect()))
    step = math.ceil(len(sample_keys) / n_ranges) or 1
    boundaries = spark.sparkContext.broadcast(sample_keys[step::step])

    schema = keyed.schema.toNullable()
    segment_schema = (
        StructType().add("range", "integer").add("captures", ArrayType(schema))
    )
    merged = (
        runs.mapInArrow(
            lambda batches: _range_partition_runs(batches, boundaries.value),
            segment_schema,
        )
        .repartitionById(n_ranges, "range")
        .mapInArrow(_merge_sorted_runs, schema)
    )
    return number_rows(merged, "position")


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add each capture's sequence number within its URL, `capture_no`, and the URL's `n_captures`."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    capture_no = F.col("position") - F.col("first") + 1
    return (
        adaptive_join(index, url_stats, ["url_key"])
        .withColumn("capture_no", capture_no)
        .drop("first")
    )


def _sort_keys(captures: pa.RecordBatch) -> list[tuple]:
    return list(zip(*[captures[name].to_pylist() for name in INDEX_ORDER]))


def _range_partition_runs(
    batches: Iterator[pa.RecordBatch], boundaries: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        range_ids = np.array(
            [bisect_left(boundaries, key) for key in _sort_keys(batch)], np.int32
        )
        run_and_range = batch["run"].to_numpy().astype(np.int64) << 32 | range_ids
        starts = [segment.start for segment in iter_run_slices(run_and_range)]
        captures = batch.drop_columns("run").to_struct_array()
        segments = pa.ListArray.from_arrays([*starts, len(batch)], captures)
        yield pa.record_batch({"range": range_ids[starts], "captures": segments})


def _merge_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if segments := [batch["captures"] for batch in batches]:
        segments = pa.concat_arrays(segments)
        captures = pa.RecordBatch.from_struct_array(segments.values)
        entries = [(*key, row_idx) for row_idx, key in enumerate(_sort_keys(captures))]
        merged = merge_runs(
            [entries[a:b] for a, b in pairwise(segments.offsets.to_pylist())]
        )
        yield captures.take([entry[-1] for entry in merged])
