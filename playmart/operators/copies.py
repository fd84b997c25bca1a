"""Aggregate by wide, high-cardinality keys, keeping task size independent of table size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import truncating_div
from playmart.session import compute_task_count
from playmart.sources.frames import union_all

_TASK_ROWS = 250_000
_LOTS = 4096


def aggregate_duplicates(
    rows: DataFrame, keys: Sequence[str], aggregate: Column, in_ranges: bool = False
) -> DataFrame:
    """Compute the equivalent of `rows.groupBy(*keys).agg(aggregate)`. Scans `rows` more than once.

    Map-side aggregation holds a whole input split in memory but barely reduces mostly unique keys.
    Instead, rows are counted and repartitioned first, by hash or, with `in_ranges`, by range of
    the first key. A range key must have low cardinality, such as an hour, because its values are
    collected to the driver. Only hash buckets containing a hot key are aggregated before the
    shuffle, so that the key's duplicates do not overload a single task.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_LOTS))
    if in_ranges:
        bucket_sizes, histogram = _compute_key_histograms(rows, bucket, keys[0])
    else:
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total_rows / _LOTS + _TASK_ROWS
    ]

    unskewed_rows = rows.filter(~bucket.isin(hot_buckets)) if hot_buckets else rows
    num_partitions = compute_task_count(rows.sparkSession, total_rows, _TASK_ROWS)
    if in_ranges:
        if hot_buckets:
            _, histogram = _compute_key_histograms(unskewed_rows, bucket, keys[0])
        groups = [
            _repartition_by_histogram(
                unskewed_rows, keys, histogram, num_partitions
            ).groupBy("_range", *keys)
        ]
    else:
        groups = [unskewed_rows.repartition(num_partitions, *keys).groupBy(*keys)]
    if hot_buckets:
        groups.append(rows.filter(bucket.isin(hot_buckets)).groupBy(*keys))
    return union_all(group.agg(aggregate).drop("_range") for group in groups)


def _compute_key_histograms(
    rows: DataFrame, bucket: Column, key: str
) -> tuple[dict, pa.Table]:
    """Count rows per hash bucket and per `key` value (`_span`, sorted) in a single pass."""
    labelled = rows.select(bucket.alias("_lot"), F.col(key).alias("_span"))
    counts = (
        labelled.groupingSets([["_lot"], ["_span"]], "_lot", "_span").count().toArrow()
    )
    bucket_counts = counts.filter(counts["_lot"].is_valid())
    key_counts = counts.filter(counts["_lot"].is_null())
    return {
        row["_lot"]: row["count"] for row in bucket_counts.to_pylist()
    }, key_counts.sort_by("_span")


def _repartition_by_histogram(
    rows: DataFrame, keys: Sequence[str], histogram: pa.Table, num_partitions: int
) -> DataFrame:
    """Repartition into equal-sized ranges (`_range`) using the histogram's cumulative counts.

    Unlike `repartitionByRange`, this needs no extra scans to find the bounds. A row's offset in
    its bin comes from its key hash, so duplicates stay together and large bins span partitions.
    """
    bin_sizes = histogram["count"].to_numpy()
    bin_offsets = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "_span": histogram["_span"],
                "_size": bin_sizes,
                "_before": np.cumsum(bin_sizes) - bin_sizes,
            }
        )
    )
    position = F.col("_before") + F.pmod(F.xxhash64(*keys), "_size")
    partition_id = truncating_div(
        position, int(bin_sizes.sum()) // num_partitions + 1
    ).cast("int")
    return (
        rows.join(
            F.broadcast(bin_offsets), F.col(keys[0]).eqNullSafe(F.col("_span")), "left"
        )
        .select(*rows.columns, partition_id.alias("_range"))
        .repartitionById(num_partitions, "_range")
    )
