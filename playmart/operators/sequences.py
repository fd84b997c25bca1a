"""Ordered window operations for keys that may be too large for one task.

A plain window sorts all of a key's rows in a single task. These operators split each key by a
`bucket` expression, such as the hour, which must be non-decreasing in the sort order. Buckets
are processed independently, then linked using only one or two rows from each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.sources.scratch import materialise

_STRETCH_ROWS = 2_000_000


def add_balanced_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Deduplicate rows and add a `stretch` column to bucket by, even if `bucket` is too coarse.

    If any key has too many rows in one bucket, range partitions of the full sort key are used.
    """
    if (
        rows.groupBy(*keys, bucket)
        .count()
        .filter(F.col("count") > _STRETCH_ROWS)
        .isEmpty()
    ):
        return rows.distinct().withColumn("stretch", bucket)
    partitioned_df = rows.distinct().repartitionByRange(*keys, *order_by)
    return materialise(partitioned_df.withColumn("stretch", F.spark_partition_id()))


def deduplicate_and_add_next(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate rows and add `next` as in `add_next_row`.

    Needs only one shuffle if every key is well below the bucket size limit.
    """
    if (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > _STRETCH_ROWS // 100)
        .isEmpty()
    ):
        next_row = F.lead(F.struct(*columns)).over(
            Window.partitionBy(*keys).orderBy(*order_by)
        )
        return rows.repartition(*keys).distinct().withColumn("next", next_row)
    bucketed_df = add_balanced_buckets(rows, keys, order_by, bucket)
    return add_next_row(bucketed_df, keys, order_by, F.col("stretch"), columns)


def add_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `next`, a struct of `columns` from the key's following row; null on its last row."""
    return _add_adjacent_row(rows, keys, order_by, bucket, columns, "next", 1)


def add_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row; null on its first row."""
    return _add_adjacent_row(rows, keys, order_by, bucket, columns, "previous", -1)


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running total per key for each entry in `totals`, including the current row.

    Keys, buckets and the summed values must not be null.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = rows.withColumn("_bucket", bucket)
    frame_start = Window.unboundedPreceding
    running_window = (
        Window.partitionBy(*bucket_keys).orderBy(*order_by).rowsBetween(frame_start, 0)
    )
    offset_window = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(frame_start, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in totals}
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *bucket_keys,
            *[
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in totals
            ],
        )
    )
    return (
        bucketed_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
        .join(offsets_df, bucket_keys)
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset_cols[name]) for name in totals}
        )
        .drop("_bucket", *offset_cols.values())
    )


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that are at most `max_gap` apart, summing `sum_cols`.

    `max_gap` must be positive. Spans that start in the same bucket of width `max_gap` always merge,
    so they are pre-aggregated. The window therefore processes at most one row per bucket, however
    many rows the key has.
    """
    aggregations = [F.min(start).alias(start), F.max(end).alias(end)]
    aggregations += [F.sum(name).alias(name) for name in sum_cols]
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_id = F.count_if(F.col(start) > F.try_add("_reach", F.lit(max_gap))).over(
        window
    )
    return (
        spans_df.groupBy(*keys, floor_div(F.col(start), max_gap).alias("_bucket"))
        .agg(*aggregations)
        .withColumn("_reach", previous_max_end)
        .withColumn("_breaks", group_id)
        .groupBy(*keys, "_breaks")
        .agg(*aggregations)
        .drop("_breaks")
    )


def _add_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    columns: Sequence[str],
    name: str,
    offset: int,
) -> DataFrame:
    adjacent_row = F.lead(F.struct(*columns), offset)
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    is_first = F.lag(F.lit(1)).over(bucket_window).isNull()
    is_last = F.lead(F.lit(1)).over(bucket_window).isNull()
    linked_df = rows.withColumn("_bucket", bucket).withColumns(
        {name: adjacent_row.over(bucket_window), "_at_edge": is_first | is_last}
    )
    cross_bucket_row = adjacent_row.over(Window.partitionBy(*keys).orderBy(*order_by))
    boundary_df = linked_df.filter("_at_edge").withColumn(
        name, F.coalesce(name, cross_bucket_row)
    )
    return (
        linked_df.filter("NOT _at_edge")
        .unionByName(boundary_df)
        .drop("_bucket", "_at_edge")
    )
