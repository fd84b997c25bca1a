"""Assign consecutive row numbers across a table without a single-partition global window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import compute_task_count
from playmart.sources.scratch import materialise

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33

# Limits on the bucket counts to collect and broadcast, and on the rows one task can easily sort.
_MAX_BUCKETS = 1_000_000
_EASY_TASK_ROWS = 2_000_000


@dataclass(frozen=True)
class RangePartitions:
    """A partitioning of a bigint `bucket` into `count` evenly sized ranges, with nulls last.

    `layout` maps each `_bucket` to its `_range` and that range's row offset, `_before`.
    """

    bucket: Column
    layout: DataFrame
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, bucket: Column, copies: Column
    ) -> RangePartitions | None:
        """Build ranges from a column-pruned count per bucket, weighting each row by `copies`.

        Returns None if a bucket is too large for one range, or if there are no buckets or too many.
        """
        spark = rows.sparkSession
        bucket = F.coalesce(bucket, F.lit(2**63 - 1))
        counts_df = rows.groupBy(bucket.alias("_bucket")).agg(
            F.sum(copies).alias("count")
        )
        buckets = counts_df.limit(_MAX_BUCKETS + 1).toArrow().sort_by("_bucket")
        counts = buckets["count"].to_numpy()
        n_ranges = compute_task_count(spark, int(counts.sum()), _EASY_TASK_ROWS)
        if not 0 < len(counts) <= _MAX_BUCKETS or counts.max() > _EASY_TASK_ROWS:
            return None

        offsets = np.cumsum(counts) - counts
        ranges = (offsets // (counts.sum() // n_ranges + 1)).astype(np.int32)
        layout = {
            "_bucket": buckets[0],
            "_range": ranges,
            "_before": offsets[ranges.searchsorted(ranges)],
        }
        return cls(bucket, spark.createDataFrame(pa.table(layout)), n_ranges)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's `_range` and that range's row offset, `_before`."""
        bucketed_df = rows.withColumn("_bucket", self.bucket)
        return bucketed_df.join(F.broadcast(self.layout), "_bucket").drop("_bucket")

    def deal(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition by `_range`. Co-partitioned tables can join on it without another shuffle."""
        return labelled_df.repartitionById(self.count, "_range")

    def number(
        self, partitioned_df: DataFrame, name: str, order_by: Sequence[Column]
    ) -> DataFrame:
        """Add global row numbers. The input must already contain every copy counted by `of`."""
        local_row_number = F.row_number().over(
            Window.partitionBy("_range").orderBy(*order_by)
        )
        return partitioned_df.withColumn(
            name, F.col("_before") + local_row_number
        ).drop("_range", "_before")


def number_by_buckets(
    rows: DataFrame, name: str, order_by: Sequence[Column], bucket: Column
) -> DataFrame:
    """Add row numbers like `number_rows`, but without materialising the rows.

    `bucket` must be a bigint that is non-decreasing in `order_by` order, with nulls last. A
    column-pruned count per bucket determines evenly sized ranges and their offsets. A row's number
    then depends only on its values, so it is deterministic across task retries. Falls back to
    `number_rows` if a bucket is too large for one range or there are too many buckets.
    """
    ranges = RangePartitions.of(rows, bucket, F.lit(1))
    if ranges is None:
        return number_rows(rows, name, order_by)
    return ranges.number(ranges.deal(ranges.label(rows)), name, order_by)


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[Column] = (), start: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive row numbers from `start`, ordered by `order_by` if given.

    Rows are range-partitioned on the full sort key to avoid skew on a single hour or timestamp,
    and duplicates are split by source partition. They are then materialised with their index in
    the partition, so losing an executor cannot change the numbering. Only one count per partition
    is collected to the driver. Without `order_by`, the rows are not shuffled.
    """
    if order_by:
        rows = (
            rows.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*order_by, F.col("_origin"))
            .sortWithinPartitions(*order_by)
            .drop("_origin")
        )
    indexed_df = materialise(rows.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _INDEX_BITS).cast("int")
    row_index = F.col(name).bitwiseAND((1 << _INDEX_BITS) - 1)

    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [start]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offsets_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed_df.withColumn(name, F.get(offsets_array, partition_id) + row_index)
