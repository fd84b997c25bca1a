"""Helpers for creating, combining, sizing and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    table = pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work, only if it would otherwise leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        2 * (size_bytes // _ROW_GROUP_BYTES + 1) <= num_partitions
        and 2 * len(df.inputFiles()) <= num_partitions
    )
    return df.repartition(num_partitions) if needs_repartition else df
