"""Equi-joins that handle key skew on the left side.

Neither join forces a broadcast of its inputs: Spark broadcasts a side only if it is below the
broadcast size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import get_shuffle_partitions
from playmart.sources.frames import is_broadcastable, create_small_df

_REPEAT_CHUNK = 4096


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left` across tasks.

    Intended for an event scan on the left, since detecting hot keys takes an extra pass over its
    key columns. The salt is derived from the source partition and the `scatter_by` columns.
    Right-side rows are replicated only for hot keys.
    """
    on = _require_matching_key_types(left, right, on)
    salt_counts = [] if is_broadcastable(right) else _compute_salt_counts(left, on)
    if not salt_counts:
        return left.join(right, on, how)

    # Safe to broadcast: a hot key exceeds half a partition, so there are at most two per partition.
    hot_keys_df = F.broadcast(
        create_small_df(left.sparkSession, salt_counts, "_key bigint, _pieces int")
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key", F.xxhash64(*on))
        return (
            hashed_df.join(hot_keys_df, "_key", "left")
            .fillna({"_pieces": 1})
            .drop("_key")
        )

    # The source partition ID splits even identical rows and, unlike rand(), is stable on retry.
    salt = F.pmod(F.hash(F.spark_partition_id(), *scatter_by), "_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted_df = add_salt_count(left).withColumn("_salt", salt).drop("_pieces")
    replicated_df = add_salt_count(right).withColumn("_salt", all_salts).drop("_pieces")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def adaptive_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark skips skew optimisation when a join shares its partitioning with an adjacent aggregate.
    Adding one bit of the key hash to the join keys gives the join its own exchanges and, unlike
    the full hash, barely increases the compressed row size. Does not trigger a Spark job.
    """
    key_hash = F.xxhash64(*_require_matching_key_types(left, right, on)).bitwiseAND(1)
    return (
        left.withColumn("_key", key_hash)
        .join(right.withColumn("_key", key_hash), ["_key", *on], how)
        .drop("_key")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col` (at least 1), then drop that column."""
    chunks = f"explode(sequence(0L, {count_col} - 1, {_REPEAT_CHUNK})) AS _done"
    copies = f"explode(array_repeat(0, int(least({count_col} - _done, {_REPEAT_CHUNK})))) AS _copy"
    return (
        df.selectExpr("*", chunks)
        .selectExpr("*", copies)
        .drop(count_col, "_done", "_copy")
    )


def _require_matching_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Reject mismatched join key types, which hash differently and would silently fail to match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Join key {key} is both {left_types[key]} and {right_types[key]}"
            )
    return list(keys)


def _compute_salt_counts(df: DataFrame, keys: list[str]) -> list[dict]:
    """Return each hot key's hash and salt count, using one salt per half an average partition."""
    n_half_partitions = 2 * get_shuffle_partitions(df.sparkSession)
    counts_df = df.groupBy(F.xxhash64(*keys).alias("_key")).count()
    salt_count = F.ceil(
        F.col("count") * n_half_partitions / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = counts_df.select("_key", salt_count.alias("_pieces")).filter(
        "_pieces > 1"
    )
    return [row.asDict() for row in hot_keys_df.collect()]
