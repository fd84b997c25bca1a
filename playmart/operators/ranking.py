"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based rank in `position`.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most `limit` rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `recency_cols`, treating null as the greatest value."""
    return first_per_key(df, keys, [F.desc_nulls_first(name) for name in recency_cols])


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending sort order with nulls last, as in most databases but not in Spark."""
    return [F.asc_nulls_last(name) for name in columns]
