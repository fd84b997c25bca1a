"""Surrogate keys and sort keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns concatenated without separators; null if any is null."""
    return F.md5(F.concat(*[F.col(name).cast("string") for name in columns]))


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key for `min` and `max` that orders nulls last in each column."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
