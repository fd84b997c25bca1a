"""Integer arithmetic that stays exact over the whole 64-bit range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(value: Column, divisor: int) -> Column:
    """Divide and truncate toward zero: -3 divided by 10 gives 0."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity: -3 divided by 10 gives -1."""
    return truncating_div(value, divisor) - (value % divisor < 0).cast("int")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum as a bigint, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value).try_cast("bigint"), F.when(F.count(value) == 0, 0))
