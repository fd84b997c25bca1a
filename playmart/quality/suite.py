"""Data quality checks run at the end of every refresh: no empty tables and no null keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playmart.sources.frames import union_all

NOT_EMPTY, NO_NULLS = "not_empty", "no_nulls"

# Tables are checked in the order listed here.
NOT_NULL_COLUMNS_BY_TABLE = {
    "staging_songs": (),
    "staging_events": (),
    "songplays": ("playid", "start_time"),
    "users": ("userid",),
    "songs": ("songid",),
    "artists": ("artistid",),
    "time": ("start_time",),
}


class QualityError(ValueError):
    """Raised when a data quality check fails."""


def run_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check, numbered by `seq`, using a single aggregation per table.

    If a table has a `copies` column, its rows are weighted by that column.
    """
    seq = count(1)
    reports = []
    for name, columns in NOT_NULL_COLUMNS_BY_TABLE.items():
        df = tables[name]
        weight = F.col("copies") if "copies" in df.columns else F.lit(1)
        checks = [
            _build_check_expr(next(seq), name, column, weight)
            for column in (None, *columns)
        ]
        reports.append(df.agg(F.array(*checks).alias("results")))
    first_failed_seq = F.array_min(
        F.filter("results", lambda result: ~result["passed"])["seq"]
    )
    return (
        union_all(reports)
        .agg(F.sort_array(F.flatten(F.collect_list("results"))).alias("results"))
        .select(F.inline("results"), first_failed_seq.alias("first_failed"))
        .withColumn("first_failure", F.col("seq").eqNullSafe(F.col("first_failed")))
        .drop("first_failed")
    )


def first_failure(results: Iterable[Row]) -> str | None:
    """Return a message for the first failed check in `run_checks` output, or None if all passed."""
    for result in results:
        if result.first_failure and result.check_name == NOT_EMPTY:
            return f"{result.table_name} has {result.observed} rows"
        if result.first_failure:
            return (
                f"{result.table_name}.{result.column_name} has {result.observed} nulls"
            )
    return None


def require_passed(results: Iterable[Row]) -> None:
    """Raise a `QualityError` that names the first failed check, if there is one."""
    failure = first_failure(results)
    if failure:
        raise QualityError(f"Quality check failed: {failure}")


def _build_check_expr(
    seq: int, table: str, column: str | None, weight: Column
) -> Column:
    """Build the aggregate for a not-null check on `column`, or a not-empty check if it is None."""
    observed = F.zeroifnull(
        F.sum(F.when(F.isnull(column), weight) if column else weight)
    )
    return F.struct(
        F.lit(seq).alias("seq"),
        F.lit(table).alias("table_name"),
        F.lit(NO_NULLS if column else NOT_EMPTY).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.alias("observed"),
        (observed == 0 if column else observed > 0).alias("passed"),
    )
