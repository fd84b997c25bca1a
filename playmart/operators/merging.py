"""Compare and merge keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.copies import aggregate_duplicates
from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise


def outer_join_by_key(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Full outer join on `key`, packing the target's value columns into `old` and `new` structs.

    `old` is null if the key is missing from the target, and `new` if it is missing from the
    source. Extra source columns are passed through.
    """
    value_cols = [name for name in target_df.columns if name != key]
    old_df = target_df.select(key, F.struct(*value_cols).alias("old"))
    new_df = source_df.withColumn("new", F.struct(*value_cols)).drop(*value_cols)
    return old_df.join(new_df, key, "full")


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert `source_df` into `target_df`. Both must be unique on `key`.

    A source row replaces the entire target row, including with nulls. The added `action` column is
    'inserted', 'updated', 'unchanged' or, for a key missing from the source, 'kept'.
    """
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    extra_cols = [name for name in source_df.columns if name not in target_df.columns]
    return (
        outer_join_by_key(target_df, source_df, key)
        .withColumn("merged", F.coalesce("new", "old"))
        .select(key, "merged.*", *extra_cols, action.alias("action"))
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return distinct rows in bounded-size range partitions of a coarse-grained first column."""
    return aggregate_duplicates(df, df.columns, F.count("*"), in_ranges=True).select(
        *df.columns
    )


def find_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    hash_cols: Sequence[str],
    possible_duplicates_df: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows that are not in the target, using null-safe equality.

    The result is deduplicated as in `deduplicate_rows`.

    `hash_cols` names a few narrow columns that are nearly unique. Only target rows that match a
    source row on these are compared in full, which avoids shuffling all of a large target.
    If only some source rows can already exist, pass their `hash_cols` as `possible_duplicates_df`.
    """
    row_hash = F.xxhash64(*hash_cols).alias("_hint")
    columns = source_df.columns
    possible_duplicates_df = (
        source_df if possible_duplicates_df is None else possible_duplicates_df
    )
    source_hashes, target_hashes = (
        df.select(row_hash).distinct() for df in (possible_duplicates_df, target_df)
    )
    shared_hashes = materialise(source_hashes.join(target_hashes, "_hint", "left_semi"))
    matched_df = adaptive_join(
        target_df.select(row_hash, *columns), shared_hashes, ["_hint"], "left_semi"
    )
    combined_df = source_df.withColumn("_is_new", F.lit(True)).unionByName(
        materialise(matched_df.drop("_hint")).withColumn("_is_new", F.lit(False))
    )
    flagged_df = aggregate_duplicates(
        combined_df, columns, F.bool_and("_is_new").alias("_is_new"), in_ranges=True
    )
    return flagged_df.filter("_is_new").drop("_is_new")
