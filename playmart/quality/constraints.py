"""Validation of key and NOT NULL constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null
from playmart.functions.numbers import sum_or_zero
from playmart.schemas import TableSpec
from playmart.sources.frames import is_broadcastable, union_all
from playmart.star.matching import MATCH_KEY, SongIndex


@dataclass(frozen=True)
class ValidationResult:
    """Counts of a table's violating rows, duplicate keys and nulls per required column."""

    violating_rows: int
    repeated_keys: int
    nulls: dict[str, int]


def validate_constraints(
    df: DataFrame, spec: TableSpec, row_count: int | None = None
) -> ValidationResult:
    """Count the rows with a duplicate key or a null in a key or required column.

    Pass `row_count` if it is already known to avoid an extra scan.
    """
    has_text_key = spec.key in spec.text_columns
    if not spec.not_null or (
        has_text_key and _passes_fast_validation(df, spec, row_count)
    ):
        return ValidationResult(0, 0, {})
    grouped = df.groupBy(spec.key) if spec.key else df.groupBy()
    is_duplicate = F.count(spec.key) > 1 if spec.key else F.lit(False)
    null_row_count = F.count_if(~all_not_null(*spec.not_null))
    count_exprs = {
        "violating": F.when(is_duplicate, F.count("*")).otherwise(null_row_count),
        "repeated": is_duplicate.cast("int"),
        **{f"null_{name}": F.count_if(F.isnull(name)) for name in spec.not_null},
    }
    key_counts = grouped.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    violations, duplicates, *nulls = key_counts.agg(
        *map(sum_or_zero, count_exprs)
    ).first()
    return ValidationResult(
        violations, duplicates, {name: n for name, n in zip(spec.not_null, nulls) if n}
    )


def find_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per duplicate key and per required column with nulls; none if valid.

    Each input row is weighted by its `copies` column. The table must have a primary key.
    """
    violation_exprs = [
        f"struct('duplicate_key' AS violation, '{spec.key}' AS column_name, "
        f"string({spec.key}) AS key_value, "
        f"if({spec.key} IS NOT NULL AND sum(copies) > 1, sum(copies), 0) AS row_count)"
    ]
    violation_exprs += [
        f"struct('null_value' AS violation, '{name}' AS column_name, string(NULL) AS key_value, "
        f"sum(if({name} IS NULL, copies, 0)) AS row_count)"
        for name in spec.not_null
    ]
    return (
        df.groupBy(spec.key)
        .agg(F.array(*map(F.expr, violation_exprs)).alias("findings"))
        .select(F.lit(spec.name).alias("table_name"), F.inline("findings"))
        .filter("row_count > 0")
        .groupBy("table_name", "violation", "column_name", "key_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def find_changed_users(distinct_users: DataFrame) -> DataFrame:
    """Return the users with multiple distinct records, flagging which attributes differ."""

    def build_differs_sql(column: str) -> str:
        is_partly_null = f"count({column}) BETWEEN 1 AND count(*) - 1"
        return f"({is_partly_null} OR NOT min({column}) <=> max({column}))"

    return (
        distinct_users.groupBy("userid")
        .agg(
            F.count("*").alias("versions"),
            F.expr(
                f"{build_differs_sql('first_name')} OR {build_differs_sql('last_name')}"
            ).alias("name_differs"),
            F.expr(build_differs_sql("gender")).alias("gender_differs"),
            F.expr(build_differs_sql("level")).alias("level_differs"),
        )
        .filter("versions > 1")
    )


def find_orphan_keys(
    plays: DataFrame, song_index: SongIndex, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys missing from their dimension, with fact row count and earliest `ts`.

    `dimensions` holds the users, songs and artists tables, each with its key as the first column.
    The fact table is never built. User counts join plays only to songs duplicated in the catalogue,
    since any other play yields one fact row. Song and artist ids join to aggregated play counts.
    """
    plays_per_song = (
        song_index.rule.key_plays(plays)
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("plays"), F.min("ts").alias("ts"))
    )
    matches = song_index.count_matches(plays_per_song, grouped=True).filter(
        "is_matched"
    )
    played_index = SongIndex(song_index.rule, matches).stored()
    song_keys = played_index.entries.selectExpr(
        "stack(2, 'songs', songid, 'artists', artistid) AS (dimension, key_value)",
        "copies * plays AS copies",
        "ts",
    )
    user_keys = _count_user_fact_rows(plays, played_index.repeats()).selectExpr(
        "'users' AS dimension", "string(userid) AS key_value", "copies", "ts"
    )
    dimension_keys = union_all(
        df.selectExpr(f"'{name}' AS dimension", f"string({df.columns[0]}) AS key_value")
        for name, df in dimensions.items()
    )
    return (
        user_keys.unionByName(song_keys)
        .filter(all_not_null("key_value"))
        .groupBy("dimension", "key_value")
        .agg(F.sum("copies").alias("fact_rows"), F.min("ts").alias("first_ts"))
        .join(dimension_keys, ["dimension", "key_value"], "left_anti")
    )


def _count_user_fact_rows(plays: DataFrame, duplicate_songs: SongIndex) -> DataFrame:
    """Return `userid` and `ts` rows whose `copies` sum to each user's fact row count."""
    if is_broadcastable(duplicate_songs.entries):
        return duplicate_songs.count_matches(plays)
    # Every play yields at least one fact row, so shuffle only those that may fan out in the join.
    matches = duplicate_songs.count_matches(duplicate_songs.candidates(plays))
    extra_rows = matches.selectExpr("userid", "ts", "copies - 1 AS copies")
    return plays.selectExpr("userid", "ts", "1 AS copies").unionByName(extra_rows)


def _passes_fast_validation(
    df: DataFrame, spec: TableSpec, row_count: int | None
) -> bool:
    """Validate by key hash to avoid shuffling strings; distinct hashes imply distinct keys."""
    hash_count = F.count_distinct(
        F.when(all_not_null(*spec.not_null), F.xxhash64(spec.key))
    )
    return df.agg(hash_count).first()[0] == (
        df.count() if row_count is None else row_count
    )
