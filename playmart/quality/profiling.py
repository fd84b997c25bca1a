"""Column profiles and table row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null
from playmart.functions.numbers import sum_or_zero
from playmart.sources.frames import create_small_df, union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, exact distinct and top-value counts and string statistics per column.

    Columns are unpivoted to (column, value) pairs so all are counted in one scan and one shuffle.
    """
    column_metadata = create_small_df(
        df.sparkSession,
        [
            {"at": position, "column_name": name, "is_text": sql_type == "string"}
            for position, (name, sql_type) in enumerate(df.dtypes)
        ],
        "at int, column_name string, is_text boolean",
    )
    values = F.array(*[F.col(name).cast("string") for name in df.columns])
    column_stats = (
        df.select(F.posexplode(values).alias("at", "value"))
        .groupBy("at", "value")
        .agg(F.count("*").alias("holders"))
        .groupBy("at")
        .agg(
            F.expr("sum(holders) AS row_count"),
            F.expr("sum(holders) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(holders) FILTER (WHERE value IS NOT NULL) AS top_count"),
            F.expr("sum(holders) FILTER (WHERE value = '') AS empty_count"),
            F.expr("max(length(value)) AS max_chars"),
        )
    )
    text_metrics = ("empty_count", "max_chars")
    return (
        column_metadata.join(column_stats, "at", "left")
        .fillna(0)
        .withColumns(
            {name: F.when(F.col("is_text"), F.col(name)) for name in text_metrics}
        )
        .drop("at", "is_text")
    )


def get_table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each star table's rows and the fact rows with a song id, weighted by `copies`."""
    matched_count = sum_or_zero(F.when(all_not_null("songid"), F.col("copies")))
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            sum_or_zero("copies").alias("row_count"),
            (matched_count if name == "songplays" else F.lit(None)).alias(
                "matched_rows"
            ),
        )
        for name, df in tables.items()
    )
