"""Compare a job's result with that of a SQL statement run by DuckDB on the same tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def to_multiset(data: DataFrame | pyarrow.Table) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [column.to_pylist() for column in table.columns]
    return Counter(tuple(map(_round_if_float, row)) for row in zip(*columns))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir) -> None:
    """Assert that the DataFrame and the query have the same ordered schema and unordered rows."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (unexpected or missing), (
        f"{unexpected.total()} unexpected rows, such as {unexpected.most_common(3)}; "
        f"{missing.total()} missing rows, such as {missing.most_common(3)}"
    )


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(map(_round_if_float, value))
    return round(value, 9) if isinstance(value, float) else value
