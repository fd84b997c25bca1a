"""Shared helpers for documents, which are rows with an integer `doc_id` and a `text` column.

Operators pack the input columns into a single `row` struct to avoid name collisions with their
intermediate columns. Result columns replace input columns of the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key for joining results back. It also distinguishes rows with null or duplicate ids.
ROW_KEY = ["doc_key", "text_key"]


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add `columns` alongside it."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding the intermediate columns in `names` and the new `columns`."""
    row = F.col("row")
    for name, column in ({name: F.col(name) for name in names} | columns).items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct and add the `ROW_KEY` columns."""
    return pack_rows(docs, doc_key=doc_key(), text_key=F.hash(null_to_empty("text")))


def doc_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(text))


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_safe_key(column: str) -> Column:
    """Build a join key in which nulls compare equal."""
    return F.struct(F.col(column).cast("string").alias("value"))
