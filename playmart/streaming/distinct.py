"""Deduplicate heavily skewed streams, where a single row may have billions of duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, as a map-side step before `dropDuplicates`.

    Streaming `dropDuplicates` has no partial aggregation, so every duplicate of a row would be
    shuffled to one task. This limits the shuffle to one copy per Arrow batch.
    """

    def deduplicate_batches(batches: Iterator) -> Iterator:
        for batch in batches:
            groups = pyarrow.table(batch).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
