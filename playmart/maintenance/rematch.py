"""Resolve the ids of unmatched plays in the fact table from late-arriving catalogue files.

Matched and unmatched plays are partitioned separately, so a new batch of songs rewrites only the
unmatched partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import EVENT_COLUMNS, PLAY_COLUMNS, TableSpec
from playmart.sources.warehouse import (
    StoredTable,
    Warehouse,
    split_folders_by_partition,
)
from playmart.star.facts import logged_plays
from playmart.star.matching import EXACT, LOGGED_SONG, SongIndex

# The fact columns, plus the columns that identify each play and the join keys for rematching it.
LOGGED_PLAYS = TableSpec(
    "logged_plays",
    PLAY_COLUMNS
    | {name: EVENT_COLUMNS[name] for name in ("iteminsession", "ts", *LOGGED_SONG)},
)


def initialize_fact_table(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Create the table from known users' plays using exact matching, unless it already exists."""
    table = warehouse.table(LOGGED_PLAYS)
    if not table.exists():
        table.publish(_match_and_write_plays(table, logged_plays(events), catalog))


def rematch_plays(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Update the unmatched plays that now match `songs` and return the newly matched rows."""
    table = warehouse.table(LOGGED_PLAYS)
    matched_folders, unmatched_folders = split_folders_by_partition(
        table.current().folders, _is_matched_partition
    )
    rewritten_folders = _match_and_write_plays(
        table, table.read_folders(unmatched_folders).drop("songid", "artistid"), songs
    )
    newly_matched_folders, _ = split_folders_by_partition(
        rewritten_folders, _is_matched_partition
    )
    if newly_matched_folders:
        table.publish(matched_folders + rewritten_folders)
    return table.read_folders(newly_matched_folders)


def _match_and_write_plays(
    table: StoredTable, plays: DataFrame, catalog: DataFrame
) -> list[str]:
    partition_expr = F.when(F.col("is_matched"), "matched").otherwise("unmatched")
    return table.write(SongIndex.of(catalog, EXACT).join(plays), partition_expr)


def _is_matched_partition(part: str) -> bool:
    return part == "matched"
