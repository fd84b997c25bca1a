"""Read a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.joins import adaptive_join
from playmart.sources.warehouse import Warehouse

# Each dimension's join key, followed by the attributes it adds to a play.
_DIMENSION_COLUMNS = {
    "users": ("userid", "first_name", "last_name", "level AS current_level"),
    "songs": ("songid", "title", "duration"),
    "artists": ("artistid", "name AS artist_name"),
    "time": ("start_time", "week", "weekday"),
}


def get_enriched_plays(warehouse: Warehouse) -> DataFrame:
    """Return all stored plays with user, song, artist and time attributes (null if unmatched)."""
    columns = ["playid", "start_time", "userid", "songid", "artistid"]
    plays = warehouse.read("songplays").select(*columns)
    for table_name, (join_key, *attributes) in _DIMENSION_COLUMNS.items():
        dimension_df = warehouse.read(table_name).selectExpr(join_key, *attributes)
        plays = adaptive_join(plays, dimension_df, [join_key], "left")
        columns += dimension_df.columns[1:]
    return plays.select(*columns)
