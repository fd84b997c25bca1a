"""Build the SCD Type 2 history of subscription levels, which the user dimension does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import HOUR_MS
from playmart.functions.events import all_not_null, is_known_user
from playmart.functions.numbers import truncating_div
from playmart.operators.ranking import latest_per_key
from playmart.operators.sequences import (
    add_next_row,
    add_previous_row,
    add_running_totals,
)
from playmart.schemas import TableSpec
from playmart.sources.scratch import materialise

USER_LEVELS = TableSpec(
    "user_levels",
    {
        "userid": "bigint",
        "version": "int",
        "level": "string",
        "valid_from": "bigint",
        "valid_to": "bigint",
        "is_current": "boolean",
    },
)


def build_level_history(events: DataFrame) -> DataFrame:
    """Return one row per known user and continuous period at a level, valid until the next change."""
    window_args = (["userid"], ["ts"], truncating_div(F.col("ts"), HOUR_MS))
    tie_breakers = ("sessionid", "iteminsession", "level")
    valid_events = events.filter(is_known_user() & all_not_null("ts", "level")).select(
        "userid", "ts", *tie_breakers
    )
    levels = latest_per_key(valid_events, ["userid", "ts"], tie_breakers).select(
        "userid", "ts", "level"
    )
    changes = materialise(
        add_previous_row(levels, *window_args, ["level"])
        .filter("NOT level <=> previous.level")
        .drop("previous")
    )
    versioned_changes = add_running_totals(changes, *window_args, {"version": F.lit(1)})
    return add_next_row(versioned_changes, *window_args, ["ts"]).selectExpr(
        "userid",
        "int(version) AS version",
        "level",
        "ts AS valid_from",
        "next.ts AS valid_to",
        "next IS NULL AS is_current",
    )
