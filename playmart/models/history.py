"""Split events into training and evaluation sets at a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS, epoch_ms

DEFAULT_CUTOFF = date(2025, 1, 18)


def get_events_before_cutoff(events: DataFrame, cutoff: date) -> DataFrame:
    """Return events that both occurred and were delivered before 00:00 UTC on `cutoff`."""
    return events.filter(
        (F.col("ts") < epoch_ms(cutoff)) & (F.col("log_date") < cutoff)
    )


def get_events_from_cutoff(
    events: DataFrame, cutoff: date, days: int | None = None
) -> DataFrame:
    """Return events on or after `cutoff`, optionally limited to the first `days` days."""
    holdout = events.filter(F.col("ts") >= epoch_ms(cutoff))
    return (
        holdout
        if days is None
        else holdout.filter(F.col("ts") < epoch_ms(cutoff) + days * DAY_MS)
    )
