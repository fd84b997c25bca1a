"""Forecast a week of hourly plays using daily and weekly seasonality from the full history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    DAY_MS,
    epoch_hour,
    epoch_ms,
    hour_start,
    weekday,
)
from playmart.functions.events import is_known_play
from playmart.models.history import get_events_from_cutoff, get_events_before_cutoff
from playmart.schemas import TableSpec
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEVELS = ("free", "paid")
FORECAST_DAYS = 7
BASELINE_DAYS = 28
# Exponential decay half-lives: short for volume, long for seasonality.
VOLUME_HALF_LIFE_DAYS = 14
RHYTHM_HALF_LIFE_DAYS = 70

PLAY_FORECAST = TableSpec(
    "play_forecast",
    {
        "level": "string",
        "hour_start": "timestamp_ntz",
        "baseline_plays": "double",
        "predicted_plays": "double",
    },
)


def forecast_week(events: DataFrame, cutoff: date) -> DataFrame:
    """Forecast plays per level and hour for the week starting at `cutoff`, with a flat baseline.

    The prediction is the level's mean multiplied by a day-of-week factor and an hour-of-day factor
    (separate for weekdays and weekends), all exponentially weighted towards recent days. Days with
    no plays are treated as missing data. After the first aggregation, the data has only one row
    per level and hour of each observed day.
    """
    cutoff_day = epoch_ms(cutoff) // DAY_MS
    hourly_counts = materialise(
        _count_hourly_plays(get_events_before_cutoff(events, cutoff))
    )
    logged_days = hourly_counts.select(
        F.unix_date(F.col("hour_start").cast("date"))
    ).dropna()
    days = events.sparkSession.range(
        cutoff_day - BASELINE_DAYS, cutoff_day + FORECAST_DAYS
    )
    hour_spine = (
        days.union(logged_days)
        .distinct()
        .selectExpr(
            "explode(sequence(24 * id, 24 * id + 23)) AS hour",
            f"id - {cutoff_day} AS ahead",
        )
        .withColumn("hour_start", hour_start(F.col("hour")))
        .withColumn("level", F.explode(F.lit(list(LEVELS))))
    )

    def window_mean(value: Column | str, *partition_cols: Column | str) -> Column:
        return F.avg(value).over(Window.partitionBy(*partition_cols))

    def weighted_mean(
        *partition_cols: Column | str, half_life: int = RHYTHM_HALF_LIFE_DAYS
    ) -> Column:
        weight = F.when(F.col("is_logged"), F.pow(2, F.col("ahead") / half_life))
        window = Window.partitionBy(*partition_cols)
        return F.try_divide(
            F.sum(weight * F.col("plays")).over(window), F.sum(weight).over(window)
        )

    def seasonal_factor(period_mean: Column, overall_mean: Column) -> Column:
        return F.coalesce(F.try_divide(period_mean, overall_mean), F.lit(1.0))

    day_of_week = weekday(F.col("hour_start"))
    is_weekend = day_of_week.isin(0, 6)
    in_baseline_period = F.col("ahead").between(-BASELINE_DAYS, -1)
    predicted = (
        F.zeroifnull(weighted_mean("level", half_life=VOLUME_HALF_LIFE_DAYS))
        * seasonal_factor(weighted_mean("level", day_of_week), weighted_mean("level"))
        * seasonal_factor(
            weighted_mean(is_weekend, F.hour("hour_start")), weighted_mean(is_weekend)
        )
    )
    return (
        hour_spine.join(hourly_counts, ["level", "hour_start"], "left")
        .fillna({"plays": 0})
        .withColumn("is_logged", window_mean("plays", "ahead") > 0)
        .withColumn(
            "baseline_plays",
            window_mean(F.when(in_baseline_period, F.col("plays")), "level"),
        )
        .withColumn("predicted_plays", predicted)
        .filter("ahead >= 0")
        .select(*PLAY_FORECAST.columns)
    )


def store_forecast(warehouse: Warehouse, events: DataFrame, cutoff: date) -> DataFrame:
    """Write the weekly forecast, recording model and baseline MAE in the table's notes."""
    table = warehouse.table(PLAY_FORECAST)
    folders = table.write(forecast_week(events, cutoff))
    forecast = table.read_folders(folders)
    actuals = _count_hourly_plays(get_events_from_cutoff(events, cutoff, FORECAST_DAYS))
    metrics = (
        forecast.join(actuals, ["level", "hour_start"], "left")
        .fillna({"plays": 0})
        .selectExpr(
            "avg(abs(predicted_plays - plays)) AS mean_absolute_error",
            "avg(abs(baseline_plays - plays)) AS baseline_error",
        )
        .first()
        .asDict()
    )
    log.info("Forecast of the week from %s: %s", cutoff, metrics)
    table.publish(folders, **metrics)
    return forecast


def _count_hourly_plays(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_known_play() & F.col("level").isin(*LEVELS))
        .groupBy("level", hour_start(epoch_hour(F.col("ts"))).alias("hour_start"))
        .agg(F.count("*").alias("plays"))
    )
