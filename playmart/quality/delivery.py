"""Event log delivery audits: late arrivals, duplicates, sequence gaps and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_hour, hour_start, utc_date
from playmart.functions.events import SESSION_KEY, all_not_null, is_known_user
from playmart.operators.copies import aggregate_duplicates
from playmart.operators.sequences import add_previous_row
from playmart.schemas import EVENT_COLUMNS

BASELINE_DAYS = 7
ALERT_FACTOR = 2


def summarize_daily_deliveries(events: DataFrame) -> DataFrame:
    """Count the total, undated, late, first-seen and duplicate events per log date."""
    delay_days = F.datediff("log_date", utc_date(F.col("ts")))
    daily_stats = events.groupBy("log_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.isnull("ts")).alias("undated"),
        F.count_if(delay_days > 0).alias("late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    first_seen_counts = (
        aggregate_duplicates(
            events, [*EVENT_COLUMNS], F.min("log_date").alias("log_date")
        )
        .groupBy("log_date")
        .agg(F.count("*").alias("first_seen"))
    )
    return (
        daily_stats.join(first_seen_counts, "log_date", "left")
        .fillna({"first_seen": 0})
        .withColumn("repeated", F.col("events") - F.col("first_seen"))
    )


def find_missing_items(events: DataFrame) -> DataFrame:
    """Return the ranges of missing item numbers in known users' sessions, counting from 0."""
    items = (
        events.filter(
            is_known_user() & all_not_null("sessionid") & (F.col("iteminsession") >= 0)
        )
        .select(*SESSION_KEY, F.col("iteminsession").alias("item"))
        .distinct()
    )
    return (
        add_previous_row(
            items, SESSION_KEY, ["item"], F.shiftright("item", 16), ["item"]
        )
        .withColumn("first_missing", F.zeroifnull(F.col("previous.item") + 1))
        .filter("first_missing < item")
        .selectExpr(
            *SESSION_KEY,
            "first_missing",
            "item - 1 AS last_missing",
            "bigint(item - first_missing) AS missing_items",
        )
    )


def detect_volume_anomalies(events: DataFrame) -> DataFrame:
    """Compare each log date's hourly event counts with the prior week's median for that hour."""
    hourly_counts = events.groupBy(
        epoch_hour(F.col("ts")).alias("counted_hour")
    ).count()
    hour_spine = (
        events.select("log_date")
        .distinct()
        .selectExpr("unix_date(log_date) * 24L AS midnight")
        .selectExpr("explode(sequence(midnight, midnight + 23)) AS hour")
        .selectExpr("hour", f"explode(sequence(0, {BASELINE_DAYS})) AS days_back")
        .withColumn("counted_hour", F.expr("hour - 24 * days_back"))
    )
    event_count = F.col("events")
    baseline = F.col("baseline")
    status = (
        F.when(baseline == 0, "no_baseline")
        .when(event_count * ALERT_FACTOR < baseline, "low")
        .when(event_count > baseline * ALERT_FACTOR, "high")
        .otherwise("normal")
    )
    is_current_day = F.col("days_back") == 0
    return (
        hour_spine.join(hourly_counts, "counted_hour", "left")
        .fillna({"count": 0})
        .groupBy(hour_start(F.col("hour")).alias("hour_start"))
        .agg(
            F.max(F.when(is_current_day, F.col("count"))).alias("events"),
            F.median(F.when(~is_current_day, F.col("count")))
            .cast("bigint")
            .alias("baseline"),
        )
        .withColumn("status", status)
    )
