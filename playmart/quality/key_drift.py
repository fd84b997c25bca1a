"""Play id drift per delivery, caused by deriving the fact table's key from row position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import MINUTE_MS, start_time
from playmart.functions.events import all_not_null, is_known_play
from playmart.functions.keys import nulls_last_key
from playmart.functions.numbers import sum_or_zero, truncating_div
from playmart.sources.scratch import materialise
from playmart.star.facts import PLAY_ORDER
from playmart.star.matching import EXACT, SongIndex


def count_changed_play_ids(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the existing, added and renumbered fact rows for each log date.

    An existing row is renumbered if it sorts after the delivery's first row.
    """
    fact_counts = _aggregate_fact_rows(events, catalog)
    with_all_dates = fact_counts.unionByName(
        events.select("log_date").distinct(), allowMissingColumns=True
    )
    deliveries = materialise(
        with_all_dates.groupBy("log_date").agg(
            sum_or_zero("copies").alias("rows_added"), F.min("place").alias("place")
        )
    )

    # There is one delivery per day, so the collected list stays small regardless of play volume.
    all_deliveries = deliveries.agg(
        F.collect_list(F.struct("log_date", "place"))
    ).scalar()
    is_changed = F.col("has_id") & (F.col("later.place") < F.col("place"))
    drift_stats = (
        fact_counts.withColumn("all", all_deliveries)
        .withColumn("later", F.explode("all"))
        .filter("later.log_date > log_date")
        .groupBy(F.col("later.log_date").alias("log_date"))
        .agg(
            F.sum("copies").alias("rows_before"),
            sum_or_zero(F.when(is_changed, F.col("copies"))).alias("ids_changed"),
            F.min(F.when(is_changed, F.col("place.ts"))).alias("ts"),
        )
    )
    return deliveries.join(drift_stats, "log_date", "left").select(
        "log_date",
        F.zeroifnull("rows_before").alias("rows_before"),
        "rows_added",
        F.zeroifnull("ids_changed").alias("ids_changed"),
        (F.col("ids_changed") / F.col("rows_before")).alias("changed_share"),
        start_time(F.col("ts")).alias("first_changed"),
    )


def _aggregate_fact_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pre-aggregate fact rows into groups with a row count (`copies`) and a sort key (`place`).

    No group spans a delivery's first row. Only plays that tie with such a row on timestamp need
    the full sort key. The rest are grouped by timestamp within that row's minute, else by minute.
    """
    plays = events.filter(is_known_play()).withColumnRenamed("useragent", "user_agent")
    ts = F.col("ts")
    minute = truncating_div(F.col("ts"), MINUTE_MS)
    plays = plays.withColumns(
        {"start_time": start_time(ts), "has_id": all_not_null("ts", "sessionid")}
    )
    boundaries = (
        plays.filter(all_not_null("ts"))
        .groupBy("log_date")
        .agg(F.min(ts), F.min(minute))
        .collect()
    )
    is_tied = all_not_null("ts") & ts.isin([first_ts for _, first_ts, _ in boundaries])
    boundary_minute_ts = F.when(
        minute.isin([first_minute for *_, first_minute in boundaries]), ts
    )

    tied_counts = (
        SongIndex.of(catalog, EXACT)
        .count_matches(plays.filter(is_tied))
        .groupBy("log_date", "has_id", *PLAY_ORDER)
        .agg(F.sum("copies").alias("copies"))
    )
    other_counts = (
        SongIndex.of_repeats(catalog, EXACT)
        .count_matches(plays.filter(~is_tied))
        .groupBy("log_date", "has_id", minute, boundary_minute_ts)
        .agg(F.sum("copies").alias("copies"), F.min(ts).alias("ts"))
        .select("log_date", "has_id", "copies", "ts")
    )
    fact_counts = materialise(
        tied_counts.unionByName(other_counts, allowMissingColumns=True)
    )
    return fact_counts.select(
        "log_date", "has_id", "copies", nulls_last_key(*PLAY_ORDER).alias("place")
    )
