"""Read-only data quality reports on the staged history in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.quality import constraints, delivery, key_drift, profiling, suite
from playmart.sources import datasets
from playmart.sources.datasets import read_dataset, read_events, read_staged
from playmart.sources.frames import repartition_if_needed, union_all
from playmart.sources.scratch import materialise, materialise_with_metrics
from playmart.star.census import build_key_check_tables, build_null_count_tables
from playmart.star.dimensions import get_distinct_known_users
from playmart.star.facts import logged_plays
from playmart.star.matching import EXACT, SongIndex
from playmart.star.profiles import MAIN, PROFILES, TEMPLATE

log = logging.getLogger(__name__)


def quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the 13 not-empty and not-null checks on what the main and template profiles would build.

    If `strict`, raise a `QualityError` for the first failed check.
    """
    events, catalog = read_staged(spark, data_dir)
    staging_tables = {"staging_songs": catalog, "staging_events": events}
    star_schemas = build_null_count_tables([MAIN, TEMPLATE], events, catalog)
    report = union_all(
        _add_label_column("profile", name, suite.run_checks(staging_tables | tables))
        for name, tables in star_schemas.items()
    )
    if strict:
        report = materialise(report)
        suite.require_passed(report.orderBy("profile", "seq").collect())
    return report


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per star table and plays matched to a song, for each of the three profiles."""
    star_schemas = build_null_count_tables(
        PROFILES.values(), *read_staged(spark, data_dir)
    )
    return union_all(
        _add_label_column("profile", name, profiling.get_table_row_counts(tables))
        for name, tables in star_schemas.items()
    )


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user ids that a SELECT DISTINCT user dimension would duplicate, warning if any."""
    distinct_users = get_distinct_known_users(read_events(spark, data_dir))
    changed_users, metrics = materialise_with_metrics(
        constraints.find_changed_users(distinct_users), users=F.count("*")
    )
    if metrics["users"]:
        log.warning(
            "%d user ids have played under more than one description", metrics["users"]
        )
    return changed_users


def play_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing play ids changed by each day's late-arriving plays."""
    return key_drift.count_changed_play_ids(*read_staged(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys and NOT NULL violations that would fail a template star load."""
    tables = build_key_check_tables(TEMPLATE, *read_staged(spark, data_dir))
    return union_all(
        constraints.find_violations(tables[spec.name], spec) for spec in MAIN.tables
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's user, song and artist ids missing from the stored dimensions."""
    events, catalog = read_staged(spark, data_dir)
    dimensions = {
        "users": read_dataset(spark, data_dir, datasets.PRIOR_USERS),
        "songs": read_dataset(spark, data_dir, datasets.PRIOR_SONGS),
        "artists": read_dataset(spark, data_dir, datasets.PRIOR_ARTISTS),
    }
    return constraints.find_orphan_keys(
        logged_plays(events), SongIndex.of(catalog, EXACT), dimensions
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: nulls, empty strings, distinct values, skew and string length."""
    return union_all(
        _add_label_column(
            "table_name",
            dataset.name,
            profiling.profile_columns(
                repartition_if_needed(read_dataset(spark, data_dir, dataset))
            ),
        )
        for dataset in (datasets.APP_EVENTS, datasets.SONG_CATALOG)
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late and duplicate events in each day's log."""
    return delivery.summarize_daily_deliveries(read_events(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's item numbers."""
    return delivery.find_missing_items(read_events(spark, data_dir))


def hourly_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour, flagging counts under half or over twice the prior week's median."""
    return delivery.detect_volume_anomalies(read_events(spark, data_dir))


def _add_label_column(column: str, label: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(label).alias(column), "*")
