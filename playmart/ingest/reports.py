"""Ingestion reports for raw files: feed metrics, per-file load status and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.ingest import json_text
from playmart.ingest.feeds import Feed
from playmart.ingest.records import LOADED, UNREADABLE, parse_lines
from playmart.ingest.staging import compute_delivery_counts, line_count_aggs
from playmart.sources.raw_files import open_location


def compute_feed_metrics(spark: SparkSession, feed: Feed, location: str) -> DataFrame:
    """Return one row of file, line and record counts for a feed, without writing any data."""
    source = open_location(spark, location, feed.files)
    counts = compute_delivery_counts(
        source.listing, parse_lines(source.lines(), feed.fields)
    )
    return counts.select(F.lit(feed.name).alias("source"), "*")


def summarise_file_outcomes(files: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Return each event file's read status, failed line, record counts and latest timestamp."""
    stopped_at = F.col("stopped_at")
    status = F.when(stopped_at == 0, "missing").when(stopped_at > 0, "abandoned")
    return (
        parsed_events.unionByName(files.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.min(F.when(F.col("reason") == UNREADABLE, F.col("line_no"))).alias(
                "stopped_at"
            ),
            F.max(F.when(F.col("outcome") == LOADED, F.col("ts"))).alias("last_ts"),
            *line_count_aggs(),
        )
        .select(
            "file_path",
            status.otherwise("complete").alias("status"),
            F.when(stopped_at > 0, stopped_at).alias("failed_line"),
            "records_loaded",
            "lines_rejected",
            "last_ts",
        )
    )


def profile_schema_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count top-level keys and value types across all lines that are a single JSON object.

    Staging ignores unknown keys and accepts quoted numbers, so it would not surface this drift.
    """
    line = F.col("line")
    members = F.when(
        json_text.looks_flat(line) | json_text.is_single_json_value(line),
        F.from_json(
            json_text.mark_strings(line),
            "map<string,string>",
            json_text.STRICT_JSON_OPTIONS,
        ),
    )
    # There are few distinct schemas, so aggregate by schema before exploding the keys.
    schema_counts = (
        lines.withColumn("line", json_text.replace_overlong_keys(line))
        .select("file_path", members.alias("members"))
        .groupBy(
            "file_path",
            F.reverse(F.map_keys("members")).alias("keys"),
            F.reverse(
                F.transform(F.map_values("members"), json_text.infer_json_type)
            ).alias("types"),
        )
        .count()
    )
    return (
        schema_counts.select("*", F.posexplode("keys").alias("at", "marked_key"))
        # The keys are reversed, so this keeps the last occurrence of a duplicate key in a line.
        .filter("array_position(keys, marked_key) = at + 1")
        .groupBy(
            F.substr("marked_key", F.lit(len(json_text.STRING_MARKER) + 1)).alias(
                "json_key"
            ),
            F.get("types", "at").alias("json_type"),
        )
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("file_path").alias("files"),
            F.min("file_path").alias("first_file"),
        )
        .withColumn(
            "expected", F.col("json_key").isin([field.key for field in feed.fields])
        )
    )
