"""Tests for specific query plans. See `tests.plan_rules` for rules that apply to every plan."""

import re

from pyspark.sql import DataFrameWriter

from playmart.analytics import jobs as analytics
from playmart.ingest.feeds import EVENTS
from playmart.ingest.records import parse_lines
from playmart.sources.datasets import LOG_LINES, read_dataset, read_events
from playmart.star import jobs as star
from playmart.star.dimensions import get_latest_users
from tests.plan_rules import get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(analytics.active_users_rolling(spark, sample_data))
    assert "EqualTo(page,NextSong)" in plan and "Not(EqualTo(userid,0))" in plan
    assert "ReadSchema: struct<page:string,ts:bigint,userid:bigint>" in plan


def test_filtering_parsed_lines_does_not_shuffle_or_reparse(spark, sample_data):
    parsed_df = parse_lines(read_dataset(spark, sample_data, LOG_LINES), EVENTS.fields)
    plan = get_physical_plan(
        parsed_df.filter("outcome = 'loaded' AND page = 'NextSong'")
    )
    assert "Exchange" not in plan
    assert (
        plan.count("from_json") == get_physical_plan(parsed_df).count("from_json") == 4
    )


def test_latest_users_applies_partial_window_group_limit_before_shuffle(
    spark, sample_data
):
    plan = get_physical_plan(get_latest_users(read_events(spark, sample_data)))
    assert re.search(
        r"Exchange hashpartitioning\(userid.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_large_catalog_is_not_broadcast(spark, sample_data, no_broadcasts, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    plan = get_physical_plan(star.songplays_template(spark, sample_data))
    assert re.search(r"SortMergeJoin \[match_title.*_salt", plan)
    assert all(
        "[_key#" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )


def test_fact_table_is_written_once(spark, sample_data, monkeypatch):
    written_columns = []
    write_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_columns.append(writer._df.columns)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    star.load_songplays(spark, sample_data)
    assert sum("user_agent" in columns for columns in written_columns) == 1
