from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.operators import copies
from playmart.quality.delivery import summarize_daily_deliveries
from tests.comparing import to_multiset
from tests.plan_rules import aggregates_before_shuffling
from tests.rows import events, play


@pytest.mark.parametrize("in_ranges", [False, True])
def test_aggregate_duplicates_matches_group_by_and_bounds_partition_size(
    spark, monkeypatch, in_ranges
):
    monkeypatch.setattr(copies, "_TASK_ROWS", 100)
    df = spark.range(4000).selectExpr("id", "if(id % 5 = 0, NULL, id % 3001) AS key")
    grouped_df = copies.aggregate_duplicates(df, ["key"], F.min("id"), in_ranges)
    assert to_multiset(grouped_df) == to_multiset(df.groupBy("key").agg(F.min("id")))
    assert max(to_multiset(grouped_df.select(F.spark_partition_id())).values()) < 150


def test_range_partitioning_splits_skewed_leading_key_without_sampling(
    spark, monkeypatch, count_reads
):
    monkeypatch.setattr(copies, "_TASK_ROWS", 100)
    df = spark.range(4000).selectExpr("if(id < 2000, NULL, id div 500) AS hour", "id")
    instrumented_df, rows_read = count_reads(df)
    grouped_df = copies.aggregate_duplicates(
        instrumented_df, ["hour", "id"], F.count("*"), in_ranges=True
    )
    assignments = grouped_df.select(
        "hour", "id", F.spark_partition_id().alias("task")
    ).toArrow()
    assert rows_read.value == 2 * 4000
    assert to_multiset(assignments.drop_columns("task")) == to_multiset(df)
    assert max(to_multiset(assignments.select(["task"])).values()) < 150
    hours_per_partition = Counter(
        partition_id
        for partition_id, _ in to_multiset(assignments.select(["task", "hour"]))
    )
    assert max(hours_per_partition.values()) <= 2


def test_delivery_report_avoids_map_side_aggregation_of_full_events(spark):
    report_df = summarize_daily_deliveries(
        events(spark, [play(), play(), play(ts=None)])
    )
    assert not aggregates_before_shuffling(report_df, "useragent")
    assert to_multiset(report_df.select("first_seen", "repeated")) == {(2, 1): 1}
