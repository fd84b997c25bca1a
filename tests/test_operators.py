"""Tests comparing the generic operators with window functions and brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.analytics.sessions import build_play_sequence
from playmart.operators import numbering, sequences
from playmart.operators.edit_join import edit_distance_join
from playmart.operators.joins import adaptive_join, repeat_rows, salted_join
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import ascending_nulls_last
from playmart.operators.sequences import (
    merge_spans,
    add_next_row,
    add_previous_row,
    add_running_totals,
)
from playmart.streaming.distinct import deduplicate_locally
from tests.comparing import to_multiset
from tests.rows import events, make_df, play


def largest_partition_share(df) -> float:
    sizes = Counter(
        row.at for row in df.withColumn("at", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def make_skewed_df(spark):
    """Build a DataFrame where half the rows share one hot key and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 != 0 THEN id % 500 END AS key"
    return spark.range(20_000, numPartitions=32).selectExpr(key_expr)


def test_number_rows_follows_sort_order_and_distributes_duplicates(
    spark, no_broadcasts
):
    numbered_df = number_rows(
        make_skewed_df(spark), "n", ascending_nulls_last("key"), start=5
    )
    rows = sorted((row.n, row.key is None, row.key) for row in numbered_df.collect())
    assert [row[0] for row in rows] == list(range(5, 20_005))
    assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)
    rows_per_file = numbered_df.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in rows_per_file) < 20_000 / 4


def test_numbering_without_order_skips_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id < 5 OR id >= 70")
    assert sorted(row.n for row in number_rows(df, "n").collect()) == list(range(1, 36))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [salted_join, adaptive_join])
def test_skew_joins_match_builtin_join(spark, no_broadcasts, join, how):
    left = make_skewed_df(spark)
    right = make_df(
        spark, "key bigint, value string", [(7, "a"), (7, "b"), (9, "c"), (None, "d")]
    )
    assert to_multiset(join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("join", [salted_join, adaptive_join])
def test_skew_joins_reject_mismatched_key_types(spark, join):
    with pytest.raises(TypeError):
        join(make_skewed_df(spark), make_df(spark, "key int", [(7,)]), ["key"], "inner")


def test_deduplicate_locally_removes_duplicates_within_partitions(spark):
    df = make_skewed_df(spark)
    deduplicated = to_multiset(deduplicate_locally(df))
    assert deduplicated.keys() == to_multiset(df).keys() and deduplicated[(7,)] == 32


def test_salted_join_distributes_hot_key(spark, no_broadcasts):
    left = make_skewed_df(spark)
    right = spark.range(500).selectExpr("id AS key")
    assert largest_partition_share(left.join(right, "key")) > 0.5
    assert largest_partition_share(salted_join(left, right, ["key"], "inner")) < 1 / 3


def test_adaptive_join_with_aggregate_splits_skewed_partition(
    spark, no_broadcasts, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    left = make_skewed_df(spark).withColumn("payload", F.uuid())
    counts_df = left.groupBy("key").count()
    assert largest_partition_share(left.join(counts_df, "key")) > 0.5
    assert largest_partition_share(adaptive_join(left, counts_df, ["key"])) < 1 / 4


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = [1, 2, 4095, 4096, 4097, 10_000]
    repeated_df = repeat_rows(
        make_df(spark, "id bigint, times bigint", zip(counts, counts)), "times"
    )
    assert to_multiset(repeated_df) == {(count,): count for count in counts}


def test_bucketed_sequences_match_window_functions(spark):
    rng = random.Random(1)
    row_keys = {
        (rng.choice([1, 1, 1, 2, rng.randrange(40)]), rng.randrange(900))
        for _ in range(600)
    }
    rows = [
        (*row_key, rng.choice([None, 1, 2]), rng.randint(-3, 3)) for row_key in row_keys
    ]
    df = make_df(spark, "key int, at int, value int, amount int", rows)
    window_args = (["key"], ["at"], F.expr("at div 10"))
    window = Window.partitionBy("key").orderBy("at")

    expected_df = df.withColumn("next", F.lead(F.struct("value")).over(window))
    actual_df = add_next_row(df, *window_args, ["value"])
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    expected_df = df.withColumn("previous", F.lag(F.struct("value")).over(window))
    actual_df = add_previous_row(df, *window_args, ["value"])
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    expected_df = df.withColumn("total", F.sum("amount").over(window))
    totals_df = add_running_totals(df, *window_args, {"total": F.col("amount")})
    assert to_multiset(totals_df) == to_multiset(expected_df)


def test_merge_spans_matches_sequential_interval_merge(spark):
    rng = random.Random(2)
    starts = [(rng.randrange(3), rng.randint(-1500, 1500)) for _ in range(400)]
    spans = [
        (key, start, start + rng.choice([0, 0, 3, 60]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, _ in sorted(spans):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + 10:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    df = make_df(spark, "key int, start bigint, end bigint, n bigint", spans)
    merged_df = merge_spans(df, ["key"], "start", "end", 10, ["n"])
    assert to_multiset(merged_df) == Counter(map(tuple, expected))


@pytest.mark.parametrize("crowded_from", [1, 4, 1000])
def test_edit_distance_join_matches_brute_force(spark, crowded_from):
    rng = random.Random(3)

    def make_strings_df(column):
        words = ("".join(rng.choices("aab🎵", k=rng.randrange(11))) for _ in range(400))
        return make_df(
            spark, f"block int, {column} string", {(rng.randrange(2), w) for w in words}
        )

    probes_df = make_strings_df("probe")
    targets_df = make_strings_df("target")
    pairs_df = probes_df.join(targets_df, "block").withColumn(
        "distance", F.levenshtein("probe", "target")
    )
    assert to_multiset(
        edit_distance_join(probes_df, targets_df, crowded_from)
    ) == to_multiset(pairs_df.filter("distance <= 2"))


def test_session_with_hot_timestamp_is_split_into_ranges(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(sequences, "_STRETCH_ROWS", 50)
    plays = [play(song=f"{number:03}") for number in range(400)] * 2
    rows = (
        build_play_sequence(events(spark, plays))
        .select("song", "next.song", "stretch")
        .collect()
    )
    expected = [(f"{number:03}", f"{number + 1:03}") for number in range(399)] + [
        ("399", None)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({row.stretch for row in rows}) == 8


@pytest.mark.parametrize("easy_rows", [10, 10_000], ids=["hot bucket", "even buckets"])
def test_number_by_buckets_matches_global_row_number(spark, monkeypatch, easy_rows):
    monkeypatch.setattr(numbering, "_EASY_TASK_ROWS", easy_rows)
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 500, 9) - 100) AS ts", "id % 2 tie"
    )
    order = ascending_nulls_last("ts", "tie")
    numbered_df = numbering.number_by_buckets(df, "n", order, F.expr("ts div 10"))
    assert to_multiset(numbered_df) == to_multiset(
        df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    )
    assert bool(numbered_df.inputFiles()) == (easy_rows == 10)
