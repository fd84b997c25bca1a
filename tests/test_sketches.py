import math
from collections import defaultdict

import pytest

from playmart.analytics import jobs, sketches, sql
from playmart.functions.calendar import DAY_MS
from tests.comparing import to_multiset, run_sql
from tests.rows import SUNDAY_MS


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_listener_estimates_are_within_tolerance_and_play_counts_are_exact(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    exact = {
        row[:3]: row[3]
        for row in to_multiset(run_sql(sql.EXACT_LISTENERS_ROLLUP, data_dir))
    }
    estimated = {
        row[:3]: row[3]
        for row in to_multiset(jobs.approx_listeners_rollup(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_high_cardinality_sketches_have_bounded_size_and_merge_correctly(spark):
    events_df = spark.range(900_000).selectExpr(
        "'NextSong' AS page",
        "'Bo' AS artist",
        "id div 3 + 1 AS userid",
        f"{SUNDAY_MS} + id % 4 * {DAY_MS} AS ts",
    )
    daily_sketches_df = sketches.build_daily_listener_sketches(events_df)
    assert max(len(row.sketch) for row in daily_sketches_df.collect()) < 17_000
    for row in sketches.roll_up_listeners(daily_sketches_df).collect():
        assert (row.plays, row.listeners) == (900_000, pytest.approx(300_000, rel=0.03))


@pytest.mark.parametrize("data", ["large_sample_data", "awkward_data"])
def test_session_quantiles_are_observed_durations_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    for span in run_sql(sql.SESSION_SPANS, data_dir).to_pylist():
        durations[span["week_start"], span["paid"]].append(
            span["closed"] - span["opened"]
        )
    rows = jobs.approx_session_quantiles(spark, data_dir).collect()
    assert sorted((row.week_start, row.paid) for row in rows) == sorted(durations)
    for row in rows:
        sorted_durations = sorted(durations[row.week_start, row.paid])
        assert row.sessions == len(sorted_durations)
        for q, estimate in zip((0.5, 0.9, 0.99), (row.p50_ms, row.p90_ms, row.p99_ms)):
            min_rank = max(math.floor((q - 0.005) * len(sorted_durations)), 1)
            assert (
                estimate
                in sorted_durations[
                    min_rank - 1 : math.ceil((q + 0.005) * len(sorted_durations))
                ]
            )
