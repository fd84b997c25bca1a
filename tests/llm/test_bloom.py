import pytest
from pyspark.sql import functions as F

from playmart.llm import bloom
from playmart.llm.bloom import BlockedBloomFilter, bloom_filtered_join
from playmart.sources.frames import estimate_size_bytes
from playmart.sources.scratch import materialise
from tests.comparing import to_multiset
from tests.plan_rules import get_physical_plan


@pytest.fixture(params=[True, False], ids=["broadcast", "too large"])
def fits(request, monkeypatch):
    if not request.param:
        monkeypatch.setattr(bloom, "MAX_BROADCAST_BYTES", 0)
    return request.param


def test_no_false_negatives_and_few_false_positives(spark, fits):
    bloom_filter = BlockedBloomFilter(spark.range(10_000), F.xxhash64("id"), 10_000)
    candidates_df = bloom_filter.possible_hits(spark.range(110_000), F.xxhash64("id"))
    assert ("Broadcast" in get_physical_plan(candidates_df)) == fits
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 300


def test_join_avoids_shuffle_just_under_broadcast_threshold(spark, configure):
    right_df = spark.range(0, 9000, 9, 1).toDF("key")
    size_bytes = estimate_size_bytes(materialise(right_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": str(size_bytes + 50)})
    joined_df = bloom_filtered_join(
        spark.range(50_000).toDF("key"), right_df, ["key"], "left"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_regular_join(spark, fits, how):
    left_df = spark.range(5000).selectExpr("nullif(id % 4000, 7) AS key", "id")
    right_df = spark.range(0, 9000, 9).selectExpr("id AS key", "-id AS finding")
    assert to_multiset(
        bloom_filtered_join(left_df, right_df, ["key"], how)
    ) == to_multiset(left_df.join(right_df, "key", how))
