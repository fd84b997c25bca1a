"""Find all pairs of strings within edit distance two without a cross join.

Two edits leave one of a target's three segments intact and nearly in place (Li et al., Pass-Join,
VLDB 2011), so candidates come from an equi-join on segments. A segment that many targets share,
like the prefix of "Untitled Track 17", is a hot key that would match them all. Strings with such a
segment are instead joined on their variants with up to two characters deleted, which only similar
strings share. Both strategies are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import adaptive_join

MAX_EDITS = 2


def _build_segment_key_sql(
    text_col: str, target_length: str, segment_index: str, shift: str
) -> str:
    """Build SQL that hashes the substring of `text_col` aligned with one of a target's segments."""
    start = f"{target_length} * {segment_index} div 3"
    end = f"{target_length} * ({segment_index} + 1) div 3"
    segment = f"substr({text_col}, {start} + {shift} + 1, {end} - {start})"
    return f"xxhash64(block, {target_length}, {segment_index}, {segment})"


_TARGET_SEGMENTS = f"""
    transform(array(0, 1, 2), part -> {_build_segment_key_sql("target", "length(target)", "part", "0")})"""

# The first segment aligns with the start, the last with the end, and the middle shifts by at most 1.
_PROBE_SEGMENTS = f"""
    array_distinct(flatten(transform(
        sequence(greatest(length(probe) - {MAX_EDITS}, 0), length(probe) + {MAX_EDITS}),
        size -> array(
            {_build_segment_key_sql("probe", "size", "0", "0")},
            {_build_segment_key_sql("probe", "size", "1", "-1")},
            {_build_segment_key_sql("probe", "size", "1", "0")},
            {_build_segment_key_sql("probe", "size", "1", "1")},
            {_build_segment_key_sql("probe", "size", "2", "length(probe) - size")}))))"""


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, hot_key_threshold: int = 200
) -> DataFrame:
    """Fuzzy-join distinct (`block`, `probe`) and (`block`, `target`) rows, adding their `distance`.

    Strings are matched only within a block, and other columns are passed through. Segments with at
    least `hot_key_threshold` targets use deletion variants; this affects performance only.
    """
    target_keys = targets.withColumn("key", F.explode(F.expr(_TARGET_SEGMENTS)))
    probe_keys = probes.withColumn("key", F.explode(F.expr(_PROBE_SEGMENTS)))
    hot_keys = (
        target_keys.groupBy("key").count().filter(F.col("count") >= hot_key_threshold)
    )

    def build_join_keys(segment_keys: DataFrame, text_col: str) -> DataFrame:
        skewed_rows = (
            adaptive_join(segment_keys, hot_keys, ["key"], "left_semi")
            .drop("key")
            .distinct()
        )
        unskewed_rows = adaptive_join(segment_keys, hot_keys, ["key"], "left_anti")
        return unskewed_rows.unionByName(_generate_deletion_keys(skewed_rows, text_col))

    return (
        adaptive_join(
            build_join_keys(probe_keys, "probe"),
            build_join_keys(target_keys, "target"),
            ["block", "key"],
        )
        .drop("key")
        .withColumn("distance", F.levenshtein("probe", "target"))
        .filter(F.col("distance") <= MAX_EDITS)
        .distinct()
    )


def _generate_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Generate a join `key` for each variant of `text_col` with zero, one or two characters deleted."""
    variants = df.selectExpr("*", f"{text_col} AS variant", "1 AS deleted_at")
    for _ in range(MAX_EDITS):
        # Deleting past the end is a no-op, which preserves the variants with fewer deletions.
        positions = F.explode(F.sequence("deleted_at", F.length("variant") + 1))
        variants = variants.withColumn("deleted_at", positions).withColumn(
            "variant", F.overlay("variant", F.lit(""), "deleted_at", 1)
        )
    return variants.select(
        *df.columns, F.xxhash64("block", "variant").alias("key")
    ).distinct()
