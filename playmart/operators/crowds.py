"""Shared-token counts that stay compact when many owners have identical sets of common tokens.

Three very large sessions with the same thousand artists produce half a million equivalent pairs.
Such owners form a group, identified by the `crowd` column. Common-token overlap is counted once
per group, and only pairs that also share a rare token are stored explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.blocks import Blocks
from playmart.operators.cooccurrence import count_pairs, count_shared_tokens
from playmart.operators.holders import TILE, TokenFrequencies
from playmart.operators.joins import adaptive_join
from playmart.operators.ranking import top_n_per_key
from playmart.sources.scratch import materialise

SMALLEST_CROWD = 32


@dataclass(frozen=True)
class SharedTokens:
    """All pairs of owners that meet the minimum token overlap.

    `members` has each grouped `owner`, its group id `crowd` (the smallest owner in the group) and
    the group `size`; it is None if there are no groups. `blocks` has the `shared` common-token
    count for `a` <= `b`, each a group or an ungrouped owner, which applies to all pairs between
    them. `pairs` has the owners `a` < `b` whose `shared` count exceeds the count implied by
    `blocks`, which is stored as `in_block`.
    """

    pairs: DataFrame
    members: DataFrame | None = None
    blocks: DataFrame | None = None

    def contenders(self, token_counts: DataFrame, limit: int) -> DataFrame:
        """Return directed candidate pairs that include each owner's `limit` nearest neighbours.

        Each row has `a`, `b`, `shared` and the Jaccard `similarity`. Neighbours with equal overlap
        are ranked by fewest tokens (`count` in `token_counts`), then by smallest owner. The top
        `limit` + 1 are selected because they may include the owner itself.
        """
        if self.members is None:
            return _symmetrize_pairs(
                _add_similarity(self.pairs, token_counts), "similarity"
            )
        explicit_pairs = _symmetrize_pairs(self.pairs)
        owners = materialise(self.with_crowd(token_counts, "owner"))
        order_by = ["count", "owner"]
        top_members = top_n_per_key(
            owners.withColumnRenamed("crowd", "b"), ["b"], order_by, limit + 1
        )
        candidates = adaptive_join(
            _symmetrize_pairs(self.blocks).distinct(), top_members, ["b"]
        )
        nearest = top_n_per_key(candidates, ["a", "shared"], order_by, limit + 1)
        implicit_pairs = adaptive_join(
            owners, nearest.selectExpr("a AS crowd", "owner AS b", "shared"), ["crowd"]
        )
        pairs = (
            explicit_pairs.unionByName(
                implicit_pairs.selectExpr("owner AS a", "b", "shared").filter("a != b")
            )
            .groupBy("a", "b")
            .agg(F.max("shared").alias("shared"))
        )
        return _add_similarity(pairs, token_counts)

    def nodes(self) -> DataFrame:
        """Map each `owner` in a block to its group (`crowd`) and its representative graph `node`.

        An owner in an explicit pair is its own node. The remaining members of a group have
        identical edges, so the smallest of them represents them all.
        """
        ungrouped = _get_distinct_owners(self.blocks).join(
            self.members, "owner", "left_anti"
        )
        owners = self.members.select("owner", "crowd").union(
            ungrouped.select("owner", "owner")
        )
        equivalent_owners = owners.join(
            _get_distinct_owners(self.pairs), "owner", "left_anti"
        )
        representatives = equivalent_owners.groupBy("crowd").agg(
            F.min("owner").alias("node")
        )
        explicit_nodes = owners.join(
            _get_distinct_owners(self.pairs), "owner"
        ).withColumn("node", F.col("owner"))
        return materialise(
            explicit_nodes.unionByName(
                adaptive_join(equivalent_owners, representatives, ["crowd"])
            )
        )

    def graph(self, nodes: DataFrame) -> tuple[DataFrame, Blocks]:
        """Build (`src`, `dst`, `weight`) edges and blocks of `nodes` that sum to each pair's overlap."""
        edges = self.pairs.selectExpr(
            "a AS src", "b AS dst", "shared - in_block AS weight"
        )
        member_counts = nodes.groupBy("node", "crowd").agg(F.count("*").alias("size"))
        group_edges = (
            _symmetrize_pairs(self.blocks).distinct().toDF("crowd", "other", "weight")
        )
        return edges, Blocks(materialise(member_counts), materialise(group_edges))

    def strengths(self) -> DataFrame:
        """Return each paired `owner` with its `strength`, the sum of `shared` over all its pairs."""
        # Within its own group, a member is paired with every member except itself.
        contributions = self._sized_blocks().selectExpr(
            "stack(2, a, shared * size_b, b, shared * if(a = b, -1, size_a)) AS (crowd, shared)"
        )
        per_member = contributions.groupBy("crowd").agg(F.sum("shared").alias("shared"))
        implicit_weights = per_member.join(self.members, "crowd", "left").selectExpr(
            "coalesce(owner, crowd) AS owner", "shared"
        )
        explicit_weights = self.pairs.selectExpr(
            "explode(array(a, b)) AS owner", "shared - in_block AS shared"
        )
        return (
            explicit_weights.unionByName(implicit_weights)
            .groupBy("owner")
            .agg(F.sum("shared").alias("strength"))
        )

    def with_crowd(self, rows: DataFrame, owner_col: str) -> DataFrame:
        """Add each owner's group id (`crowd`) and `size`; an ungrouped owner is a group of one."""
        joined = adaptive_join(
            rows,
            self.members.withColumnRenamed("owner", owner_col),
            [owner_col],
            "left",
        )
        return joined.withColumn("crowd", F.coalesce("crowd", owner_col)).fillna(
            {"size": 1}
        )

    def _sized_blocks(self) -> DataFrame:
        blocks = self.blocks
        for side in ("a", "b"):
            blocks = self.with_crowd(blocks, side).drop("crowd")
            blocks = blocks.withColumnRenamed("size", f"size_{side}")
        return blocks


def find_shared(
    holdings: DataFrame,
    at_least: int,
    common_from: int = TILE,
    closest: int | None = None,
) -> SharedTokens:
    """Find owner pairs that share `at_least` tokens, given distinct (`owner`, `token`) rows.

    With `closest`, the result is valid only for `contenders` up to that limit: a pair of ungrouped
    owners is omitted if both have that many nearer neighbours.
    """
    frequencies = TokenFrequencies.of(holdings, common_from)
    common = frequencies.common(holdings)
    if (
        not frequencies.has_common
        or (members := _find_group_members(common, at_least)).isEmpty()
    ):
        return SharedTokens(
            count_shared_tokens(holdings, at_least, common_from, closest, frequencies)
        )

    ungrouped = materialise(holdings.join(members, "owner", "left_anti"))
    partial_result = SharedTokens(
        count_shared_tokens(ungrouped, at_least, common_from, closest), members
    )
    representative_tokens = partial_result.with_crowd(common, "owner").filter(
        "owner = crowd"
    )
    group_tokens = representative_tokens.filter("size > 1").selectExpr(
        "token", "owner AS other"
    )
    overlaps = materialise(
        adaptive_join(representative_tokens, group_tokens, ["token"])
        .filter("size = 1 OR owner <= other")
        .groupBy(
            F.least("owner", "other").alias("low"),
            F.greatest("owner", "other").alias("high"),
        )
        .agg(F.count("*").alias("overlap"))
    )

    rare_pairs = count_pairs(holdings, frequencies, involving=members)
    rare_pairs = partial_result.with_crowd(rare_pairs, "a").withColumnsRenamed(
        {"crowd": "other", "size": "other_size"}
    )
    rare_pairs = partial_result.with_crowd(rare_pairs, "b").filter(
        "size > 1 OR other_size > 1"
    )
    join_keys = {"low": F.least("crowd", "other"), "high": F.greatest("crowd", "other")}
    grouped_pairs = (
        adaptive_join(
            rare_pairs.withColumns(join_keys), overlaps, list(join_keys), "left"
        )
        .fillna({"overlap": 0})
        .selectExpr(
            "a",
            "b",
            "shared + overlap shared",
            f"if(overlap < {at_least}, 0, overlap) in_block",
        )
        .filter(F.col("shared") >= at_least)
    )
    ungrouped_pairs = partial_result.pairs.selectExpr(
        "a", "b", "shared", "0 AS in_block"
    )
    pairs = materialise(grouped_pairs.unionByName(ungrouped_pairs))
    blocks = overlaps.filter(F.col("overlap") >= at_least).toDF("a", "b", "shared")
    return SharedTokens(pairs, members, blocks)


def _find_group_members(common: DataFrame, at_least: int) -> DataFrame:
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "token")).alias(f"hash{seed}")
        for seed in (1, 2)
    ]
    signatures = common.groupBy("owner").agg(F.count("*").alias("tokens"), *hashes)
    signatures = signatures.filter(F.col("tokens") >= at_least)
    signature_cols = ["tokens", "hash1", "hash2"]
    groups = signatures.groupBy(*signature_cols).agg(
        F.min("owner").alias("crowd"), F.count("*").alias("size")
    )
    large_groups = groups.filter(F.col("size") >= SMALLEST_CROWD)
    return materialise(
        adaptive_join(signatures, large_groups, signature_cols).drop(*signature_cols)
    )


def _add_similarity(pairs: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Add Jaccard `similarity`, unless it was already computed when the pairs were ranked."""
    if "similarity" in pairs.columns:
        return pairs
    for side in ("a", "b"):
        pairs = adaptive_join(pairs, token_counts.toDF(side, f"tokens_{side}"), [side])
    similarity = "shared / (tokens_a + tokens_b - shared) AS similarity"
    return pairs.selectExpr("a", "b", "shared", similarity)


def _symmetrize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared", *extra_cols)


def _get_distinct_owners(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) AS owner").distinct()
