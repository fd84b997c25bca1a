"""Implicit all-pairs edges between groups, with weights computed from the group sizes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise


@dataclass(frozen=True)
class Blocks:
    """A compressed representation of the edges within and between groups.

    `parts` has the number of members (`size`) of each group (`crowd`) that a `node` represents.
    `ties` has the edge `weight` between each member of `crowd` and each member of `other`, in both
    directions. A group with several members also has a single row pairing it with itself.
    """

    parts: DataFrame
    ties: DataFrame

    def strengths(self) -> DataFrame:
        """Return (`node`, `strength`) rows that sum to each node's weighted degree."""
        sizes = self.parts.groupBy(F.col("crowd").alias("other")).agg(
            F.sum("size").alias("size")
        )
        per_member = adaptive_join(self.ties, sizes, ["other"]).groupBy("crowd")
        per_member = per_member.agg(
            F.expr("sum(weight * (size - if(crowd = other, 1, 0))) AS weight")
        )
        return adaptive_join(self.parts, per_member, ["crowd"]).selectExpr(
            "node", "size * weight AS strength"
        )

    def merged(self, membership: DataFrame) -> Blocks:
        """Return the blocks with each `community` contracted into a single node."""
        labelled = adaptive_join(
            self.parts, membership.select("node", "community"), ["node"]
        )
        parts = labelled.groupBy(F.col("community").alias("node"), "crowd")
        return Blocks(materialise(parts.agg(F.sum("size").alias("size"))), self.ties)

    def pulls(self) -> DataFrame:
        """Return the total weight (`pull`) from one member of a `crowd` to all members of a `node`."""
        joined = adaptive_join(
            self.parts.withColumnRenamed("crowd", "other"), self.ties, ["other"]
        )
        return joined.groupBy("crowd", "node").agg(F.expr("sum(size * weight) AS pull"))

    @cached_property
    def own_pulls(self) -> DataFrame:
        """Rows of (`node`, `weight`) that sum to the weight between each node and its own members."""
        self_weights = adaptive_join(self.parts, self.pulls(), ["crowd", "node"])
        return materialise(self_weights.selectExpr("node", "size * pull AS weight"))

    def spanning_edges(self, membership: DataFrame) -> DataFrame:
        """Return a sparse set of (`src`, `dst`) edges that preserves connectivity in each community."""
        labelled = adaptive_join(
            self.parts, membership.select("node", "community"), ["node"]
        )
        hubs = materialise(
            labelled.groupBy("community", "crowd").agg(F.min("node").alias("dst"))
        )
        spokes = adaptive_join(labelled, hubs, ["community", "crowd"]).selectExpr(
            "node AS src", "dst"
        )
        adjacent_groups = adaptive_join(hubs, self.ties, ["crowd"])
        hub_edges = adaptive_join(
            adjacent_groups,
            hubs.toDF("community", "other", "src"),
            ["community", "other"],
        )
        return spokes.unionByName(hub_edges.select("src", "dst"))
