"""Modularity-based community detection using a parallel Louvain method.

Nodes move simultaneously to the neighbouring community with the highest gain, and the resulting
communities become the nodes of the next level (Blondel et al., 2008; Lu, Halappanavar and
Kalyanaraman, 2015). Integer weights and hash-based choices make the result deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.blocks import Blocks
from playmart.operators.components import connected_components
from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise, materialise_with_metrics

# Simultaneous moves can cancel out, so only a fraction of the nodes moves per iteration. The
# next fraction is used after an iteration with insufficient gain.
_MOVE_FRACTIONS = (0.8, 0.4, 0.2)


@dataclass(frozen=True)
class _MoveEvaluation:
    """A membership with each node's `preferred` community and the estimated total gain (`promise`)."""

    membership: DataFrame
    modularity: float
    promise: float


def find_communities(
    edges: DataFrame, min_gain: float = 0.005, blocks: Blocks | None = None
) -> DataFrame:
    """Detect communities from undirected edges, each given once as `src`, `dst` and integer `weight`.

    Returns each `node` with its `strength`, its `community` (labelled by its smallest node id) and
    the `community_size`. Every community is connected. Iteration stops once the modularity gain
    falls below `min_gain`. The implicit edge weights in `blocks` are added to those of `edges`.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    arcs = materialise(symmetric_edges)
    strengths = arcs.selectExpr("src AS node", "weight AS strength")
    if blocks:
        strengths = strengths.unionByName(blocks.strengths())
    singletons, total_weight = _init_singleton_communities(strengths)
    level_arcs = arcs
    level_blocks = blocks
    membership = singletons
    while total_weight:
        # Pairing up the nodes of an n-clique yields only 1/n of the gain from merging them all.
        min_level_gain = min_gain / level_blocks.parts.count() if blocks else min_gain
        level_membership, gain = _move_nodes(
            level_arcs, level_blocks, singletons, total_weight, min_gain, min_level_gain
        )
        if gain < min_level_gain:
            break
        membership = materialise(_relabel(membership, "community", level_membership))
        contracted = _relabel(
            _relabel(level_arcs, "src", level_membership), "dst", level_membership
        )
        level_arcs = materialise(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        level_blocks = level_blocks and level_blocks.merged(level_membership)
        singletons, _ = _init_singleton_communities(
            level_membership.selectExpr("community AS node", "strength")
        )

    # Moving a node can disconnect its community; splitting it into components improves modularity.
    endpoints = arcs.filter("src < dst").selectExpr(
        "src", "dst", "src AS home", "dst AS away"
    )
    internal_edges = _relabel(
        _relabel(endpoints, "home", membership), "away", membership
    ).filter("home = away")
    if blocks:
        internal_edges = internal_edges.select("src", "dst").unionByName(
            blocks.spanning_edges(membership)
        )
    components = connected_components(
        membership.select("node", "strength"), internal_edges
    )
    return components.toDF("node", "strength", "community", "community_size")


def _init_singleton_communities(strengths: DataFrame) -> tuple[DataFrame, int | None]:
    """Return a membership with one community per node, and the sum of all strengths."""
    nodes = strengths.groupBy("node").agg(F.sum("strength").alias("strength"))
    singletons, metrics = materialise_with_metrics(
        nodes.withColumn("community", F.col("node")), weight=F.sum("strength")
    )
    return singletons, metrics["weight"]


def _relabel(df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
    labels = membership.selectExpr(f"node AS {column}", "community AS _label")
    return (
        adaptive_join(df, labels, [column])
        .drop(column)
        .withColumnRenamed("_label", column)
    )


def _move_nodes(
    arcs: DataFrame,
    blocks: Blocks | None,
    singletons: DataFrame,
    total_weight: int,
    min_gain: float,
    min_level_gain: float,
) -> tuple[DataFrame, float]:
    """Run one level's local moving phase and return the best membership and its modularity gain.

    If the estimated gain is small, the `min_gain` threshold is lowered, down to `min_level_gain`.
    """
    best = initial = _evaluate_moves(arcs, blocks, singletons, total_weight)
    min_gain = max(min_level_gain, min(min_gain, initial.promise / 10))
    fractions = list(_MOVE_FRACTIONS)
    for iteration in count():
        if best.promise < min_gain or not fractions:
            break
        sample_value = F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(1000)) / 1000
        new_community = F.when(
            sample_value < (fractions[0] if iteration else 1), F.col("preferred")
        )
        new_membership = best.membership.withColumn(
            "community", new_community.otherwise(F.col("community"))
        )
        candidate = _evaluate_moves(arcs, blocks, new_membership, total_weight)
        if candidate.modularity < best.modularity + min_gain:
            fractions.pop(0)
        best = max(best, candidate, key=lambda evaluation: evaluation.modularity)
    return best.membership, best.modularity - initial.modularity


def _evaluate_moves(
    arcs: DataFrame, blocks: Blocks | None, membership: DataFrame, total_weight: int
) -> _MoveEvaluation:
    """Compute the modularity and each node's gain from joining each neighbouring community.

    The gain is the node's edge weight (`link`) to the candidate community (`option`), minus the
    weight expected under the null model.
    """
    totals = membership.groupBy("community").agg(F.sum("strength").alias("total"))
    members = adaptive_join(
        membership.select("node", "strength", "community"), totals, ["community"]
    )
    dst_communities = members.selectExpr(
        "node AS dst",
        "community AS option",
        "total AS option_total",
        "total = strength AS is_lone",
    )
    self_loops = membership.selectExpr("node AS src", "node AS dst", "0L AS weight")
    candidates = (
        adaptive_join(
            arcs.filter("src != dst").unionByName(self_loops), dst_communities, ["dst"]
        )
        .groupBy(F.col("src").alias("node"), "option", "option_total", "is_lone")
        .agg(F.sum("weight").alias("link"))
    )
    gain = f"link - strength / {total_weight} * (option_total - if(stays, strength, 0))"
    # Between two singletons, only the lower-strength node may move, or they would swap communities.
    outranks_candidate = "(option_total, option) < (total, community)"
    if blocks:
        candidates, members = _add_block_candidates(candidates, membership, blocks)
        # An anchor is a candidate for other nodes but not vice versa, so they must move to it.
        outranks_candidate = (
            "(option_is_anchor, option_total, option) < (is_anchor, total, community)"
        )
    is_singleton_swap = f"is_lone AND total = strength AND {outranks_candidate}"
    scored, metrics = materialise_with_metrics(
        adaptive_join(candidates, members, ["node"])
        .filter(f"NOT ({is_singleton_swap})")
        .selectExpr("*", "option = community AS stays", f"{gain} AS gain")
        .groupBy("node", "strength", "community", "total")
        .agg(
            F.expr(
                "max(struct(gain, stays, hash(option), option)).option AS preferred"
            ),
            F.expr("max(gain) - max(gain) FILTER (WHERE stays) AS promise"),
            F.expr("max(link) FILTER (WHERE stays) AS inside"),
        ),
        inside=F.sum("inside"),
        promise=F.expr("sum(CAST(promise AS decimal(24,6)))"),
        expected=F.expr(
            "sum(CAST(strength AS decimal(18,0)) * CAST(total AS decimal(19,0)))"
        ),
    )
    modularity = (
        metrics["inside"] / total_weight - int(metrics["expected"]) / total_weight**2
    )
    return _MoveEvaluation(
        scored, modularity, 2 * float(metrics["promise"]) / total_weight
    )


def _add_block_candidates(
    candidates: DataFrame, membership: DataFrame, blocks: Blocks
) -> tuple[DataFrame, DataFrame]:
    """Add the weights and communities implied by `blocks`, and return the candidates and members.

    Among communities with equal edge weight to a group, its members gain most from the one with
    the lowest total strength. Only that one, the *anchor*, is added as a candidate for all of
    them, which avoids expanding the group into pairs.
    """
    nodes = membership.select("node", "strength", "community")
    totals = nodes.groupBy("community").agg(
        F.sum("strength").alias("total"), (F.count("*") == 1).alias("is_lone")
    )
    block_weights = blocks.merged(nodes).pulls().withColumnRenamed("node", "community")
    anchors = materialise(
        adaptive_join(block_weights, totals, ["community"])
        .groupBy("crowd", "pull")
        .agg(F.expr("min(struct(total, community)).community AS community"))
    )
    anchor_flags = anchors.selectExpr("community", "true AS is_anchor").distinct()
    totals = materialise(
        totals.join(anchor_flags, "community", "left").fillna({"is_anchor": False})
    )

    explicit_links = candidates.selectExpr("node", "option AS community", "link")
    anchor_links = adaptive_join(blocks.parts, anchors, ["crowd"]).selectExpr(
        "node", "community", "0L AS link"
    )
    self_corrections = adaptive_join(blocks.own_pulls, nodes, ["node"]).selectExpr(
        "node", "community", "-weight link"
    )
    links = (
        explicit_links.unionByName(anchor_links)
        .unionByName(self_corrections)
        .groupBy("node", "community")
    )
    links = adaptive_join(
        links.agg(F.sum("link").alias("link")), blocks.parts, ["node"], "left"
    )
    links = (
        adaptive_join(links, block_weights, ["crowd", "community"], "left")
        .groupBy("node", "community")
        .agg(F.expr("max(link) + zeroifnull(sum(size * pull)) AS link"))
    )
    column_mapping = {
        "community": "option",
        "total": "option_total",
        "is_anchor": "option_is_anchor",
    }
    return (
        adaptive_join(links, totals, ["community"]).withColumnsRenamed(column_mapping),
        adaptive_join(nodes, totals.drop("is_lone"), ["community"]),
    )
