"""Weighted PageRank, iterated until every score converges within a guaranteed error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import adaptive_join
from playmart.operators.numbering import number_rows
from playmart.sources.scratch import materialise, materialise_with_metrics

_STEPS_PER_CHECKPOINT = 6

# Approximate edges per adjacency list chunk, so a high-degree node does not become one huge row.
_LIST_EDGES = 1024


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute a `score` for each distinct `node` from edges of `src`, `dst` and positive `weight`.

    The random walk teleports to a uniformly chosen node with probability 1 - `damping`, and always
    from a dangling node. Scores are proportional to the solution of x = 1 + damping * P'x, which
    needs no global sum per iteration. If an iteration changes no x by more than e, each x has a
    relative error of at most e, so stopping at half of `tolerance` bounds every score's relative
    error.
    """
    out_weights_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("leaving"),
        F.ceil(F.count("*") / _LIST_EDGES).alias("lists"),
    )
    node_ids_df = number_rows(
        nodes_df.select("node").join(out_weights_df, "node", "left"), "id"
    )
    adjacency_df = _build_adjacency_lists(node_ids_df, edges_df)
    n_nodes = node_ids_df.count()
    ranks_df = node_ids_df.selectExpr("id AS src", "1D AS x")
    scale, total = 1 / (1 - damping), 1.0

    while n_nodes:
        ranks_df = ranks_df.select("src", (F.col("x") * scale).alias("x"))
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks_df = _run_iteration(adjacency_df, ranks_df, damping)
        ranks_df, metrics = materialise_with_metrics(
            ranks_df,
            total=F.sum("x"),
            jumping=F.sum(
                F.col("x") * F.when(F.col("is_sink"), 1).otherwise(1 - damping)
            ),
            moved=F.max(F.abs(F.col("x") - F.col("before"))),
        )
        total = metrics["total"]
        if metrics["moved"] <= tolerance / (2 + tolerance):
            break
        # At convergence, outgoing and incoming teleport mass are equal. Rescaling to restore this
        # removes the slowest-decaying error component.
        scale = n_nodes / metrics["jumping"]
    node_ranks_df = node_ids_df.join(ranks_df.withColumnRenamed("src", "id"), "id")
    return node_ranks_df.select("node", (F.col("x") / total).alias("score"))


def _build_adjacency_lists(node_ids_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Materialise each `src`'s `targets` and `weights` by node ID, for reuse in every iteration."""
    targets_df = node_ids_df.selectExpr("node AS dst", "id AS target")
    sources_df = node_ids_df.withColumnRenamed("node", "src")
    adjacency_df = (
        adaptive_join(adaptive_join(edges_df, targets_df, ["dst"]), sources_df, ["src"])
        .groupBy("id", "leaving", F.pmod(F.xxhash64("target"), "lists"))
        .agg(F.collect_list(F.struct("target", "weight")).alias("moves"))
        .selectExpr(
            "id AS src", "moves.target AS targets", "moves.weight AS weights", "leaving"
        )
    )
    # Zero-weight self-loops keep every node in each iteration and carry its previous rank forward.
    self_loops_df = node_ids_df.selectExpr(
        "id AS src", "array(id) targets", "array(0) weights", "leaving"
    )
    return materialise(adjacency_df.unionByName(self_loops_df))


def _run_iteration(links: DataFrame, ranks_df: DataFrame, damping: float) -> DataFrame:
    return (
        adaptive_join(links, ranks_df.select("src", "x"), ["src"])
        .selectExpr(
            "src",
            "x",
            "leaving",
            "inline(arrays_zip(targets, weights)) AS (dst, weight)",
        )
        .selectExpr(
            "*", "coalesce(weight / leaving, 0D) AS share", "leaving IS NULL AS is_sink"
        )
        .groupBy("dst")
        .agg(
            F.expr(f"1 + {damping}D * sum(share * x) AS x"),
            F.expr("max(x) FILTER (WHERE src = dst) AS before"),
            F.expr("max(is_sink) AS is_sink"),
        )
        .withColumnRenamed("dst", "src")
    )
