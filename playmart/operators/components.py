"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the first among itself and its neighbours under some ordering. A new
hash ordering removes a constant fraction of the nodes regardless of topology, so even a long chain
takes only a logarithmic number of passes, each on a smaller graph than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise, materialise_with_metrics

# A hub gets its neighbourhood's minimum label, so reusing the ordering contracts its star next pass.
_PASSES_PER_ORDERING = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component` (the smallest node id) and `component_size`.

    `edges` are undirected (`src`, `dst`) pairs; duplicates and self-loops are ignored. Other
    columns of `nodes` are passed through.
    """
    contractions = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        parents = _choose_parents(edges, seed=len(contractions) // _PASSES_PER_ORDERING)
        contractions.append(parents)
        for endpoint in ("src", "dst"):
            edges = _replace_with_parents(edges, endpoint, parents)
        edges, edge_count = _deduplicate_edges(edges)

    # Compose the contractions in reverse, smallest first, so each large one is joined only once.
    labelled = nodes.withColumn("parent", F.col("node"))
    if contractions:
        roots = contractions.pop()
        for parents in reversed(contractions):
            roots = _replace_with_parents(parents, "parent", roots)
        labelled = materialise(_replace_with_parents(labelled, "parent", roots))
    components = labelled.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return adaptive_join(labelled, components, ["parent"]).drop("parent")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("src != dst").selectExpr(
        "least(src, dst) src", "greatest(src, dst) dst"
    )
    distinct_edges, metrics = materialise_with_metrics(
        canonical_edges.distinct(), links=F.count("*")
    )
    return distinct_edges, metrics["links"]


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    # The first passes order by node id, which immediately contracts edges to a minimum id.
    priorities = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in ("src", "dst")
    }
    candidates = [
        F.struct(priority.alias("priority"), F.col(endpoint).alias("node"))
        for endpoint, priority in priorities.items()
    ]
    return materialise(
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            F.least(*candidates).alias("offer"),
        )
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("parent"))
    )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    parent_lookup = parents.selectExpr(f"node AS {column}", "parent AS _up")
    joined = adaptive_join(df, parent_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_up", column)).drop("_up")
