"""Artist co-occurrence and transition graphs built from listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import build_play_sequence
from playmart.functions.events import SESSION_KEY, all_not_null, is_known_play
from playmart.operators.communities import find_communities
from playmart.operators.crowds import find_shared
from playmart.operators.joins import adaptive_join
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import top_n_per_key
from playmart.sources.scratch import materialise

# Artist pairs with fewer shared sessions than this are treated as noise.
MIN_SHARED_SESSIONS = 3


def rank_related_artists(events: DataFrame, size: int = 10) -> DataFrame:
    """Return each artist's top `size` related artists by Jaccard similarity of their sessions."""
    artist_sessions = _build_artist_session_sets(events)
    session_counts = artist_sessions.groupBy("owner").count()
    pairs = find_shared(artist_sessions, MIN_SHARED_SESSIONS, closest=size).contenders(
        session_counts, size
    )
    related = pairs.selectExpr(
        "a AS artist", "b AS related_artist", "shared AS shared_sessions", "similarity"
    )
    ranked = top_n_per_key(
        related, ["artist"], [F.desc("similarity"), "related_artist"], size
    )
    return ranked.select(
        "artist", "position", "related_artist", "shared_sessions", "similarity"
    )


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Detect genre-like communities in the artist graph, weighted by shared session count.

    Artists in the same very large sessions are assigned individually unless their edges are
    identical.
    """
    overlaps = find_shared(_build_artist_session_sets(events), MIN_SHARED_SESSIONS)
    if overlaps.members is None:
        assignments = find_communities(overlaps.pairs.toDF("src", "dst", "weight"))
        return assignments.withColumnRenamed("node", "artist")

    nodes = overlaps.nodes()
    edges, blocks = overlaps.graph(nodes)
    node_communities = find_communities(edges, blocks=blocks).select(
        "node", "community"
    )
    artist_nodes = adaptive_join(overlaps.strengths(), nodes, ["owner"], "left")
    artist_nodes = artist_nodes.withColumn("node", F.coalesce("node", "owner"))
    assignments = materialise(adaptive_join(artist_nodes, node_communities, ["node"]))
    return adaptive_join(
        assignments, assignments.groupBy("community").count(), ["community"]
    ).selectExpr("owner AS artist", "strength", "community", "count AS community_size")


def compute_artist_pagerank(events: DataFrame) -> DataFrame:
    """Compute each played artist's PageRank and weighted in-degree in the transition graph."""
    transitions = materialise(
        build_play_sequence(events)
        .groupBy(F.col("artist").alias("src"), F.col("next.artist").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    edges = transitions.filter("src != dst")
    in_weights = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        pagerank(transitions.selectExpr("src AS node").distinct(), edges)
        .join(in_weights, "node", "left")
        .selectExpr("node AS artist", "score", "coalesce(in_weight, 0) AS in_weight")
    )


def _build_artist_session_sets(events: DataFrame) -> DataFrame:
    """Return the distinct pairs of artist (`owner`) and session (`token`)."""
    plays = events.filter(is_known_play() & all_not_null("sessionid", "artist"))
    artist_sessions = plays.selectExpr("artist AS owner", *SESSION_KEY).distinct()
    # Sort by artist so that repeated names compress well, on disk and in later shuffles.
    sorted_sessions = artist_sessions.sortWithinPartitions("owner", *SESSION_KEY)
    return materialise(
        sorted_sessions.select("owner", F.struct(*SESSION_KEY).alias("token"))
    )
