"""Build track embeddings from session co-occurrence for song similarity search.

Each track is initialised with a pseudo-random vector. Repeatedly averaging the vectors per session
and then per track makes tracks with a shared audience converge (iterative random projection; Chen
et al., CIKM 2019). Unlike word2vec, this needs only joins and sums, and the vocabulary does not
have to fit on a single machine.

Sessions are hash-partitioned into blocks of bounded size. Each block receives its track vectors
once and emits one partial sum per track, which avoids shuffling the session vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    SESSION_KEY,
    TRACK_KEY,
    all_not_null,
    is_known_play,
    normalised_track,
)
from playmart.operators.joins import adaptive_join
from playmart.schemas import TableSpec
from playmart.session import compute_task_count
from playmart.sources.scratch import materialise

TRACK_VECTORS = TableSpec(
    "track_vectors",
    {
        "artist": "string",
        "song": "string",
        "plays": "bigint",
        "embedding": "array<double>",
    },
)

# Target (track, session) rows per block, and the track count at which a session is treated as
# skewed and processed across multiple tasks instead.
_BLOCK_ROWS = 2_000_000
_GIANT_SESSION = 50_000


def track_vectors(
    events: DataFrame, dimensions: int = 32, min_plays: int = 5, n_iterations: int = 3
) -> DataFrame:
    """Compute a unit vector for each normalised track with at least `min_plays` session plays."""
    play_counts = materialise(
        events.filter(is_known_play() & all_not_null("sessionid", *TRACK_KEY))
        .groupBy(*normalised_track(), F.xxhash64(*SESSION_KEY).alias("session"))
        .agg(F.count("*").alias("plays"))
        .withColumn("track", F.xxhash64(*TRACK_KEY))
    )
    tracks = materialise(
        play_counts.groupBy(*TRACK_KEY, "track")
        .agg(F.sum("plays").alias("plays"))
        .filter(F.col("plays") >= min_plays)
    )
    vector_cols = [f"x{i}" for i in range(dimensions)]
    init_exprs = [
        f"sqrt(plays) * hash(track, '{name}') / {2**31} AS {name}"
        for name in vector_cols
    ]
    sums_ddl = ", ".join(
        ["track bigint", *(f"{name} double" for name in ("weight", *vector_cols))]
    )

    session_tracks = play_counts.select("track", "session")
    session_sizes = session_tracks.groupBy("session").count()
    skewed_sessions = materialise(
        session_sizes.filter(F.col("count") >= _GIANT_SESSION)
    )
    has_skew = not skewed_sessions.isEmpty()
    skewed_rows = adaptive_join(
        session_tracks, skewed_sessions, ["session"], "left_semi"
    )
    n_blocks = compute_task_count(events.sparkSession, play_counts.count(), _BLOCK_ROWS)
    block_rows = adaptive_join(
        session_tracks, skewed_sessions, ["session"], "left_anti"
    ).withColumn("block", F.pmod("session", F.lit(n_blocks)).cast("int"))
    track_blocks = materialise(
        block_rows.groupBy("track")
        .agg(F.collect_set("block").alias("blocks"))
        .join(tracks.select("track", "plays"), "track", "left")
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_blocks, "block")

    def replicate_to_blocks(df: DataFrame) -> DataFrame:
        return partition_by_block(
            df.withColumn("block", F.explode("blocks")).drop("blocks")
        )

    def average_vectors(df: DataFrame, group_key: str) -> DataFrame:
        return df.groupBy(group_key).agg(
            *[F.expr(f"sum({x}) / sum(weight) AS {x}") for x in vector_cols]
        )

    def join_skewed_rows(vectors: DataFrame, join_key: str) -> DataFrame:
        return adaptive_join(skewed_rows, vectors, [join_key]).withColumn(
            "weight", F.lit(1.0)
        )

    vectors = tracks.selectExpr("track", *init_exprs)
    # Initial vectors depend only on the track and its play count, so compute them after the shuffle.
    block_vectors = replicate_to_blocks(
        track_blocks.filter(all_not_null("plays"))
    ).selectExpr("*", *init_exprs)
    for iterations_left in reversed(range(n_iterations)):
        cogrouped = (
            partition_by_block(block_rows)
            .groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
        )
        sums = cogrouped.applyInArrow(
            _make_block_aggregator(vector_cols, is_last=not iterations_left), sums_ddl
        )
        if has_skew:
            session_vectors = average_vectors(
                join_skewed_rows(vectors, "track"), "session"
            )
            sums = sums.unionByName(
                join_skewed_rows(session_vectors, "session").drop("session")
            )
        vectors = average_vectors(sums, "track")
        block_vectors = replicate_to_blocks(track_blocks.join(vectors, "track"))
    return (
        tracks.join(vectors, "track")
        .selectExpr(*TRACK_KEY, "plays", f"array({', '.join(vector_cols)}) AS vector")
        .withColumn(
            "norm", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
        )
        .selectExpr(
            *TRACK_KEY, "plays", "transform(vector, x -> x / norm) AS embedding"
        )
    )


def _make_block_aggregator(
    vector_cols: list[str], is_last: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an Arrow function that sums the mean session vectors for each track in a block.

    `weight` is the number of contributing sessions. Rare tracks (null `plays`) only propagate
    vectors between iterations, so the last iteration drops them.
    """

    def aggregate_block(session_tracks, block_vectors):
        track_ids, track_idx = np.unique(
            session_tracks["track"].to_numpy(), return_inverse=True
        )
        _, session_idx = np.unique(
            session_tracks["session"].to_numpy(), return_inverse=True
        )
        vector_idx = track_ids.searchsorted(block_vectors["track"].to_numpy())

        def sum_by_session(values):
            track_values = np.zeros(len(track_ids))
            track_values[vector_idx] = values
            return np.bincount(session_idx, track_values[track_idx])

        vector_counts = sum_by_session(1)
        sums = {
            "track": track_ids,
            "weight": np.bincount(track_idx, np.sign(vector_counts)[session_idx]),
        }
        for name in vector_cols:
            means = sum_by_session(block_vectors[name].to_numpy()) / np.maximum(
                vector_counts, 1
            )
            sums[name] = np.bincount(track_idx, means[session_idx])
        frequent_idx = track_ids.searchsorted(
            block_vectors.drop_null()["track"].to_numpy()
        )
        return pa.table(sums).take(
            frequent_idx if is_last else np.flatnonzero(sums["weight"])
        )

    return aggregate_block
