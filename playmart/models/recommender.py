"""Recommend unheard tracks by popularity, boosted by each user's artist and genre affinities.

Genres are inferred by community detection on the artist transition graph. Affinity is the share of
a user's plays that belongs to an artist or genre. A track's score is its listener count times its
lift, so the ranking within a candidate pool (an artist, a genre or all remaining tracks) is the
same for every user. Scanning presorted pools from the top therefore gives the exact top-N unheard
tracks of the whole catalogue without cross joining users and tracks.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import build_play_sequence
from playmart.functions.events import (
    TRACK_KEY,
    all_not_null,
    is_known_play,
    normalised_track,
)
from playmart.models.history import get_events_from_cutoff, get_events_before_cutoff
from playmart.operators.communities import find_communities
from playmart.operators.joins import adaptive_join
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_n_per_key
from playmart.schemas import TableSpec
from playmart.session import compute_task_count
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECOMMENDATIONS = TableSpec(
    "recommendations",
    {
        "userid": "bigint",
        "position": "int",
        "artist": "string",
        "song": "string",
        "score": "double",
    },
)

# Share of affinity assigned to genres, and the weight of global popularity against total affinity.
GENRE_SHARE = 0.6
POPULARITY_WEIGHT = 0.5

# Artist names are lowercased, so they cannot collide with these pool keys.
_ALL_TRACKS, _GENRE = "ALL", "GENRE "

# Maximum candidates scored per task, and the heard-track count above which a user is salted.
_TASK_CANDIDATES = 2_000_000
_PIECE_TRACKS = 10_000


class CandidatePools:
    """Per-artist, per-genre and global track pools, keyed by `shelf` and ranked by listener count.

    Each pool is split into blocks of `2 * size` tracks. The next block is read only if the user
    has heard more than half of the previous one. Track IDs are row numbers in name order.
    """

    def __init__(self, user_tracks: DataFrame, genres: DataFrame, size: int) -> None:
        self.genres, self.size = genres, size
        tracks = user_tracks.groupBy(*TRACK_KEY).agg(F.count("*").alias("listeners"))
        self.tracks = number_rows(tracks, "track", [*map(F.col, TRACK_KEY)])
        self.heard = materialise(
            adaptive_join(user_tracks, self.tracks, TRACK_KEY).select("userid", "track")
        )
        n_salts = F.ceil(F.count("*") / _PIECE_TRACKS).alias("pieces")
        self.users = materialise(self.heard.groupBy("userid").agg(n_salts))

        pool_keys = F.array_compact(F.array("artist", "genre", F.lit(_ALL_TRACKS)))
        pool_tracks = adaptive_join(self.tracks, genres, ["artist"], "left").select(
            F.explode(pool_keys).alias("shelf"), "listeners", "track"
        )
        ranked = number_rows(
            pool_tracks, "rank", [F.col("shelf"), F.desc("listeners"), F.col("track")]
        )
        pool_aggs = F.min("rank").alias("top"), F.sum("listeners").alias("total")
        self.totals = materialise(ranked.groupBy("shelf").agg(*pool_aggs))
        self.blocks = materialise(
            adaptive_join(ranked, self.totals, ["shelf"])
            .groupBy("shelf", F.expr(f"(rank - top) div {2 * size} AS block"))
            .agg(F.collect_list(F.struct("track", "listeners")).alias("held"))
            .selectExpr(
                "shelf", "block", "held.track AS tracks", "held.listeners AS audiences"
            )
        )
        full_blocks = self.blocks.filter(F.size("tracks") == 2 * size)
        self.deeper = materialise(
            adaptive_join(
                self.heard,
                full_blocks.withColumn("track", F.explode("tracks")),
                ["track"],
            )
            .groupBy("userid", "shelf", "block")
            .count()
            .filter(F.col("count") > size)
            .selectExpr("userid", "shelf", "block + 1 AS block")
        )

    def best_unheard(self, affinities: DataFrame) -> DataFrame:
        """Return each user's top unheard tracks, given their `weight` for each pool (`shelf`)."""
        global_total = (
            self.totals.filter(F.col("shelf") == _ALL_TRACKS)
            .agg(F.max("total"))
            .scalar()
        )
        global_pool_users = self.users.select(
            "userid", F.lit(_ALL_TRACKS).alias("shelf")
        )
        base_lifts = adaptive_join(affinities, self.totals, ["shelf"]).withColumn(
            "lift", F.expr("weight / total")
        )
        genre_lifts = base_lifts.selectExpr(
            "userid", "shelf AS genre", "lift AS inherited"
        )
        lifts = materialise(
            adaptive_join(
                base_lifts,
                self.genres.withColumnRenamed("artist", "shelf"),
                ["shelf"],
                "left",
            )
            .join(genre_lifts, ["userid", "genre"], "left")
            .selectExpr("userid", "shelf", "lift + coalesce(inherited, 0) AS lift")
            .unionByName(global_pool_users.withColumn("lift", F.lit(0.0)))
        )
        required_blocks = lifts.withColumn("block", F.lit(0)).unionByName(
            lifts.join(self.deeper, ["userid", "shelf"])
        )
        candidate_blocks = adaptive_join(
            required_blocks, self.blocks, ["shelf", "block"]
        )
        scored = self._unheard(
            candidate_blocks, lifts.count() + self.deeper.count()
        ).withColumn(
            "score",
            F.col("listeners") * (F.col("lift") + POPULARITY_WEIGHT / global_total),
        )
        for keys in (["userid", "piece"], ["userid"]):
            scored = top_n_per_key(scored, keys, [F.desc("score"), "track"], self.size)
        recommendations = adaptive_join(
            scored, self.tracks.drop("listeners"), ["track"]
        )
        return recommendations.select(
            "userid", *TRACK_KEY, "listeners", "lift", "score", "position"
        )

    def _unheard(self, offers: DataFrame, n_blocks: int) -> DataFrame:
        """Return each unheard track in a user's candidate blocks (`offers`) with its max `lift`.

        Blocks are exploded only after being co-partitioned with the user's listening history. To
        limit skew, users with very large histories are salted by `piece` across several tasks.
        """
        history = self.heard.selectExpr("userid", "array(track) AS tracks")
        combined = offers.unionByName(history, allowMissingColumns=True)
        salts_expr = "if(pieces = 1, array(0L), array_distinct(transform(tracks, t -> t % pieces)))"
        n_partitions = compute_task_count(
            offers.sparkSession, n_blocks * 2 * self.size, _TASK_CANDIDATES
        )
        return (
            adaptive_join(
                combined,
                materialise(self.users.filter("pieces > 1")),
                ["userid"],
                "left",
            )
            .fillna({"pieces": 1})
            .withColumn("piece", F.explode(F.expr(salts_expr)))
            .repartition(n_partitions, "userid", "piece")
            .selectExpr("*", "posexplode(tracks) AS (slot, track)")
            .filter("track % pieces = piece")
            .groupBy("userid", "piece", "track")
            .agg(
                F.expr("max(audiences[slot]) AS listeners"),
                F.expr("max(lift) AS lift"),
                F.expr("bool_or(audiences IS NULL) AS is_heard"),
            )
            .filter("NOT is_heard")
        )


def recommend(
    warehouse: Warehouse, events: DataFrame, cutoff: date, size: int = 10
) -> DataFrame:
    """Store `size` unheard tracks per listener, recording model and popularity baseline hits."""
    plays = _get_track_plays(get_events_before_cutoff(events, cutoff))
    user_tracks = materialise(
        plays.groupBy("userid", *TRACK_KEY).agg(F.count("*").alias("plays"))
    )
    genres = _infer_genres(plays)
    pools = CandidatePools(user_tracks, genres, size)
    affinities = materialise(_compute_user_affinities(user_tracks, genres))

    table = warehouse.table(RECOMMENDATIONS)
    folders = table.write(pools.best_unheard(affinities))
    holdout = (
        _get_track_plays(get_events_from_cutoff(events, cutoff))
        .select("userid", *TRACK_KEY)
        .distinct()
    )
    empty_affinities = affinities.filter(F.lit(False))
    recommendations_by_metric = {
        "hits": table.read_folders(folders),
        "popularity_hits": pools.best_unheard(empty_affinities),
    }
    hits = {
        metric: recommendations.join(holdout, holdout.columns, "left_semi").count()
        for metric, recommendations in recommendations_by_metric.items()
    }
    log.info("Recommendations played after the cutoff: %s", hits)
    table.publish(folders, **hits)
    return table.read_folders(folders)


def _get_track_plays(events: DataFrame) -> DataFrame:
    plays = events.filter(is_known_play() & all_not_null(*TRACK_KEY))
    return plays.select(
        "userid", "sessionid", "iteminsession", "ts", "page", *normalised_track()
    )


def _infer_genres(plays: DataFrame) -> DataFrame:
    """Infer a `genre` for each artist in the graph of within-session artist transitions."""
    endpoints = F.least("artist", "next.artist"), F.greatest("artist", "next.artist")
    edges = (
        build_play_sequence(plays)
        .filter("artist != next.artist")
        .groupBy(*endpoints)
        .count()
    )
    communities = find_communities(edges.toDF("src", "dst", "weight"))
    return materialise(
        communities.selectExpr(
            "node AS artist", f"concat('{_GENRE}', community) AS genre"
        )
    )


def _compute_user_affinities(user_tracks: DataFrame, genres: DataFrame) -> DataFrame:
    unpivot_expr = (
        f"stack(2, artist, {1 - GENRE_SHARE}D, genre, {GENRE_SHARE}D) AS (shelf, share)"
    )
    pool_plays = (
        adaptive_join(user_tracks, genres, ["artist"], "left")
        .selectExpr("userid", "plays", unpivot_expr)
        .filter(all_not_null("shelf"))
        .groupBy("userid", "shelf", "share")
        .agg(F.sum("plays").alias("plays"))
    )
    user_totals = user_tracks.groupBy("userid").agg(F.sum("plays").alias("all_plays"))
    return adaptive_join(pool_plays, user_totals, ["userid"]).selectExpr(
        "userid", "shelf", "share * plays / all_plays AS weight"
    )
