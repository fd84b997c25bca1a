"""Find listeners with similar track sets, indicating shared taste or duplicate accounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    TRACK_KEY,
    all_not_null,
    is_known_play,
    normalised_track,
)
from playmart.operators.set_similarity import find_similar_sets


def find_similar_listeners(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_tracks: int = 10
) -> DataFrame:
    """Return user pairs whose track sets have a Jaccard similarity of at least `threshold`.

    Users with fewer than `min_tracks` distinct tracks are excluded.
    """
    plays = events.filter(is_known_play() & all_not_null(*TRACK_KEY))
    user_tracks = plays.select(
        F.col("userid").alias("owner"), *normalised_track()
    ).distinct()
    track_tokens = user_tracks.select("owner", F.struct(*TRACK_KEY).alias("token"))
    pairs = find_similar_sets(track_tokens, threshold, min_tracks)
    return pairs.toDF("userid_a", "userid_b", "shared_tracks", "similarity")
