"""Compare track embeddings with naive averaging. See `test_models` for embedding quality."""

import random

import numpy
import pytest

from playmart.models import embeddings
from tests.rows import events, make_df, play


@pytest.mark.parametrize("giant_from", [5, 1000], ids=["giant sessions", "blocks only"])
def test_blockwise_embeddings_match_naive_averaging(
    spark, monkeypatch, shuffles, giant_from
):
    monkeypatch.setattr(embeddings, "_GIANT_SESSION", giant_from, raising=False)
    rng = random.Random(2)
    sessions = [
        rng.sample("abcdefghijklmnopqrst", rng.randint(1, 7)) for _ in range(20)
    ] + [["z"]]
    plays = [
        play(song=title, sessionid=n)
        for n, session in enumerate(sessions)
        for title in session
    ]
    result_df = embeddings.track_vectors(events(spark, plays), dimensions=2)
    shuffles_session_vectors = any(
        {"session", "x0"} <= columns for columns in shuffles(result_df)
    )
    assert shuffles_session_vectors == (giant_from == 5)

    titles = [row["song"] for row in plays]
    play_counts_df = (
        make_df(spark, "song string", zip(titles))
        .groupBy("song")
        .count()
        .filter("count >= 5")
    )
    init_exprs = [
        f"sqrt(count) * hash(xxhash64('ada lane', song), 'x{axis}')" for axis in (0, 1)
    ]
    frequent_tracks = vectors = {
        row[0]: row[1:]
        for row in play_counts_df.selectExpr("song", *init_exprs).collect()
    }
    for _ in range(3):
        session_means_by_title = {}
        for session in sessions:
            if known_vectors := [
                vectors[title] for title in session if title in vectors
            ]:
                for title in session:
                    session_means_by_title.setdefault(title, []).append(
                        numpy.mean(known_vectors, axis=0)
                    )
        vectors = {
            title: numpy.mean(means, axis=0)
            for title, means in session_means_by_title.items()
        }
    assert {row.song: row.embedding for row in result_df.collect()} == {
        title: pytest.approx(list(vectors[title] / numpy.linalg.norm(vectors[title])))
        for title in frequent_tracks
    }
