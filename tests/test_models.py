"""Tests for model row coverage, holdout performance and data leakage past the cutoff."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy
import pandas
import pyarrow.parquet
import pytest

from playmart.functions.calendar import epoch_ms
from playmart.models import anomalies, jobs, matcher, propensity, recommender, sql
from playmart.models.forecast import PLAY_FORECAST
from playmart.models.segments import SHARES
from tests.comparing import assert_matches_sql, to_multiset, run_sql
from tests.rows import make_catalog_df, make_df, song, write_data_folder

TRACK = ["artist", "song"]


def run_sql_to_pandas(query, data_dir) -> pandas.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def roc_auc(scores, labels) -> float:
    ranks = pandas.Series(scores).rank().to_numpy()
    labels = numpy.asarray(labels, dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def join_one_to_one(left, right, on) -> pandas.DataFrame:
    """Join two pandas DataFrames, asserting that both have the same unique join keys."""
    joined = left.merge(right, on=on, validate="1:1")
    assert len(joined) == len(left) == len(right)
    return joined


def test_matcher_ranks_holdout_labels_and_scores_new_pairs(
    spark, warehouse, large_sample_data
):
    scores = jobs.learned_song_matcher(
        spark, large_sample_data, warehouse.folder.path
    ).toPandas()
    labels = run_sql_to_pandas(sql.LATER_VERDICTS, large_sample_data)
    joined = join_one_to_one(scores, labels, ["label_id", "song_id"])
    assert joined.match_probability.between(0, 1).all()
    assert (joined.predicted_match == (joined.match_probability >= 0.5)).all()
    labeled = joined.dropna(subset="is_match")
    auc = roc_auc(labeled.match_probability, labeled.is_match)
    assert auc >= 0.95
    recorded_auc = warehouse.table(matcher.MATCH_SCORES).current().notes["roc_auc"]
    assert recorded_auc == pytest.approx(auc, abs=0.005)

    rows = [
        (title, "The Ada Lane", 201, "SO1") for title in ("NORTH (Live)", "Elsewhere")
    ]
    pairs_df = make_df(
        spark, "song string, artist string, length int, song_id string", rows
    )
    labels = matcher.score_pairs(
        warehouse, pairs_df, make_catalog_df(spark, [song(), song(title=None)])
    )
    assert {row.song: row.predicted_match for row in labels.collect()} == {
        "NORTH (Live)": True,
        "Elsewhere": False,
    }


def test_matcher_scores_edge_case_pairs_without_label_leakage(spark, tmp_path):
    def score_with_label(is_match):
        pair = {"song": "North", "artist": "Ada Lane", "length": 200, "song_id": "SO1"}
        holdout = {"reviewed_on": date(2025, 1, 18), "is_match": is_match}
        labels = [
            pair | {"label_id": 1, "reviewed_on": date(2025, 1, 17), "is_match": True},
            pair | holdout | {"label_id": 2},
            holdout | {"label_id": 3, "song_id": "absent"},
        ]
        folder = tmp_path / str(is_match)
        data_dir = write_data_folder(
            folder, match_labels=labels, song_catalog=[song()] * 2
        )
        return sorted(
            to_multiset(jobs.learned_song_matcher(spark, data_dir)).elements()
        )

    rows = score_with_label(True)
    assert [row[0] for row in rows] == [2, 3] and all(0 < row[2] < 1 for row in rows)
    assert score_with_label(False) == rows


def test_churn_model_meets_auc_threshold_and_is_calibrated(
    spark, warehouse, large_sample_data
):
    scores = jobs.predict_churn(
        spark, large_sample_data, warehouse.folder.path
    ).toPandas()
    listeners = run_sql_to_pandas(sql.RECENT_LISTENERS, large_sample_data)
    joined = join_one_to_one(scores, listeners, ["userid", "recent_plays"])
    auc = roc_auc(joined.churn_probability, joined.churned)
    assert auc >= 0.65
    assert joined.churn_probability.mean() == pytest.approx(
        joined.churned.mean(), abs=0.1
    )
    recorded_auc = warehouse.table(propensity.CHURN_SCORES).current().notes["roc_auc"]
    assert recorded_auc == pytest.approx(auc, abs=0.005)


def test_upgrade_model_beats_random_baseline(spark, large_sample_data):
    free_users = run_sql_to_pandas(sql.RECENT_LISTENERS, large_sample_data).query(
        "is_free"
    )
    scores = jobs.predict_upgrade(spark, large_sample_data).toPandas()
    joined = join_one_to_one(scores, free_users, ["userid", "recent_plays"])
    assert roc_auc(joined.upgrade_probability, joined.upgraded) > 0.6


def test_recommender_skips_played_tracks_and_beats_popularity(
    spark, warehouse, large_sample_data
):
    recs = jobs.recommend_songs(
        spark, large_sample_data, warehouse.folder.path
    ).toPandas()
    plays = run_sql_to_pandas(sql.TRACK_PLAYS, large_sample_data)
    history = plays[plays.is_history.eq(True)][["userid", *TRACK]].drop_duplicates()
    holdout = plays[plays.is_later.eq(True)][["userid", *TRACK]].drop_duplicates()

    recs_by_user = recs.sort_values("position").groupby("userid")
    assert set(recs.userid) == set(history.userid)
    assert all(list(group.position) == list(range(1, 11)) for _, group in recs_by_user)
    assert recs_by_user.score.is_monotonic_decreasing.all()
    assert not recs.duplicated(["userid", *TRACK]).any() and recs.merge(history).empty

    metrics = warehouse.table(recommender.RECOMMENDATIONS).current().notes
    assert (
        len(recs.merge(holdout)) == metrics["hits"] > 1.2 * metrics["popularity_hits"]
    )


def test_candidate_pools_match_brute_force_scoring(spark):
    rng = random.Random(8)
    tracks = [(artist, f"{number:02}") for artist in "abcd" for number in range(15)]
    counts = [60, 58, 45, 30, 30, 12, 5, 1]
    history = {
        (user, *track)
        for user, n in enumerate(counts)
        for track in rng.sample(tracks, n)
    }
    genres = {"a": "G1", "b": "G1", "c": "G2"}
    pools = [*"abcd", "G1", "G2"]
    affinities = {
        (user, pool): rng.random()
        for user in range(len(counts))
        for pool in rng.sample(pools, 3)
    }
    listener_counts = Counter(row[1:] for row in history)
    pool_totals = Counter(
        pool for _, artist, _ in history for pool in (artist, genres.get(artist))
    )

    def score(user, track):
        lift = sum(
            affinities.get((user, pool), 0) / pool_totals[pool]
            for pool in (track[0], genres.get(track[0]))
        )
        return listener_counts[track] * (
            lift + recommender.POPULARITY_WEIGHT / len(history)
        )

    expected = Counter()
    for user in range(len(counts)):
        unplayed = sorted(
            (-score(user, t), t) for t in tracks if (user, *t) not in history
        )
        expected.update(
            (user, rank, *track) for rank, (_, track) in enumerate(unplayed[:3], 1)
        )

    plays_df = make_df(spark, "userid int, artist string, song string", history)
    candidate_pools = recommender.CandidatePools(
        plays_df, make_df(spark, "artist string, genre string", genres.items()), 3
    )
    weights = [(*key, weight) for key, weight in affinities.items()]
    actual_df = candidate_pools.best_unheard(
        make_df(spark, "userid int, shelf string, weight double", weights)
    )
    assert to_multiset(actual_df.select("userid", "position", *TRACK)) == expected


def test_embeddings_rank_holdout_session_pairs_above_random_pairs(
    spark, large_sample_data
):
    vectors = jobs.song_embeddings(spark, large_sample_data).toPandas()
    plays = run_sql_to_pandas(sql.TRACK_PLAYS, large_sample_data).dropna(
        subset="sessionid"
    )
    counts = (
        plays[plays.is_history.eq(True)].groupby(TRACK).size().reset_index(name="plays")
    )
    join_one_to_one(vectors, counts.query("plays >= 5"), [*TRACK, "plays"])
    matrix = numpy.stack(vectors.embedding)
    assert matrix.shape[1] == 32 and numpy.allclose(
        numpy.linalg.norm(matrix, axis=1), 1
    )

    holdout = plays[plays.is_later.eq(True)].merge(vectors[TRACK].reset_index())
    cooccurrences = holdout.merge(holdout, on=["userid", "sessionid"]).query(
        "index_x < index_y"
    )
    session_pairs = cooccurrences[["index_x", "index_y"]].drop_duplicates().to_numpy()
    random_pairs = numpy.random.default_rng(9).integers(
        len(matrix), size=session_pairs.shape
    )
    all_pairs = numpy.concatenate([session_pairs, random_pairs])
    similarities = (matrix[all_pairs[:, 0]] * matrix[all_pairs[:, 1]]).sum(axis=1)
    assert (
        roc_auc(similarities, numpy.arange(len(all_pairs)) < len(session_pairs)) >= 0.75
    )


def test_forecast_beats_flat_baseline(spark, warehouse, large_sample_data):
    forecast_df = jobs.forecast_hourly_plays(
        spark, large_sample_data, warehouse.folder.path
    )
    actuals = run_sql_to_pandas(sql.FORECAST_HOURS, large_sample_data)
    joined = join_one_to_one(forecast_df.toPandas(), actuals, ["level", "hour_start"])
    assert numpy.allclose(joined.baseline_plays_x, joined.baseline_plays_y)
    errors = {
        "mean_absolute_error": (joined.predicted_plays - joined.plays).abs().mean(),
        "baseline_error": (joined.baseline_plays_y - joined.plays).abs().mean(),
    }
    assert errors["mean_absolute_error"] < 0.9 * errors["baseline_error"]
    assert warehouse.table(PLAY_FORECAST).current().notes == pytest.approx(errors)


def test_segments_are_compact_and_centroids_are_stored(
    spark, warehouse, large_sample_data
):
    segments_df = jobs.listener_segments(
        spark, large_sample_data, warehouse.folder.path
    )
    assert_matches_sql(
        segments_df.drop("segment"), sql.DAYPART_SHARES, large_sample_data
    )
    users = segments_df.toPandas()
    points = users[list(SHARES)].to_numpy()
    centroids = users.groupby("segment")[list(SHARES)].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.99
    inertia = distances[numpy.arange(len(users)), users.segment].sum()
    assert inertia <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    stored = (
        warehouse.read("segment_means").orderBy("segment").select(*SHARES).toPandas()
    )
    assert numpy.allclose(stored, centroids)


def test_venue_account_is_top_anomaly_and_flag_rate_is_low(spark, large_sample_data):
    scores = jobs.unusual_listener_scores(spark, large_sample_data).toPandas()
    top_anomaly = scores.loc[scores.score.idxmax()]
    assert top_anomaly.is_unusual and top_anomaly.plays == scores.plays.max()
    assert scores.userid.is_unique and scores.is_unusual.mean() < 0.03


def test_labeled_bots_and_venues_have_higher_anomaly_scores(spark, large_sample_data):
    events_df = spark.read.parquet(f"{large_sample_data}/partner_events.parquet")
    reviews = run_sql_to_pandas(
        "FROM account_reviews WHERE verdict IS NOT NULL", large_sample_data
    )
    labeled = (
        anomalies.score_listeners(events_df).toPandas().merge(reviews, on="userid")
    )
    assert roc_auc(labeled.score, labeled.verdict != "listener") >= 0.8


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_churn,
        jobs.predict_upgrade,
        jobs.recommend_songs,
        jobs.song_embeddings,
        jobs.forecast_hourly_plays,
    ],
)
def test_results_depend_only_on_events_before_cutoff(
    spark, awkward_data, tmp_path, job
):
    cutoff = date(2024, 12, 2)
    rows = pyarrow.parquet.read_table(
        Path(awkward_data, "app_events.parquet")
    ).to_pylist()
    with_ts = [row for row in rows if row["ts"] is not None]
    history = [
        row
        for row in with_ts
        if row["ts"] < epoch_ms(cutoff) and row["log_date"] < cutoff
    ]
    full_data_result = to_multiset(job(spark, awkward_data, cutoff=cutoff))
    assert full_data_result and not any(None in row for row in full_data_result)
    history_dir = write_data_folder(tmp_path, app_events=history)
    assert to_multiset(job(spark, history_dir, cutoff=cutoff)) == full_data_result
