import random
from datetime import date

from playmart.quality import jobs, sql
from tests.comparing import assert_matches_sql
from tests.rows import SUNDAY_MS, play, song, write_data_folder


def test_tie_breaking_shuffles_full_play_rows_only_once(spark, tmp_path, shuffles):
    rng = random.Random(3)
    plays = [
        play(
            log_date=date(2024, 11, rng.randint(3, 14)),
            ts=rng.choice([None, *(SUNDAY_MS + 25_000 * step for step in range(9))]),
            sessionid=rng.choice([10, 10, None]),
            song=rng.choice(["North", "Echo", "Unlisted"]),
            useragent=rng.choice(["a", "b", None]),
        )
        for _ in range(60)
    ]
    plays += [play(log_date=date(2024, 11, 20), ts=None)]
    songs = [song(), song(), song(song_id="SO3"), song(song_id="SO2", title="Echo")]
    data_dir = write_data_folder(tmp_path, app_events=plays, song_catalog=songs)

    drift_df = jobs.play_id_drift(spark, data_dir)
    assert (
        sum({"user_agent", "match_title"} <= columns for columns in shuffles(drift_df))
        == 1
    )
    assert_matches_sql(drift_df, sql.PLAY_ID_DRIFT, data_dir)
