"""Synthetic edge-case data sampled from small domains to force many ties, nulls and duplicates."""

import json
import random
from datetime import date, timedelta

from playmart.functions.calendar import DAY_MS, HOUR_MS, MINUTE_MS
from tests.rows import SUNDAY_MS, raw_play, song, write_data_folder

# These are mis-encoded on purpose, once and twice.
MOJIBAKE_TITLES = ["Ã\x89tÃ©", "Ã\x83Â©"]
# "ｚ" sorts before "🎵" by code point, but after it in UTF-16.
TITLES = [
    "North",
    "north ",
    "North\t",
    "Norths",
    "Nrth",
    "",
    "ｚ",
    "🎵",
    "Été",
    *MOJIBAKE_TITLES,
]
CATALOG_ARTISTS = ["Ada Lane", "ada lane", "Bo", "", "Björn"]
ARTISTS = ["Ada Lane", " ADA LANE", "Bo", "Бо", "", "BjÃ¶rn", "Björn"]
LENGTHS = [0, 1, 199, 200, 201, 202, 3600, 86_400, 86_401]
PAGES = ["NextSong"] * 9 + [
    "Home",
    "Upgrade",
    "Submit Upgrade",
    "nextsong",
    "NextSong ",
]
USER_AGENTS = [
    '"A/1 (Desk; x) B/2"',
    "A/1 ( Phone ) (Desk)",
    "A/1 (;x)",
    "A/1",
    "A/1 (Open",
    "",
]
DAYS = [0, 0, 0, 1, 2, 3, 6, 7, 8, 9, 27, 28, 29, 57, 58, 60]
OFFSETS = [
    0,
    1,
    999,
    1000,
    29_999,
    30_000,
    30 * MINUTE_MS,
    HOUR_MS,
    HOUR_MS + 1,
    DAY_MS - 1,
]


def write_edge_case_data(data_dir, seed: int = 7) -> str:
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def make_event():
        day = rng.choice(DAYS)
        ts = SUNDAY_MS + day * DAY_MS + rng.choice(OFFSETS)
        return {
            "artist": choice_or_null(ARTISTS),
            "song": choice_or_null(TITLES),
            "length": choice_or_null(LENGTHS),
            "page": choice_or_null(PAGES),
            "userid": choice_or_null(
                [0, -3, 1, 1, 1, 1, 2, 3, 4, 5, rng.randint(6, 60)]
            ),
            "firstname": choice_or_null(["Kim", "kim", "ｚ", "🎵"]),
            "lastname": choice_or_null(
                ["Vo", "", "v" * 256, "v" * 256 + "  ", "v" * 257, "🎵" * 256]
            ),
            "gender": choice_or_null("FM"),
            "level": choice_or_null(["free", "free", "paid", "Paid"]),
            "location": choice_or_null(["Here", "here", ""]),
            "sessionid": choice_or_null([day, day, day + 1, rng.randint(100, 400)]),
            "iteminsession": choice_or_null(
                [-1, 0, 1, 2, 3, 5, 9, 65_535, 65_536, 200_000, 2**31 - 1]
            ),
            "status": choice_or_null([200, 399, 400, 404]),
            "useragent": choice_or_null(USER_AGENTS),
            "ts": choice_or_null([ts] * 30 + [-1, -1001, 0]),
            "log_date": date(2024, 11, 3)
            + timedelta(day + rng.choice([0, 0, 0, 1, 5, -1])),
        }

    def make_catalog_row():
        return {
            "num_songs": 1,
            "song_id": choice_or_null([f"SO{i}" for i in range(110)]),
            "title": choice_or_null(
                [
                    "North",
                    "NORTH",
                    "Norths",
                    "",
                    "🎵",
                    "Été",
                    f"Rare {rng.randrange(9)}",
                ]
            ),
            "artist_id": choice_or_null([f"AR{i}" for i in range(60)]),
            "artist_name": choice_or_null([*CATALOG_ARTISTS, f"Z{rng.randrange(20)}"]),
            "artist_location": choice_or_null(["", "Here"]),
            "artist_latitude": choice_or_null([-10, -3, 0, 19]),
            "artist_longitude": choice_or_null([-11, 10]),
            "duration": choice_or_null([0, 1, 199, 200, 200, 202, 204]),
            "year": choice_or_null([-1, 0, 1999, 2000]),
        }

    def make_log_line():
        overrides = {
            "ts": SUNDAY_MS + rng.choice(OFFSETS),
            "song": choice_or_null(TITLES),
            "userId": rng.choice(
                ["1", "2", "", " +3 ", 4, "guest", None, "3000000000"]
            ),
            "level": rng.choice(["free", "paid"]),
            "status": rng.choice([200, "200", 200.5, None, "ok"]),
        }
        malformed_lines = ["", " \t", "{", "[1]", "null", "{'ts':1}"]
        malformed_lines += [raw_play() + " x", raw_play(song=["a"])]
        return (
            rng.choice(malformed_lines) if rng.random() < 0.2 else raw_play(**overrides)
        )

    def make_song_file(song_number):
        record = song(
            song_id=f"SO{song_number}",
            title=rng.choice(TITLES),
            duration=rng.choice(LENGTHS),
        )
        text = json.dumps(record)
        return rng.choice(
            [text, text, f"{text}\n", f"\r\n{text}\r\n{text}", text[:30], "", None]
        )

    def make_upload():
        lines = [make_log_line().encode() for _ in range(3)] + [
            rng.choice([b"", b"\xff", b'{"a":"\xc3'])
        ]
        rng.shuffle(lines)
        return rng.choice([b"\n".join(lines), b"\r\n".join(lines), b"", None])

    events = [make_event() for _ in range(1200)]
    redelivered_events = [
        row | {"log_date": row["log_date"] + timedelta(rng.randrange(3))}
        for row in events[:99]
    ]
    catalog_rows = [make_catalog_row() for _ in range(130)]
    log_files = [
        "log_data/a.json",
        "log_data/b.json",
        "log_data/old/a.json",
        "log_data/a.json.tmp",
    ]
    song_dirs = ["A/A/A", "A/B/C", "A/A/B", "A/C/A", "A/A", "A/A/A/old"]
    return write_data_folder(
        data_dir,
        app_events=events + redelivered_events,
        song_catalog=catalog_rows + catalog_rows[:15],
        log_lines=[
            {"file_path": path, "line_no": line_no, "line": make_log_line()}
            for path in log_files
            for line_no in range(1, 40)
        ],
        song_files=[
            {
                "file_path": f"song_data/{rng.choice(song_dirs)}/T{n}.json",
                "content": make_song_file(n),
            }
            for n in range(80)
        ],
        log_uploads=[
            {"file_path": f"any/{n}", "content": make_upload()} for n in range(30)
        ],
        prior_users=[{"userid": userid, "last_name": "Vo"} for userid in (1, 2, 999)],
        prior_songs=[
            row
            | {
                "songid": song_id,
                "artistid": row["artist_id"],
                "year": choice_or_null([row["year"], 7]),
            }
            for song_id, row in {
                r["song_id"] or "gone": r for r in catalog_rows[:70]
            }.items()
        ],
        prior_artists=[
            {"artistid": artist_id, "name": "Bo"}
            for artist_id in ("AR1", "AR2", "gone")
        ],
        match_labels=[
            row
            | {
                "label_id": label_id,
                "song_id": f"SO{rng.randrange(120)}",
                "reviewed_on": date(2025, 1, rng.randint(10, 20)),
                "is_match": choice_or_null([False, True]),
            }
            for label_id, row in enumerate(events[:80])
        ],
    )
