"""Tests for raw line parsing and validation. The invalid lines are deliberately synthetic."""

import json

import pytest

from playmart.ingest.feeds import EVENTS, SONGS
from playmart.ingest.records import parse_lines
from playmart.ingest.reports import profile_schema_drift
from tests.rows import make_df

LOADED_CASES = {
    "{}": {"userid": 0, "ts": None, "artist": None},
    ' {"ts":1} \t\r': {"ts": 1},
    '{"ts":1,"ts":2}': {"ts": 2},
    '{"ts":"no","ts":null}': {"ts": None},
    '{"song":[1],"song":"[1]"}': {"song": "[1]"},
    '{"TS":1,"userid":"5","other":{"ts":3},"_unparsed":"x"}': {"ts": None, "userid": 0},
    '{"\\u0074s":4}': {"ts": 4},
    '{"status":"200","length":" 2.5 "}': {"status": 200, "length": 3},
    '{"status":2.5,"length":-2.5,"sessionId":0.49}': {
        "status": 3,
        "length": -3,
        "sessionid": 0,
    },
    '{"registration":1710015843876.0,"ts":1e3}': {
        "registration": 1710015843876,
        "ts": 1000,
    },
    '{"length":"1e-999999999","status":"0e99"}': {"length": 0, "status": 0},
    '{"ts":9223372036854775807,"status":-2147483648}': {
        "ts": 2**63 - 1,
        "status": -(2**31),
    },
    '{"length":"999999999999999999.4"}': {"length": 10**18 - 1},
    '{"song":2097,"artist":true,"level":1.5}': {
        "song": "2097",
        "artist": "true",
        "level": "1.5",
    },
    '{"song":"{\\"a\\":1}","artist":" a}b "}': {"song": '{"a":1}', "artist": " a}b "},
    '{"song":"\\ud83c\\udfb5\\/\\u00e9\\\\"}': {"song": "🎵/é\\"},
    json.dumps({"song": "🎵" * 256}): {"song": "🎵" * 256},
    json.dumps({"song": "a" * 255 + "   "}): {"song": "a" * 255 + " "},
    json.dumps({"trace": ['é"' * 100_000], "ts": 1}): {"ts": 1},
    '{"registration":123456789012345678.0}': {"registration": 123456789012345678},
    '{"length":999999999999999999.0}': {"length": 10**18 - 1},
    '{"song":"a\\":1.0","length":200.49999999999999999}': {
        "song": 'a":1.0',
        "length": 200,
    },
    '{"song":12345678.9,"userId":7}': {"song": "12345678.9", "userid": 7},
    '{"song":1e400,"artist":-0,"level":1.50}': {
        "song": "1e400",
        "artist": "-0",
        "level": "1.50",
    },
    '{"other":%s,"ts":1}' % ("9" * 1001): {"ts": 1},
    '{"other":%s,"ts":2}' % ("[" * 5000 + "]" * 5000): {"ts": 2},
    '{"%s":{"%s":0},"ts":3}' % ("k" * 50_001, "🎵" * 25_001): {"ts": 3},
    '{"userId":" 12 "}': {"userid": 12},
    '{"userId":"+7"}': {"userid": 7},
    '{"userId":-3}': {"userid": -3},
    '{"userId":"0000000000000000000000008"}': {"userid": 8},
    '{"userId":""}': {"userid": 0},
    '{"userId":"12.5"}': {"userid": 0},
    '{"userId":12.0}': {"userid": 0},
    '{"userId":"12\\n"}': {"userid": 0},
    '{"userId":true}': {"userid": 0},
    '{"userId":[1]}': {"userid": 0},
}

REJECTED_CASES = {
    "{bad": ("malformed", None),
    "{'ts':3}": ("malformed", None),
    '{"ts":NaN}': ("malformed", None),
    '{"other":Infinity}': ("malformed", None),
    '{"ts":01}': ("malformed", None),
    '{"ts":1,}': ("malformed", None),
    '{"other":"\\q"}': ("malformed", None),
    '{"song":"a\t,"ts":1}': ("malformed", None),
    '{"ts":8} junk': ("malformed", None),
    '{"ts":8}}': ("malformed", None),
    '{"ts":8}{"ts":9}': ("malformed", None),
    '{"ts":8},{"ts":9}': ("malformed", None),
    '{"ts":8},1] junk': ("malformed", None),
    '[{"ts":8}': ("malformed", None),
    "null }": ("malformed", None),
    '"" }': ("malformed", None),
    "1 {}": ("malformed", None),
    "}": ("malformed", None),
    " ": ("malformed", None),
    "42": ("not_object", None),
    "null": ("not_object", None),
    '"{}"': ("not_object", None),
    '[{"ts":4}]': ("not_object", None),
    '{"status":"ok"}': ("bad_value", "status"),
    '{"length":""}': ("bad_value", "length"),
    '{"length":"NaN"}': ("bad_value", "length"),
    '{"length":"٣"}': ("bad_value", "length"),
    '{"ts":true}': ("bad_value", "ts"),
    '{"ts":[1]}': ("bad_value", "ts"),
    '{"song":{"a":1,"a":2}}': ("bad_value", "song"),
    '{"userAgent":[],"firstName":{}}': ("bad_value", "firstname"),
    '{"length":1e18}': ("overflow", "length"),
    '{"length":-1e400}': ("overflow", "length"),
    '{"ts":9223372036854775808}': ("overflow", "ts"),
    '{"sessionId":2147483647.5}': ("overflow", "sessionid"),
    '{"ts":%s}' % ("9" * 1001): ("overflow", "ts"),
    '{"song":%s}' % ("[" * 5000 + "]" * 5000): ("bad_value", None),
    '{"\\q%s":0}' % ("k" * 50_001): ("malformed", None),
    '{"ts":8},"other":{}': ("malformed", None),
    '{"ts":8}],"other":[{}': ("malformed", None),
    '{"userId":"3000000000"}': ("overflow", "userid"),
    json.dumps({"song": "a" * 257}): ("too_long", "song"),
    json.dumps({"song": "a" * 256 + "\t"}): ("too_long", "song"),
    json.dumps({"artist": "a" * 257, "length": 1e18, "ts": "x"}): ("bad_value", "ts"),
    json.dumps({"artist": "a" * 257, "userId": 2**31}): ("overflow", "userid"),
}

BLANK_LINES = ["", " \t ", "\r", "\x0b\x0c"]


def make_lines_df(spark, lines):
    rows = [("f", line_no, line) for line_no, line in enumerate(lines)]
    return make_df(spark, "file_path string, line_no bigint, line string", rows)


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [*LOADED_CASES, *REJECTED_CASES, *BLANK_LINES, None]
    rows = parse_lines(
        make_lines_df(spark, lines).repartition(2), EVENTS.fields
    ).collect()
    return {lines[row.line_no]: row for row in rows}


def abbreviate_line(line: str) -> str:
    return ascii(line[:50])


@pytest.mark.parametrize("line", LOADED_CASES, ids=abbreviate_line)
def test_valid_line_is_loaded(parsed, line):
    row = parsed[line]
    assert (row.outcome, row.reason, row.line) == ("loaded", None, None)
    assert {column: row[column] for column in LOADED_CASES[line]} == LOADED_CASES[line]


@pytest.mark.parametrize("line", REJECTED_CASES, ids=abbreviate_line)
def test_invalid_line_is_rejected(parsed, line):
    row = parsed[line]
    assert (row.outcome, row.line) == ("rejected", line)
    assert (row.reason, row.column_name) == REJECTED_CASES[line]


@pytest.mark.parametrize("line", BLANK_LINES, ids=abbreviate_line)
def test_empty_or_whitespace_line_is_marked_blank(parsed, line):
    assert (parsed[line].outcome, parsed[line].reason) == ("blank", None)


def test_null_line_is_rejected_as_unreadable(parsed):
    assert (parsed[None].outcome, parsed[None].reason) == ("rejected", "unreadable")


def test_song_parsing_preserves_year_zero_and_empty_strings(spark):
    line = '{"year":0,"artist_location":"","artist_latitude":-35.5,"duration":"200.4"}'
    row = parse_lines(make_lines_df(spark, [line]), SONGS.fields).first()
    assert (row.year, row.artist_location, row.artist_latitude, row.duration) == (
        0,
        "",
        -36,
        200,
    )


def test_schema_drift_counts_top_level_keys_once_using_last_value(spark):
    lines = [
        '{"ts":"1","ts":1,"":{"ts":null},"Page":[]}',
        '{"\\u0074s":2,"a\\"b":false}',
        '{"ts":1}x',
        '{"ts":1,"cut":}',
        '[{"ts":1}]',
    ]
    drift_df = profile_schema_drift(make_lines_df(spark, lines), EVENTS)
    assert {
        (r.json_key, r.json_type, r.records, r.expected) for r in drift_df.collect()
    } == {
        ("ts", "number", 2, True),
        ("", "object", 1, False),
        ("Page", "array", 1, False),
        ('a"b', "boolean", 1, False),
    }
