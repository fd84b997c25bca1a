import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from operator import attrgetter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from playmart.llm.capture_index import (
    INDEX_ORDER,
    build_sorted_index,
    with_capture_history,
)
from playmart.llm.loser_tree import merge_runs
from playmart.llm.warc import read_archives, write_archives
from playmart.llm.warc_records import Fetch, decode_record, encode_record
from tests.llm.plain import make_df, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched timestamp"
# Synthetic HTML that imitates a WARC record boundary.
FORGED_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def round_trip_warc(spark, output_dir, rows, **options):
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    write_archives(pages_df, str(output_dir), F.col("fetched"), **options)
    return read_archives(spark, str(output_dir))


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 64, 100])
def test_loser_tree_merge_is_stable(n_runs):
    rng = random.Random(n_runs)
    runs = [
        sorted([n] for n in rng.choices(range(9), k=rng.randint(0, 20)))
        for _ in range(n_runs)
    ]
    assert list(map(id, merge_runs(runs))) == list(map(id, sorted(sum(runs, []))))


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    output_dir = tmp_path / "a folder é%20"
    rows = [
        (
            5,
            "http://a.test/5",
            FORGED_WARC_RECORD,
            datetime(2024, 3, 10, 6, 0, 1, tzinfo=UTC),
        ),
        (-2, "http://a.test/é\r\nWARC-Type: x", FORGED_WARC_RECORD),
        (3, None, None),
        (4, "", ""),
        (6, "http://a.test/6", generate_text(1, 300_000)),
        (None, "http://a.test/", FORGED_WARC_RECORD),
        (7, "http://a.test/7", "twice"),
        (7, "http://a.test/7", "twice"),
    ]
    records = round_trip_warc(spark, output_dir, rows, archive_bytes=600).collect()
    by_id = {record.page_id: record for record in records}
    assert len(records) == len(rows)
    revisits = [record for record in records if record.record_type == "revisit"]
    assert {record.page_id: record.refers_to for record in revisits} == {5: -2, 4: 3}
    assert (by_id[5].date, by_id[3].date) == (
        "2024-03-10T06:00:01Z",
        "1970-01-01T00:00:00Z",
    )
    assert (by_id[-2].url, by_id[3].url) == (
        "http://a.test/%C3%A9%0D%0AWARC-Type:%20x",
        "about:blank",
    )

    for page_id, _, html, *_ in rows:
        record, payload = by_id[page_id], (html or "").encode()
        assert record.payload == (payload if record.record_type == "response" else None)
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        compressed_record = (output_dir / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        assert gzip.decompress(compressed_record).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}".encode()
        )


def test_small_payloads_are_not_deduplicated_and_unlisted_files_are_ignored(
    spark, tmp_path
):
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(
        encode_record(Fetch(9, "", ""), b"")
    )
    rows = [(n, "", html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    records_df = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=4)
    assert dict(records_df.select("page_id", "refers_to").collect()) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_detects_corrupt_records_and_truncated_archives(spark, tmp_path):
    # The record and the file are corrupted on purpose.
    record = gzip.decompress(encode_record(Fetch(1, "", ""), b"payload"))
    for corrupt_record in (
        record.replace(b"payload", b"PAYLOAD"),
        record.replace(b"payload", b"pay"),
    ):
        with pytest.raises(ValueError):
            decode_record(corrupt_record)
    records_df = round_trip_warc(spark, tmp_path, [(1, "", "a page")])
    (archive,) = tmp_path.glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-3])
    with pytest.raises(PythonException, match="ends within the record"):
        records_df.collect()


def test_index_is_globally_sorted_when_hot_url_spans_many_ranges(spark, tmp_path):
    rng = random.Random(1)
    other_urls = [
        f"http://{host}.test/{path}"
        for host in ("a", "a.b", "b.a")
        for path in ("", "x", "é")
    ]
    urls = ["https://www.Hot.test/", "http://hot.test#top"] * 400 + rng.choices(
        other_urls, k=700
    )
    timestamps = [datetime.fromtimestamp(rng.randrange(500) * 10**6, UTC) for _ in urls]
    rows = [
        (n, url, str(n % 50), ts) for n, (url, ts) in enumerate(zip(urls, timestamps))
    ]
    captures_df = round_trip_warc(spark, tmp_path, rows, archive_bytes=100_000).drop(
        "payload"
    )

    index = build_sorted_index(captures_df, range_captures=150)
    assert len(index.inputFiles()) >= 8
    index = sorted(with_capture_history(index).collect(), key=attrgetter(*INDEX_ORDER))
    assert [capture.position for capture in index] == list(range(1, 1501))
    history = [
        (capture.capture_no, capture.n_captures)
        for capture in index
        if capture.url_key == "test,hot)/"
    ]
    assert history == [(number, 800) for number in range(1, 801)]


def test_empty_input(spark, tmp_path):
    assert build_sorted_index(round_trip_warc(spark, tmp_path, [])).collect() == []
