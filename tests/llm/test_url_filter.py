import random

import pytest
from pyspark.sql import functions as F

from playmart.llm import bloom
from playmart.llm.url_filter import canonicalize_url, filter_urls
from tests.llm.plain import (
    make_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.com", "/de", "block"),
    ("whole.test", None, None),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/xy", "block"),
    (None, "/", "block"),
]
BLOCKLIST = [
    ("HTTP://www.Listed.test:80/a/?y=2&x=1",),
    ("http://example.net/en/1",),
    (None,),
    ("",),
]

# The username in one of these URLs is fake.
EXPECTED_VERDICTS = {
    "http://a.b.NET/x?y#z": ("a.b.net", "/x", "net/", "block"),
    "http://m.example.net/en/2": ("m.example.net", "/en/2", "example.net/en/", "allow"),
    "http://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "x://example.com/delta://b.org": (
        "example.com",
        "/delta://b.org",
        "example.com/de",
        "block",
    ),
    "://É.whole.test#/": ("É.whole.test", "", "whole.test", "block"),
    "http://a.tie.test/xyz": ("a.tie.test", "/xyz", "tie.test/xy", "block"),
    "https://me@listed.test/a?x=1&utm_source=f&y=2#top": (
        "me@listed.test",
        "/a",
        None,
        "block",
    ),
    "https://listed.test/a?x=1": ("listed.test", "/a", None, "allow"),
    "http://"
    + "a." * 5000
    + "net"
    + "/b" * 5000: ("a." * 5000 + "net", "/b" * 5000, "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, urls, rules, blocklist=()):
    pages_df = with_conflicting_columns(
        make_df(spark, [(url, "old") for url in urls], "url string, rule string")
    )
    blocklist_df = make_df(spark, blocklist, "url string")
    return filter_urls(
        pages_df, make_df(spark, rules, RULES_SCHEMA), blocklist_df
    ).collect()


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    rows = run_url_filter(spark, 2 * list(EXPECTED_VERDICTS), RULES, BLOCKLIST)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_VERDICTS
    assert len(rows) == 2 * len(EXPECTED_VERDICTS) and preserves_conflicting_columns(
        rows
    )


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(bloom, "_BITS_PER_KEY", 1)
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(1)

    def generate_host_and_path(max_segments):
        host_labels, path_segments = [
            rng.choices("abcd", k=rng.randint(2, max_segments)) for _ in "hp"
        ]
        return ".".join(host_labels), "/" + "/".join(path_segments)

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    urls = ["http://" + "".join(generate_host_and_path(4)) for _ in range(1000)]
    for row in run_url_filter(spark, urls, rules, [(url,) for url in urls[:100]]):
        matching_rules = [
            (len(host + path), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        blocklist_fallback = (0, "block" if row.url in urls[:100] else "allow", None)
        assert (row.verdict, row.rule) == max(
            matching_rules, default=blocklist_fallback
        )[1:]


def test_empty_inputs(spark):
    assert run_url_filter(spark, [], RULES) == []
    assert [row.verdict for row in run_url_filter(spark, ["http://a.net/"], [])] == [
        "allow"
    ]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://WWW.A.test.:443/P/?b=1&gclid=2&a=#c": "a.test/P?a=&b=1",
        "http://a.test:8080/?": "a.test:8080",
        "no url": "",
    }
    urls_df = make_df(spark, zip(expected), "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )
