"""Allow or block pages by their URL, using built-in expressions only.

Rules and blocklisted URLs become canonical entries in a blocked Bloom filter. Each page probes it
with the few lookup keys that could match its URL. Only possible hits go on to an exact hash join
with the entries, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.bloom import BlockedBloomFilter, bloom_filtered_join
from playmart.llm.documents import lower_ascii, null_to_empty, pack_rows, unpack_rows
from playmart.operators.joins import adaptive_join
from playmart.sources.frames import is_broadcastable
from playmart.sources.scratch import materialise_with_metrics

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"^(?:[^@]*+@)?(?:www\.)?|\.?(?::80|:443)?\z"
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid)="


def url_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lower-casing ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal.

    Drops the scheme, credentials, `www.`, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    path = F.regexp_replace(url_path(url), r"/\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, path), query)


def filter_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed` and `verdict` columns based on each row's `url`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest matching rule applies, and `block` wins ties. If no rule
    matches, a page is blocked when its canonical URL equals that of a `url` in `blocklist`.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Entries without a
    host are ignored, a null rule path matches every path, and any verdict but `allow` blocks.
    Entries are deduplicated, while duplicate pages are preserved.
    """
    entries, metrics = materialise_with_metrics(
        _build_filter_entries(rules, blocklist),
        entries=F.count("*"),
        shapes=F.collect_set(
            F.when(~F.col("is_url"), F.struct("n_labels", "path_length"))
        ),
    )
    entry_hash = F.xxhash64("is_url", "entry")
    bloom_filter = BlockedBloomFilter(entries, entry_hash, metrics["entries"])

    url = null_to_empty("url")
    parsed_pages = pack_rows(pages, url=url, host=url_host(url), path=url_path(url))
    lookup_keys = parsed_pages.select(
        "url", F.inline(_build_lookup_keys(metrics["shapes"]))
    )
    build_side = entries if is_broadcastable(entries) else entries.hint("shuffle_hash")
    matches = adaptive_join(
        bloom_filter.possible_hits(lookup_keys, entry_hash),
        build_side,
        ["is_url", "entry"],
    )

    precedence = F.struct(F.length("entry").alias("length"), "blocks", "entry")
    matches_by_url = matches.groupBy("url").agg(
        F.max(F.when(~F.col("is_url"), precedence)).alias("best"),
        F.bool_or("is_url").alias("listed"),
    )
    is_blocked = F.coalesce("best.blocks", "listed", F.lit(False))
    return unpack_rows(
        bloom_filtered_join(parsed_pages, matches_by_url, ["url"], "left"),
        "host",
        "path",
        rule=F.col("best.entry"),
        listed=F.coalesce("listed", F.lit(False)),
        verdict=F.when(is_blocked, "block").otherwise("allow"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    host = lower_ascii("host")
    path = null_to_empty("path")
    is_valid_rule = host.rlike(r"^[^/]+\z") & ((path == "") | path.startswith("/"))
    entries = rules.filter(is_valid_rule).select(
        F.lit(False).alias("is_url"),
        F.concat(host, path).alias("entry"),
        (~F.col("verdict").eqNullSafe("allow")).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )
    if blocklist is not None:
        url_entries = blocklist.filter(url_host(F.col("url")) != "").select(
            F.lit(True).alias("is_url"), canonicalize_url(F.col("url")).alias("entry")
        )
        entries = entries.unionByName(url_entries, allowMissingColumns=True)
    return entries.distinct()


def _build_lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build an array of a page's host and path truncated to each rule shape, plus its canonical URL.

    A shape is a (host label count, path length) pair, so even millions of rules have few shapes.
    """

    def make_key(is_url: bool, entry: Column) -> Column:
        return F.struct(F.lit(is_url).alias("is_url"), entry.alias("entry"))

    def make_rule_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return make_key(False, F.concat(domain, F.left("path", shape[1])))

    shapes_sql = ", ".join(
        f"array({n_labels}, {path_length})" for n_labels, path_length in sorted(shapes)
    )
    rule_keys = F.transform(
        F.expr(f"array({shapes_sql})").cast("array<array<int>>"), make_rule_key
    )
    return F.array_append(rule_keys, make_key(True, canonicalize_url(F.col("url"))))
