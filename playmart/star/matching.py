"""Exact and tolerant rules for matching logged songs to the song catalogue.

Each rule derives the same join key columns on both sides, so matching is always an equi-join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null
from playmart.functions.text import normalise_text
from playmart.operators.joins import adaptive_join, repeat_rows, salted_join
from playmart.operators.numbering import RangePartitions
from playmart.sources.scratch import materialise

LOGGED_SONG = ("song", "artist", "length")
MATCH_KEY = ("match_title", "match_artist", "match_seconds")

# Number of hash buckets for match keys. Bounds the size of the broadcast of non-empty buckets.
_LOTS = 1 << 20


class MatchRule(ABC):
    @abstractmethod
    def key_plays(self, plays: DataFrame) -> DataFrame:
        """Add the `MATCH_KEY` columns to rows that have the `LOGGED_SONG` columns."""

    @abstractmethod
    def key_catalog(self, catalog: DataFrame) -> DataFrame:
        """Return each catalogue row once per `MATCH_KEY` it matches. Key columns are never null."""

    def known_keys(self, catalog: DataFrame) -> DataFrame:
        """Return the distinct match keys in the catalogue."""
        return self.key_catalog(catalog).select(*MATCH_KEY).distinct()


@dataclass(frozen=True)
class ExactMatchRule(MatchRule):
    """Match on equal title, artist and length. Nulls never match."""

    def key_plays(self, plays: DataFrame) -> DataFrame:
        return _with_match_key(
            plays, F.col("song"), F.col("artist"), _whole_seconds("length")
        )

    def key_catalog(self, catalog: DataFrame) -> DataFrame:
        valid_df = catalog.filter(all_not_null("title", "artist_name", "duration"))
        return _with_match_key(
            valid_df, F.col("title"), F.col("artist_name"), _whole_seconds("duration")
        )


@dataclass(frozen=True)
class TolerantMatchRule(MatchRule):
    """Match on normalised title and artist, and on length (null as 0) within a tolerance.

    Lengths are whole seconds, so each catalogue row is exploded into the few lengths that differ
    from its duration by less than `seconds`. This avoids comparing a play with every recording of
    the same title.
    """

    seconds: int = 2

    def key_plays(self, plays: DataFrame) -> DataFrame:
        length = F.zeroifnull(_whole_seconds("length"))
        return _with_match_key(
            plays, normalise_text("song"), normalise_text("artist"), length
        )

    def key_catalog(self, catalog: DataFrame) -> DataFrame:
        duration = F.zeroifnull(_whole_seconds("duration"))
        tolerance = self.seconds - 1
        lengths = F.explode(F.sequence(duration - tolerance, duration + tolerance))
        valid_df = catalog.filter(all_not_null("title", "artist_name"))
        return _with_match_key(
            valid_df, normalise_text("title"), normalise_text("artist_name"), lengths
        )


EXACT = ExactMatchRule()
TOLERANT = TolerantMatchRule()


@dataclass(frozen=True)
class SongIndex:
    """Catalogue lookup with a row count (`copies`) per match key, `songid` and `artistid`.

    Duplicate catalogue rows are pre-aggregated, so each is shuffled and joined only once.
    """

    rule: MatchRule
    entries: DataFrame

    @classmethod
    def of(cls, catalog: DataFrame, rule: MatchRule) -> SongIndex:
        id_columns = F.col("song_id").alias("songid"), F.col("artist_id").alias(
            "artistid"
        )
        grouped_catalog = rule.key_catalog(catalog).groupBy(*MATCH_KEY, *id_columns)
        return cls(rule, grouped_catalog.agg(F.count("*").alias("copies")))

    @classmethod
    def of_repeats(cls, catalog: DataFrame, rule: MatchRule) -> SongIndex:
        """Build a small index of duplicate keys and their `copies`. Other keys default to 1."""
        key_counts_df = (
            rule.key_catalog(catalog)
            .groupBy(*MATCH_KEY)
            .agg(F.count("*").alias("copies"))
        )
        return cls(rule, key_counts_df.filter("copies > 1")).stored()

    def stored(self) -> SongIndex:
        """Return a materialised copy of the index for reuse across joins."""
        return SongIndex(self.rule, materialise(self.entries))

    def without_ids(self) -> SongIndex:
        """Return an index with only the match count per key, so joins do not fan out."""
        key_counts_df = self.entries.groupBy(*MATCH_KEY).agg(
            F.sum("copies").alias("copies")
        )
        return SongIndex(self.rule, key_counts_df)

    def repeats(self) -> SongIndex:
        """Derive the duplicate-key index (see `of_repeats`) from this index."""
        return SongIndex(
            self.rule, self.without_ids().entries.filter("copies > 1")
        ).stored()

    def candidates(self, plays: DataFrame) -> DataFrame:
        """Pre-filter plays by hash bucket without shuffling them. May include false positives."""
        bucket = F.pmod(F.xxhash64(*MATCH_KEY), F.lit(_LOTS))
        catalog_buckets_df = F.broadcast(
            self.entries.select(bucket.alias("_lot")).distinct()
        )
        keyed_df = self.rule.key_plays(plays)
        return keyed_df.join(
            catalog_buckets_df, bucket == F.col("_lot"), "left_semi"
        ).drop(*MATCH_KEY)

    def count_matches(self, plays: DataFrame, grouped: bool = False) -> DataFrame:
        """Return one row per play and matching id pair, with a `copies` count for reports to sum.

        An unmatched play has null ids and `copies` set to 1. `is_matched` distinguishes it from a
        match with null ids. Set `grouped` if the plays are already grouped by `MATCH_KEY`: the key
        columns are retained, and skew detection is skipped because there are no hot keys.
        """
        if grouped:
            joined_df = plays.join(self.entries, [*MATCH_KEY], "left")
        else:
            keyed_df = self.rule.key_plays(plays)
            joined_df = salted_join(
                keyed_df, self.entries, MATCH_KEY, "left", scatter_by=["start_time"]
            )
            joined_df = joined_df.drop(*MATCH_KEY)
        return joined_df.withColumn("is_matched", all_not_null("copies")).fillna(
            {"copies": 1}
        )

    def join(self, plays: DataFrame) -> DataFrame:
        """Left join plays to the catalogue: one row per match, or one with null ids if unmatched."""
        return repeat_rows(self.count_matches(plays), "copies")


def join_range_partitioned(
    plays: DataFrame, catalog: DataFrame, rule: MatchRule, ranges: RangePartitions
) -> DataFrame:
    """Left join like `SongIndex.join`, partitioning by `ranges` with a single shuffle of the plays.

    Catalogue rows are replicated to each range that needs them, so popular songs cause no skew.
    They are selected by key hash. A collision only replicates extra rows, because the final join
    compares the full keys.
    """
    keyed_df = ranges.label(rule.key_plays(plays))
    key_hash = F.xxhash64(*MATCH_KEY).alias("_hash")
    lookup_df = rule.key_catalog(catalog).select(
        key_hash,
        *MATCH_KEY,
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
    )
    replicated_df = adaptive_join(
        lookup_df, keyed_df.select(key_hash, "_range").distinct(), ["_hash"]
    ).drop("_hash")
    build_side_df = ranges.deal(replicated_df).hint("shuffle_hash")
    # Sorting by user greatly improves compression, as a user's plays share device and location.
    # The always-true filter stops the optimizer from eliminating the sort below the join.
    sorted_df = keyed_df.sortWithinPartitions("userid").filter(
        F.spark_partition_id() >= 0
    )
    return (
        ranges.deal(sorted_df)
        .join(build_side_df, ["_range", *MATCH_KEY], "left")
        .drop(*MATCH_KEY)
    )


def _whole_seconds(name: str) -> Column:
    return F.col(name).cast("bigint")


def _with_match_key(rows: DataFrame, *key_exprs: Column) -> DataFrame:
    return rows.select(
        "*", *[expr.alias(name) for expr, name in zip(key_exprs, MATCH_KEY)]
    )
