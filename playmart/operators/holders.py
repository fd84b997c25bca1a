"""Building blocks for set joins, with sets represented as distinct (`owner`, `token`) rows.

Two owners overlap only if they share a token, but a self-join on a common token is quadratic.
The joins built on this module therefore generate pairs from rare tokens only, and look up the
most common tokens afterwards (prefix filtering; Chaudhuri et al., ICDE 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import adaptive_join
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialise, materialise_with_metrics

# Approximate number of owners per tile when generating pairs. Bounds the group size in each task.
TILE = 256


@dataclass(frozen=True)
class TokenFrequencies:
    """Token frequency statistics.

    `large` holds the frequency (`holders`) of the few tokens that are common or exceed one tile.
    Unlike `add_token_frequency`, joining only these tokens rarely shuffles the input. `pairs` is
    the number of owner pairs across all tokens, and `rare_pairs` excludes the common tokens.
    """

    large: DataFrame
    common_from: int
    most_holders: int
    pairs: int
    rare_pairs: int

    @classmethod
    def of(cls, tokens_df: DataFrame, common_from: int) -> TokenFrequencies:
        """Count the owners per token. A token with at least `common_from` owners is common."""
        frequency = F.col("holders")
        pair_count = F.expr("holders * (holders - 1) div 2")
        counts_df, metrics = materialise_with_metrics(
            tokens_df.groupBy("token").agg(F.count("*").alias("holders")),
            most_holders=F.zeroifnull(F.max(frequency)),
            pairs=F.zeroifnull(F.sum(pair_count)),
            rare_pairs=F.zeroifnull(F.sum(F.when(frequency < common_from, pair_count))),
        )
        large_df = materialise(
            counts_df.filter((frequency >= common_from) | (frequency > TILE))
        )
        return cls(large_df, common_from, **metrics)

    @property
    def has_common(self) -> bool:
        return self.most_holders >= self.common_from

    def common(self, tokens_df: DataFrame) -> DataFrame:
        """Return the rows whose token is common, with its frequency in `holders`."""
        return adaptive_join(tokens_df, self._common_tokens(), ["token"])

    def rare(self, tokens_df: DataFrame) -> DataFrame:
        """Return the rows whose token is not common."""
        return adaptive_join(tokens_df, self._common_tokens(), ["token"], "left_anti")

    def for_tiles(self, tokens_df: DataFrame) -> DataFrame:
        """Add `holders` for pair generation. Frequencies below `TILE` may be rounded up to it."""
        if self.most_holders <= TILE:
            return tokens_df.withColumn("holders", F.lit(TILE))
        return adaptive_join(tokens_df, self.large, ["token"], "left").fillna(
            {"holders": TILE}
        )

    def _common_tokens(self) -> DataFrame:
        return self.large.filter(F.col("holders") >= self.common_from)


def add_token_frequency(tokens_df: DataFrame) -> DataFrame:
    """Add `holders`, the number of rows with the same token."""
    counts_df = tokens_df.groupBy("token").agg(F.count("*").alias("holders"))
    return adaptive_join(tokens_df, counts_df, ["token"])


def generate_token_pairs(tokens_df: DataFrame, member: Column) -> DataFrame:
    """Return all pairs `a` < `b` of `member` values for each token.

    Requires the `holders` column from `add_token_frequency`.
    """
    return (
        _build_tile_pairs(tokens_df, member)
        .selectExpr("low < high AS across", "explode(lows) AS one", "highs")
        .selectExpr("across", "one", "explode(highs) AS other")
        .filter("across OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )


def generate_packed_pairs(tokens_df: DataFrame) -> DataFrame:
    """Return owner pairs like `generate_token_pairs`, as `b` and a `partners` array per tile."""
    stack_expr = (
        "stack(2, lows, highs, if(low < high, highs, NULL), lows) AS (ones, others)"
    )
    return (
        _build_tile_pairs(tokens_df, F.col("owner"))
        .selectExpr(stack_expr)
        .selectExpr("explode(ones) AS b", "others")
        .filter("array_min(others) < b")
        .selectExpr("b", "filter(others, a -> a < b) AS partners")
    )


def _build_tile_pairs(tokens_df: DataFrame, member: Column) -> DataFrame:
    """Group members by token and tile pair to distribute each token's work across tasks."""
    n_tiles = F.ceil(F.col("holders") / TILE)
    group_keys = ("token", "low", "high")
    return (
        tokens_df.filter("holders > 1")
        .select(
            "token",
            member.alias("member"),
            F.pmod(F.xxhash64("owner"), n_tiles).alias("tile"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        # An explicit count stops AQE from coalescing partitions that are small only before pairing.
        .repartition(get_shuffle_partitions(tokens_df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("collect_list(member) FILTER (WHERE tile = low) AS lows"),
            F.expr("collect_list(member) FILTER (WHERE tile = high) AS highs"),
        )
    )
