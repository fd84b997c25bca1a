"""Exact shared-token counts for all pairs of owners that meet a minimum overlap."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.holders import (
    TILE,
    TokenFrequencies,
    generate_packed_pairs,
    add_token_frequency,
)
from playmart.operators.joins import adaptive_join
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_n_per_key
from playmart.session import compute_task_count
from playmart.sources.scratch import materialise, materialise_with_metrics

# Target pairs per task, and the token count at which an owner's pairs are salted across tasks.
_TASK_PAIRS = 2_000_000
_BUSY_OWNER = 20_000


@dataclass(frozen=True)
class _OwnerIndex:
    """An index whose `numbers` maps each `owner` to an id (`number`) and token count (`tokens`).

    Ids up to `busy` are the skewed owners. Ids up to `leading` include all marked owners.
    """

    numbers: DataFrame
    busy: int
    leading: int

    @classmethod
    def of(
        cls, owner_tokens: DataFrame, min_tokens: int, marked: DataFrame | None = None
    ) -> _OwnerIndex:
        """Index owners with at least `min_tokens`: skewed, then `marked`, then by descending size."""
        flagged = owner_tokens.selectExpr("owner", "false AS marked")
        if marked is not None:
            flagged = flagged.unionByName(marked.selectExpr("owner", "true AS marked"))
        token_count = F.count_if(~F.col("marked"))
        has_priority = F.bool_or("marked") | (token_count >= _BUSY_OWNER)
        owner_stats = flagged.groupBy("owner").agg(
            token_count.alias("tokens"), has_priority.alias("leads")
        )
        owners, metrics = materialise_with_metrics(
            owner_stats.filter(F.col("tokens") >= min_tokens),
            busy=F.count_if(F.col("tokens") >= _BUSY_OWNER),
            leading=F.count_if("leads"),
        )
        owner_ids = number_rows(
            owners, "number", [F.desc("leads"), F.desc("tokens"), F.col("owner")]
        )
        return cls(
            owner_ids.selectExpr("owner", "int(number) AS number", "tokens"), **metrics
        )

    def number(self, owner_tokens: DataFrame) -> DataFrame:
        """Replace each `owner` with its integer id, dropping owners that are not in the index."""
        indexed = adaptive_join(owner_tokens, self.numbers.drop("tokens"), ["owner"])
        return indexed.drop("owner").withColumnRenamed("number", "owner")


def count_shared_tokens(
    owner_tokens: DataFrame,
    min_shared: int,
    common_from: int = TILE,
    closest: int | None = None,
    frequencies: TokenFrequencies | None = None,
) -> DataFrame:
    """Return owner pairs `a` < `b` sharing at least `min_shared` tokens, with their `shared` count.

    Uses prefix filtering: each owner's `min_shared` - 1 most frequent tokens are deferred. Neither
    owner in a qualifying pair defers their rarest shared token, so the pair is still found, while
    the most frequent tokens are never expanded into pairs. Only tokens with at least `common_from`
    owners are deferred; that threshold affects performance only.

    With `closest`, all pairs are still counted and ranked, but a pair is returned only if one
    owner is among the other's `closest` nearest neighbours. Ranking is by Jaccard `similarity`,
    which is added as a column, with ties broken by the smallest owner.

    `owner_tokens` must have distinct (`owner`, `token`) rows. It is scanned several times; passing
    its `frequencies` saves one scan.
    """
    frequencies = frequencies or TokenFrequencies.of(owner_tokens, common_from)
    if min_shared > 1 and frequencies.has_common:
        index = _OwnerIndex.of(
            owner_tokens, min_shared, marked=frequencies.common(owner_tokens)
        )
        pairs = _count_with_prefix_filter(owner_tokens, index, frequencies, min_shared)
    else:
        index = _OwnerIndex.of(owner_tokens, min_shared)
        tiled = frequencies.for_tiles(index.number(owner_tokens))
        pairs = _count_indexed_pairs(
            tiled, index, frequencies.pairs, F.col("shared") >= min_shared
        )
    if closest is None:
        return _resolve_owner_names(pairs, index.numbers)
    return _select_nearest_pairs(pairs, index.numbers, closest)


def count_pairs(
    owner_tokens: DataFrame, frequencies: TokenFrequencies, involving: DataFrame
) -> DataFrame:
    """Return owner pairs `a` < `b` with their count of `shared` rare tokens.

    Every pair with an `owner` in `involving` is returned; most others are filtered out.
    """
    rare = frequencies.rare(owner_tokens)
    index = _OwnerIndex.of(rare, 1, marked=involving)
    tiled = frequencies.for_tiles(index.number(rare))
    pairs = _count_indexed_pairs(
        tiled, index, frequencies.rare_pairs, F.col("a") <= index.leading
    )
    return _resolve_owner_names(pairs, index.numbers)


def _count_indexed_pairs(
    tiled: DataFrame, index: _OwnerIndex, max_cooccurrences: int, condition: Column
) -> DataFrame:
    """Count `shared` tokens per id pair `a` < `b` and keep the rows matching `condition`.

    Most pairs co-occur only once, so map-side aggregation would save little. Pairs are instead
    shuffled as arrays of ids, keyed by the owner with the higher id, which is the less skewed one.
    `max_cooccurrences` determines the number of partitions.
    """
    is_skewed = F.col("b") <= index.busy
    return (
        generate_packed_pairs(tiled)
        .withColumn("piece", F.when(is_skewed, F.spark_partition_id()))
        .repartition(
            compute_task_count(tiled.sparkSession, max_cooccurrences, _TASK_PAIRS),
            "b",
            "piece",
        )
        .select(F.explode("partners").alias("a"), "b", "piece")
        .groupBy("a", "b", "piece")
        .agg(F.count("*").alias("shared"))
        .filter(is_skewed | condition)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(condition)
    )


def _count_with_prefix_filter(
    owner_tokens: DataFrame,
    index: _OwnerIndex,
    frequencies: TokenFrequencies,
    min_shared: int,
) -> DataFrame:
    """Count shared prefix tokens, then add deferred tokens where both owners have common tokens."""
    common = materialise(index.number(frequencies.common(owner_tokens)))
    frequency_order = [F.desc("holders"), F.desc("token")]
    deferred = materialise(
        top_n_per_key(common, ["owner"], frequency_order, min_shared - 1)
    )
    common_prefix, metrics = materialise_with_metrics(
        add_token_frequency(
            common.drop("holders").join(deferred, ["owner", "token"], "left_anti")
        ),
        pairs=F.expr("zeroifnull(sum(holders - 1)) div 2"),
    )
    tiled = frequencies.for_tiles(
        frequencies.rare(index.number(owner_tokens))
    ).unionByName(common_prefix)

    may_share_deferred = F.col("b") <= index.leading
    meets_threshold = F.col("shared") >= min_shared
    max_cooccurrences = frequencies.rare_pairs + metrics["pairs"]
    pairs = materialise(
        _count_indexed_pairs(
            tiled, index, max_cooccurrences, may_share_deferred | meets_threshold
        )
    )
    full_counts = _add_deferred_token_counts(
        pairs.filter(may_share_deferred), deferred, common
    )
    return pairs.filter(~may_share_deferred).unionByName(
        full_counts.filter(meets_threshold)
    )


def _add_deferred_token_counts(
    pairs: DataFrame, deferred: DataFrame, common: DataFrame
) -> DataFrame:
    """Add to each pair's count the shared tokens that either owner deferred."""

    def match_deferred_tokens(deferring_side: str, other_side: str) -> DataFrame:
        candidates = adaptive_join(
            pairs,
            deferred.selectExpr(f"owner AS {deferring_side}", "token"),
            [deferring_side],
        )
        other_tokens = common.selectExpr(f"owner AS {other_side}", "token")
        return adaptive_join(
            candidates, other_tokens, [other_side, "token"], "left_semi"
        ).select("a", "b", "token")

    uncounted = (
        match_deferred_tokens("a", "b")
        .unionByName(match_deferred_tokens("b", "a"))
        .distinct()
    )
    return (
        pairs.unionByName(uncounted.selectExpr("a", "b", "1L AS shared"))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def _select_nearest_pairs(
    pairs: DataFrame, owner_ids: DataFrame, limit: int
) -> DataFrame:
    """Return each owner's `limit` most similar pairs with names resolved, breaking ties by name."""
    name_ranks = number_rows(owner_ids, "place", [F.col("owner")])
    for side in ("a", "b"):
        lookup = name_ranks.selectExpr(
            f"number {side}", f"place place_{side}", f"tokens tokens_{side}"
        )
        pairs = adaptive_join(pairs, lookup, [side])
    directed = pairs.selectExpr(
        "stack(2, place_a, place_b, place_b, place_a) AS (a, b)",
        "shared",
        "shared / (tokens_a + tokens_b - shared) AS similarity",
    )
    nearest = top_n_per_key(directed, ["a"], [F.desc("similarity"), "b"], limit)
    deduplicated = nearest.selectExpr(
        "least(a, b) a", "greatest(a, b) b", "shared", "similarity"
    ).distinct()
    return _resolve_owner_names(
        deduplicated, name_ranks.selectExpr("owner", "place AS number")
    )


def _resolve_owner_names(pairs: DataFrame, owner_ids: DataFrame) -> DataFrame:
    measures = pairs.drop("a", "b").columns
    for side in ("a", "b"):
        pairs = adaptive_join(
            pairs, owner_ids.selectExpr(f"owner owner_{side}", f"number {side}"), [side]
        )
    return pairs.selectExpr(
        "least(owner_a, owner_b) a", "greatest(owner_a, owner_b) b", *measures
    )
