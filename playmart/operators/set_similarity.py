"""Find pairs of sets whose Jaccard similarity meets a threshold.

The sizes of two sets determine their minimum overlap. With tokens sorted by ascending frequency,
each of the first few shared tokens must be followed, in both sets, by enough tokens to reach that
overlap (Wang, Li and Feng, SIGMOD 2012). Candidates are therefore generated from set prefixes
only, and only pairs with enough prefix matches are compared in full.

Prefix filtering is exact, but quadratic for sets made of common tokens. Tokens that appear in many
prefixes are therefore skipped, and candidates among those sets come from MinHash LSH instead.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import truncating_div
from playmart.operators.holders import generate_token_pairs, add_token_frequency
from playmart.operators.joins import adaptive_join
from playmart.operators.min_hash import find_lsh_candidate_pairs
from playmart.operators.numbering import number_rows
from playmart.sources.scratch import materialise

COMMON_TOKEN_THRESHOLD = 200


def find_similar_sets(
    tokens_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return owner pairs `a` < `b` with `similarity` >= `threshold` and their `shared` token count.

    `tokens_df` has distinct (`owner`, `token`) rows. Sets smaller than `min_size` are ignored.
    """
    frequency_order = [F.col(name) for name in ("owner", "holders", "token")]
    ordered_df = number_rows(add_token_frequency(tokens_df), "ordinal", frequency_order)
    prefixes_df = materialise(
        add_token_frequency(_select_prefix_tokens(ordered_df, threshold, min_size))
    )
    is_common = F.col("holders") >= COMMON_TOKEN_THRESHOLD
    candidates_df = _find_candidate_pairs(prefixes_df.filter(~is_common), threshold)

    lsh_owners_df = prefixes_df.filter(is_common).select("owner").distinct()
    if n_lsh_owners := lsh_owners_df.count():
        lsh_tokens_df = adaptive_join(ordered_df, lsh_owners_df, ["owner"], "left_semi")
        lsh_pairs_df = find_lsh_candidate_pairs(
            lsh_tokens_df, n_lsh_owners, float(threshold)
        )
        lsh_candidates_df = lsh_pairs_df.selectExpr(
            "a.owner smaller", "b.owner larger", "a.size + b.size sizes"
        )
        candidates_df = candidates_df.unionByName(lsh_candidates_df).distinct()

    probe_df = adaptive_join(
        candidates_df, ordered_df.selectExpr("owner AS smaller", "token"), ["smaller"]
    )
    lookup_df = ordered_df.selectExpr("owner AS larger", "token")
    overlap = F.col("shared")
    union_size = F.col("sizes") - F.col("shared")
    return (
        adaptive_join(probe_df, lookup_df, ["larger", "token"], "left_semi")
        .selectExpr(
            "least(smaller, larger) AS a", "greatest(smaller, larger) AS b", "sizes"
        )
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("a", "b", "shared", (overlap / union_size).alias("similarity"))
    )


def _select_prefix_tokens(
    ordered_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return each set's prefix tokens, with the set `size` and the count of tokens `after` each."""
    size = F.col("size")
    sets_df = ordered_df.groupBy("owner").agg(
        F.count("*").alias("size"), F.max("ordinal").alias("last")
    )
    min_candidate_size = F.greatest(_ceil_fraction(size, threshold), F.lit(min_size))
    return (
        adaptive_join(ordered_df, sets_df.filter(size >= min_size), ["owner"])
        .selectExpr("token", "owner", "size", "last - ordinal AS after")
        .filter(
            _is_in_prefix(
                F.col("after"), _min_overlap(size + min_candidate_size, threshold)
            )
        )
    )


def _find_candidate_pairs(prefixes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`smaller`, `larger`) pairs with enough prefix matches, and their summed `sizes`."""
    min_overlap = _min_overlap(F.col("sizes"), threshold)
    return (
        generate_token_pairs(prefixes_df, F.struct("size", "owner", "after"))
        .withColumn("sizes", F.col("a.size") + F.col("b.size"))
        .filter(
            (F.col("a.size") >= min_overlap)
            & _is_in_prefix(F.least("a.after", "b.after"), min_overlap)
        )
        .groupBy(
            F.col("a.owner").alias("smaller"), F.col("b.owner").alias("larger"), "sizes"
        )
        .count()
        .filter(F.col("count") >= _min_prefix_matches(min_overlap))
        .drop("count")
    )


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(total_size, threshold / (1 + threshold))


def _min_prefix_matches(min_overlap: Column) -> Column:
    """Return the number of prefix matches required of a candidate pair.

    Any value from 1 to `min_overlap` is valid. Higher values mean longer prefixes but fewer
    candidates.
    """
    return 1 + truncating_div(min_overlap, 8)


def _is_in_prefix(n_remaining: Column, min_overlap: Column) -> Column:
    return n_remaining >= min_overlap - _min_prefix_matches(min_overlap)


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    return truncating_div(
        count * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )
