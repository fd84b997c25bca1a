"""Mix sources to target weights by resampling documents, using built-in expressions only.

Word counts are aggregated per source and converted to a sampling rate. Each document is emitted
floor(rate) times, plus once more with probability equal to the rate's fractional part. Sampling
uses a hash of the document id, so it is deterministic across reruns and task retries. The plan is
a DataFrame because there may be as many sources as hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.documents import (
    WORD_PATTERN,
    null_safe_key,
    null_to_empty,
    pack_rows,
    unpack_rows,
)
from playmart.operators.joins import adaptive_join
from playmart.operators.numbering import number_rows
from playmart.sources.scratch import materialise, materialise_with_metrics


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum `size` per `source` as `source_size`, including the null source."""
    return materialise(docs.groupBy("source").agg(F.sum(size).alias("source_size")))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    numbered = number_rows(sources, "weight", [F.asc_nulls_last("source")], start=0)
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(weight_array, (F.col("weight") % len(weights)).cast("int"))
    )


def plan_mix(sources: DataFrame, budget_share: float, max_repeats: float) -> DataFrame:
    """Add `target` and `rate` to distinct sources that have a `source_size` and a `weight`.

    The budget is `budget_share` times the total size and is allocated by weight. Each target is
    capped at `max_repeats` times its source's size. Any excess is redistributed to uncapped
    sources, or left unused once all are capped. A null or zero weight or size gives a target of 0.
    """
    sources, metrics = materialise_with_metrics(
        sources.fillna(0, ["source_size", "weight"]), size=F.sum("source_size")
    )
    budget = budget_share * (metrics["size"] or 0)
    cap = F.col("source_size") * float(max_repeats)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))

    # Water-filling: the level (words per unit of weight) never decreases, and the loop continues
    # only while more sources reach their cap.
    level, n_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, cap)).alias("spent"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        level = max(level, (budget - (totals.spent or 0)) / totals.open_weight)
        n_capped = totals.n_full

    target = F.least(cap, level * weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the `source_size`, `target` and `rate` of each row's source; null if not in the plan."""
    return unpack_rows(_join_plan(docs, plan), "source_size", "target", "rate")


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` at the planned rates, adding a zero-based `copy_no`.

    Null is treated as a separate source, and sources missing from the plan are dropped. Empty and
    null texts are sampled normally. Rows with the same id, including null, get the same random
    value.
    """
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id"), 11
    ) / float(1 << 53)
    n_copies = F.floor("rate") + (random_value < F.col("rate") - F.floor("rate")).cast(
        "int"
    )
    exploded_copies = F.posexplode(
        F.array_repeat(F.lit(0), n_copies.cast("int"))
    ).alias("copy_no", "_")
    return unpack_rows(_join_plan(docs, plan).select("row", exploded_copies), "copy_no")


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    join_key = null_safe_key("source")
    rates = plan.select(join_key.alias("source"), "source_size", "target", "rate")
    return adaptive_join(pack_rows(docs, source=join_key), rates, ["source"], "left")
