"""Match logged songs to catalogue songs with a classifier trained on labelled pairs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import repair_encoding
from playmart.models import classifier
from playmart.operators.joins import adaptive_join
from playmart.schemas import TableSpec
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import Warehouse

MATCH_SCORES = TableSpec(
    "match_scores",
    {
        "label_id": "bigint",
        "song_id": "string",
        "match_probability": "double",
        "predicted_match": "boolean",
    },
)

# Text to ignore when matching: "(Live)", "[Edit]", featured artists and a leading "The".
_TITLE_NOISE_PATTERN = r"[(\[][^()\[\]]*[)\]]"
_ARTIST_NOISE_PATTERN = r"^\h*the\h|\h(?:feat\.?|featuring|with)\h.*"

_FEATURE_EXPRS = (
    "title_likeness",
    "name_likeness",
    "least(title_likeness, name_likeness)",
    "title_edits = 0",
    "title_edits <= 2",
    "name_edits <= 2",
    "title_edits <= 2 AND name_likeness >= 0.6",
    "1 / (1 + seconds_apart)",
    "seconds_apart <= 5",
    "seconds_apart IS NULL",
    "title_edits IS NULL",
    "name_edits IS NULL",
)


def add_pair_features(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `features` that compare each pair's logged song with its candidate `song_id`.

    If a candidate has several catalogue variants, use the most frequent one with the logged title,
    falling back to the most frequent overall. Both lookups have unique join keys, so the joins do
    not fan out with the number of variants.
    """
    candidates = adaptive_join(
        catalog, pairs.select("song_id").distinct(), ["song_id"], "left_semi"
    )
    variant_counts = candidates.groupBy(
        "song_id",
        _normalise_name(F.col("title"), _TITLE_NOISE_PATTERN).alias("title"),
        _normalise_name(F.col("artist_name"), _ARTIST_NOISE_PATTERN).alias("name"),
        "duration",
    ).count()
    most_frequent = F.max(F.struct("count", "title", "name", "duration"))

    enriched = pairs.withColumns(
        {
            "title": _normalise_name(F.col("song"), _TITLE_NOISE_PATTERN),
            "name": _normalise_name(F.col("artist"), _ARTIST_NOISE_PATTERN),
        }
    )
    for variant_col, join_keys in {
        "same_title": ["song_id", "title"],
        "any_title": ["song_id"],
    }.items():
        lookup = variant_counts.groupBy(*join_keys).agg(
            most_frequent.alias(variant_col)
        )
        enriched = adaptive_join(enriched, lookup, join_keys, "left")
    enriched = enriched.withColumn("listed", F.coalesce("same_title", "any_title"))
    for field in ("title", "name"):
        max_length = f"greatest(length({field}), length(listed.{field}), 1)"
        enriched = enriched.selectExpr(
            "*",
            f"levenshtein({field}, listed.{field}) AS {field}_edits",
            f"1 - {field}_edits / {max_length} AS {field}_likeness",
        )
    enriched = enriched.withColumn(
        "seconds_apart", F.expr("abs(length - listed.duration)")
    )
    return enriched.select(
        *pairs.columns, classifier.assemble_features(list(map(F.expr, _FEATURE_EXPRS)))
    )


def train_and_score_matches(
    warehouse: Warehouse, labels: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Train on pairs reviewed before `cutoff`; score and store those reviewed on or after it."""
    features_df = materialise(add_pair_features(labels, catalog)).withColumnRenamed(
        "is_match", "label"
    )
    is_training = F.col("reviewed_on") < cutoff
    model = classifier.fit(
        features_df.filter(is_training & F.isnotnull("label")), len(_FEATURE_EXPRS)
    )
    scores = _predict_matches(model, features_df.filter(~is_training))
    auc = classifier.roc_auc(scores, "match_probability")
    return classifier.publish(warehouse, MATCH_SCORES, scores, model, auc)


def score_pairs(
    warehouse: Warehouse, pairs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Score new pairs (`song`, `artist`, `length` and `song_id` columns) with the saved model."""
    return _predict_matches(
        classifier.load(warehouse, MATCH_SCORES), add_pair_features(pairs, catalog)
    )


def _predict_matches(
    model: LogisticRegressionModel, features_df: DataFrame
) -> DataFrame:
    scores = classifier.predict(model, features_df, "match_probability")
    return scores.withColumn("predicted_match", F.col("match_probability") >= 0.5)


def _normalise_name(name: Column, noise_pattern: str) -> Column:
    """Repair a name's encoding, lowercase it and remove `noise_pattern` matches and whitespace."""
    return F.regexp_replace(
        F.lower(repair_encoding(name)["repaired"]), rf"{noise_pattern}|\h", ""
    )
