"""Score texts for toxicity with a linear model over character n-grams (Wang and Manning, 2012).

Naive Bayes gives each n-gram a log-count ratio, which measures how much more likely it is in toxic
texts than in clean ones. The most discriminative n-grams become features, scaled by that ratio,
and a logistic regression is fitted on them. Features are normalised by text length, so a long
clean text does not accumulate a high score. The text is the only input, and scoring needs no
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playmart.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    iter_weighted_slices,
    merge_counts,
    split_text_batches,
)
from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.documents import pack_rows, unpack_rows, sanitise_text
from playmart.llm.folding import SPACE, FoldedTexts, build_folding_table
from playmart.llm.sharing import BroadcastValue, limit_arrow_batches
from playmart.sources.scratch import materialise, materialise_with_metrics

TOXIC_FROM = 0.5

_GRAM_CHARS = range(3, 9)
_SLOT_BITS = 22
# Select n-grams that are at least twice as likely in one class and pass a G-test at the 5% level.
_MIN_LOG_RATIO = math.log(2)
_MIN_G_STATISTIC = 3.84
_SMOOTHING = 8
# Density is the count per _DENSITY_CHARS characters, with text length floored at _SHORT_TEXT_CHARS.
_DENSITY_CHARS, _SHORT_TEXT_CHARS = 1000, 400
_BYTES_AT_ONCE = 1 << 18
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted feature hash `slots` and their `weights` per unit of density."""

    folding: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, feature indices and weighted values, sorted by text and feature."""
        is_feature = np.zeros(1 << _SLOT_BITS, bool)
        is_feature[self.slots] = True
        chunk_features = []
        for chunk in iter_weighted_slices(
            np.diff(flatten_bytes(texts)[1]), _BYTES_AT_ONCE
        ):
            folded = FoldedTexts.of(texts[chunk].to_pylist(), self.folding)
            text_idx, slots, counts = _count_ngrams(folded, is_feature)
            feature_idx = np.searchsorted(self.slots, slots)
            lengths = np.maximum(np.diff(folded.offsets), _SHORT_TEXT_CHARS)
            values = (
                np.sqrt(counts * _DENSITY_CHARS / lengths[text_idx])
                * self.weights[feature_idx]
            )
            chunk_features.append((chunk.start + text_idx, feature_idx, values))
        return tuple(map(np.concatenate, zip(*chunk_features)))

    def scores(self, texts: pa.Array) -> pa.Array:
        text_idx, _, values = self.features(texts)
        margins = self.intercept + np.bincount(text_idx, values, len(texts))
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_examples` documents are used, sampled by a hash of their ids. Null ids and labels
    are ignored. Ids are deduplicated, and an id is toxic if any of its labels is. Unless both
    classes are present, the model returns a constant score, which is low unless all examples
    were toxic.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    examples, metrics = materialise_with_metrics(
        _sample_training_examples(docs, labels, max_examples),
        all=F.count("*"),
        toxic=F.count_if("toxic"),
    )
    n_toxic = metrics["toxic"]
    n_clean = metrics["all"] - metrics["toxic"]
    prior = math.log((n_toxic + 1) / (n_clean + 2))
    model = ToxicityModel(
        build_folding_table(), np.zeros(0, np.int64), np.zeros(0), prior
    )
    if not (n_toxic and n_clean):
        return model

    examples = examples.coalesce(spark.sparkContext.defaultParallelism)
    slots, ratios = _compute_log_count_ratios(examples, max_features)
    if not len(slots):
        return model

    broadcast_model = BroadcastValue(spark, replace(model, slots=slots, weights=ratios))
    schema = StructType().add("label", "double").add("features", VectorUDT())
    vectors = examples.mapInArrow(
        lambda batches: _build_feature_vectors(batches, broadcast_model.value), schema
    )
    regression = LogisticRegression(
        regParam=1 / metrics["all"], standardization=False, maxIter=60, tol=1e-4
    )
    n_tasks = math.ceil(metrics["all"] / _EXAMPLES_PER_TASK)
    fitted = regression.fit(materialise(vectors).coalesce(n_tasks))
    weights = ratios * fitted.coefficients.toArray()
    return replace(model, slots=slots, weights=weights, intercept=fitted.intercept)


def add_toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic. Null is scored as empty text."""
    return unpack_rows(_score_documents(docs, model), "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM
) -> DataFrame:
    return unpack_rows(_score_documents(docs, model).where(F.col("score") < threshold))


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    score_udf = F.arrow_udf(lambda texts: broadcast_model.value.scores(texts), "double")
    return pack_rows(docs, score=score_udf(sanitise_text("text")))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, sanitise_text("text").alias("text"))
    sampled_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy(doc_id)
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return bloom_filtered_join(
        texts, sampled_labels, ["doc_id"], "inner"
    ).dropDuplicates(["doc_id"])


def _compute_log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted slots of the most discriminative n-grams and their log-count ratios."""
    broadcast_folding = examples.sparkSession.sparkContext.broadcast(
        build_folding_table()
    )
    doc_freqs, totals = materialise_with_metrics(
        examples.mapInArrow(
            lambda batches: _count_document_frequencies(
                batches, broadcast_folding.value
            ),
            "slot bigint, clean int, toxic int",
        )
        .groupBy("slot")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        clean=F.sum("clean"),
        toxic=F.sum("toxic"),
    )
    totals = {label: total or 1 for label, total in totals.items()}
    scaled_freqs = {
        label: F.col(label) * (sum(totals.values()) / total)
        for label, total in totals.items()
    }

    def g_term(label: str) -> Column:
        log_observed_over_expected = F.log(
            scaled_freqs[label] / (F.col("clean") + F.col("toxic"))
        )
        return F.coalesce(2 * F.col(label) * log_observed_over_expected, F.lit(0.0))

    ratio = F.log(
        (scaled_freqs["toxic"] + _SMOOTHING) / (scaled_freqs["clean"] + _SMOOTHING)
    )
    top_features = (
        doc_freqs.select(
            "slot", ratio.alias("ratio"), (g_term("clean") + g_term("toxic")).alias("g")
        )
        .where((F.abs("ratio") >= _MIN_LOG_RATIO) & (F.col("g") >= _MIN_G_STATISTIC))
        .orderBy(F.desc("g"), "slot")
        .limit(max_features)
        .toArrow()
        .sort_by("slot")
    )
    return top_features["slot"].to_numpy(), top_features["ratio"].to_numpy()


def _count_ngrams(
    texts: FoldedTexts, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams within space-padded words, returning text indices, slots and counts."""
    padded = np.append(np.uint32(SPACE), texts.chars)
    keys, counts = np.zeros((2, 0), np.int64)
    for start in range(0, len(padded), _BYTES_AT_ONCE):
        chunk_keys = [np.zeros(0, np.int64)]
        for slots, is_within_word in _hash_ngrams(
            padded[start : start + _BYTES_AT_ONCE + _GRAM_CHARS.stop]
        ):
            is_selected = (
                is_within_word
                if slot_mask is None
                else is_within_word & slot_mask.take(slots)
            )
            positions = np.flatnonzero(is_selected[:_BYTES_AT_ONCE])
            ngrams_per_text = np.diff(np.searchsorted(positions, texts.offsets - start))
            text_idx = np.repeat(np.arange(len(ngrams_per_text)), ngrams_per_text)
            chunk_keys.append(text_idx << _SLOT_BITS | slots[positions])
        keys, counts = merge_counts(keys, counts, np.concatenate(chunk_keys))
    return keys >> _SLOT_BITS, keys & ((1 << _SLOT_BITS) - 1), counts


def _hash_ngrams(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the slot at each position and a mask of n-grams with no inner space."""
    hashes = np.zeros(len(chars), np.uint32)
    is_within_word = np.ones(len(chars), bool)
    for length in range(1, min(_GRAM_CHARS.stop, len(chars) + 1)):
        hashes = (hashes[: len(chars) - length + 1] + chars[length - 1 :]) * 0x9E3779B1
        if length in _GRAM_CHARS:
            is_within_word = is_within_word[: len(hashes)] & (
                chars[length - 2 : -1] != SPACE
            )
            yield hashes >> (32 - _SLOT_BITS), is_within_word


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], folding_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents that contain each slot within one partition."""
    doc_freqs = np.zeros(2 << _SLOT_BITS, np.int32)
    for batch in split_text_batches(batches, _BYTES_AT_ONCE):
        text_idx, batch_slots, _ = _count_ngrams(
            FoldedTexts.of(batch["text"].to_pylist(), folding_table)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        np.add.at(doc_freqs, 2 * batch_slots + is_toxic[text_idx], np.int32(1))
    clean_freqs = doc_freqs[0::2]
    toxic_freqs = doc_freqs[1::2]
    slots = np.flatnonzero(clean_freqs | toxic_freqs)
    yield pa.record_batch(
        {"slot": slots, "clean": clean_freqs[slots], "toxic": toxic_freqs[slots]}
    )


def _build_feature_vectors(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    """Yield batches of labels and features, encoded as sparse vectors in the VectorUDT layout."""
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in batches:
        text_idx, feature_idx, values = model.features(batch["text"])
        offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(batch))).astype(
            np.int32
        )
        sparse_fields = [
            np.zeros(len(batch), np.int8),
            np.full(len(batch), len(model.slots), np.int32),
            pa.ListArray.from_arrays(
                offsets, feature_idx.astype(np.int32), vector_type["indices"].type
            ),
            pa.ListArray.from_arrays(offsets, values, vector_type["values"].type),
        ]
        vectors = pa.StructArray.from_arrays(sparse_fields, type=vector_type)
        yield pa.record_batch(
            {"label": batch["toxic"].cast(pa.float64()), "features": vectors}
        )
