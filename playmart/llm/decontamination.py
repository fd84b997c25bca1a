"""Detect documents that contain a benchmark passage, even if reformatted or slightly edited.

Benchmark items are indexed by character q-grams, and a passage may start at any offset. Documents
are searched map-side using q-gram lemma filtering and banded alignment (see `alignment`), so the
corpus is not shuffled. A benchmark too large for one broadcast is searched in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.alignment import GRAM_CHARS, PassageIndex
from playmart.llm.arrays import split_text_batches
from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.documents import (
    ROW_KEY,
    pack_with_row_key,
    unpack_rows,
    sanitise_text,
)
from playmart.llm.folding import FoldedTexts, build_folding_table
from playmart.llm.sharing import BroadcastValue, limit_arrow_batches
from playmart.operators.joins import adaptive_join
from playmart.sources.frames import create_small_df, union_all
from playmart.sources.scratch import materialise, materialise_with_metrics

_MATCHES = "doc_key bigint, text_key int, piece_id bigint, edits bigint, end bigint"
_BYTES_AT_ONCE = 1 << 20
_PIECE_CHARS = 4000


@dataclass(frozen=True)
class OverlapCriteria:
    """Criteria for matching a benchmark item. Case, punctuation and whitespace are ignored.

    A passage of `passage_chars` or `quote_chars` characters, starting anywhere in the item, matches
    if its edit distance is at most `error_rate` times its length. An exact occurrence of
    `quote_words` consecutive words also matches. A shorter item is treated as a single passage.
    Passages under `min_chars` are ignored, since they could match by chance. `block_chars` limits
    how much text is indexed and broadcast at once.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 30
    block_chars: int = 1_000_000
    quote_chars: int = 50
    quote_words: int = 10

    def __post_init__(self) -> None:
        if not GRAM_CHARS <= self.min_chars <= self.passage_chars:
            raise ValueError(
                f"min_chars must lie between {GRAM_CHARS} and passage_chars"
            )
        if not 0 <= self.error_rate < 1 / GRAM_CHARS:
            raise ValueError(
                f"At an error rate of 1/{GRAM_CHARS} no q-gram need survive"
            )
        if self.quote_words < 1:
            raise ValueError("quote_words must be positive")

    def pieces(self, item: str) -> Iterator[str]:
        """Yield the item or, if long, overlapping word-aligned chunks covering all its passages."""
        if len(item) < self.min_chars:
            return
        margin = self.passage_chars
        for start in range(0, max(len(item) - margin, 0) + 1, _PIECE_CHARS):
            min_start = max(start - margin, 0)
            end = start + _PIECE_CHARS + margin
            prev_space = item.rfind(" ", min_start, start)
            next_space = item.find(" ", end, end + margin)
            yield item[
                max(prev_space + 1, min_start) : (
                    next_space if next_space >= 0 else end + margin
                )
            ]

    def passages(self, piece: str) -> np.ndarray:
        """Return (start, length, max edits) rows. Edits are capped so that a q-gram stays intact."""
        longest = min(self.passage_chars, len(piece))
        shortest = min(max(self.quote_chars, self.min_chars), longest)
        rows = []
        for length in {shortest, longest}:
            max_edits = min(
                math.floor(length * self.error_rate + 1e-9), length // GRAM_CHARS - 1
            )
            rows += [
                (start, length, max_edits) for start in range(len(piece) - length + 1)
            ]

        # Add only short word n-grams: longer ones already contain one of the passages above.
        word_offsets = [0, *accumulate(len(word) + 1 for word in piece.split(" "))]
        ngrams = [
            (start, end - start - 1)
            for start, end in zip(word_offsets, word_offsets[self.quote_words :])
        ]
        rows += [
            (start, size, 0)
            for start, size in ngrams
            if self.min_chars <= size < shortest
        ]
        return np.array(rows, np.int32)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of the `benchmark` items found in each text.

    Each leak has the `item_id`, the edit distance of its best-matching passage (`edits`) and the
    character offset in the text where that match ends (`end`). Null and empty texts in either
    table never match. Each row is evaluated on its own text regardless of its id, and items that
    share an id are treated as one item.
    """
    with_leaks = bloom_filtered_join(
        pack_with_row_key(docs), _find_leaks(docs, benchmark, overlap), ROW_KEY, "left"
    )
    return unpack_rows(
        with_leaks,
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", F.array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Drop the rows of `docs` that `mark_contaminated` would flag."""
    contaminated_keys = _find_leaks(docs, benchmark, overlap).select(*ROW_KEY)
    return unpack_rows(
        bloom_filtered_join(
            pack_with_row_key(docs), contaminated_keys, ROW_KEY, "left_anti"
        )
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria
) -> DataFrame:
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    folding_table = spark.sparkContext.broadcast(build_folding_table())
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    chunks, metrics = materialise_with_metrics(
        items.mapInArrow(
            lambda batches: _chunk_benchmark_items(batches, overlap, folding_table),
            "item_id bigint, piece string",
        )
        .distinct()
        .withColumn("piece_id", F.xxhash64("piece")),
        chars=F.sum(F.length("piece")),
    )

    texts = pack_with_row_key(docs).select(
        *ROW_KEY, sanitise_text("row.text").alias("text")
    )
    n_blocks = math.ceil((metrics["chars"] or 0) / overlap.block_chars)
    blocks = [
        chunks.filter(F.pmod("piece_id", F.lit(n_blocks)) == n) for n in range(n_blocks)
    ]
    matches = [
        _search_block(texts, block, overlap, folding_table)
        for block in blocks or [chunks]
    ]
    leak = F.struct("item_id", F.col("closest.edits"), F.col("closest.end"))
    return (
        adaptive_join(union_all(matches), chunks.drop("piece"), ["piece_id"])
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.min(F.struct("edits", "end")).alias("closest"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )


def _chunk_benchmark_items(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapCriteria,
    folding_table: Broadcast,
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"item_id": pa.int64(), "piece": pa.string()})
    for batch in split_text_batches(batches, _BYTES_AT_ONCE):
        normalised = FoldedTexts.of(
            batch["text"].to_pylist(), folding_table.value
        ).strings()
        chunks = [
            {"item_id": item_id, "piece": chunk}
            for item_id, item in zip(batch["item_id"].to_pylist(), normalised)
            for chunk in overlap.pieces(item)
        ]
        yield pa.RecordBatch.from_pylist(chunks, schema)


def _search_block(
    texts: DataFrame,
    block: DataFrame,
    overlap: OverlapCriteria,
    folding_table: Broadcast,
) -> DataFrame:
    """Scan the corpus for one block, materialising the matches so its index can be released."""
    chunk_table = block.select("piece_id", "piece").distinct().toArrow()
    if not len(chunk_table):
        return create_small_df(texts.sparkSession, [], _MATCHES)
    chunk_ids = chunk_table["piece_id"].to_numpy()
    chunks = chunk_table["piece"].to_pylist()
    passages = [overlap.passages(chunk) for chunk in chunks]
    index = BroadcastValue(texts.sparkSession, PassageIndex.of(chunks, passages))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BYTES_AT_ONCE):
            normalised = FoldedTexts.of(batch["text"].to_pylist(), folding_table.value)
            text_idx, chunk_idx, edits, end = index.value.search(normalised).T
            end = (
                normalised.origins(
                    text_idx, np.minimum(end, normalised.offsets[text_idx + 1] - 2)
                )
                + 1
            )
            match_columns = {
                "piece_id": chunk_ids[chunk_idx],
                "edits": edits,
                "end": end,
            }
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in ROW_KEY} | match_columns
            )

    matches = materialise(texts.mapInArrow(search_batches, _MATCHES))
    index.release()
    return matches
