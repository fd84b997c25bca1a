"""Verify and count similarity links in candidate groups without materialising a row per pair.

Independent runs find the same pair many times, and a group may be very large. Each set is therefore
assigned to one *cell*, keyed by the leader of one of its groups, and cells are split into blocks of
bounded size. Two blocks are compared once, as a *tile*, if any group spans their cells. Each tile
is computed as a matrix product.

The *core* of a large cell consists of the members close to its consensus text. Every pair in a core
is provably linked, so its links are counted without comparison. This keeps the cost linear for
large clusters of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import label_components, iter_run_slices, split_text_batches
from playmart.llm.shingles import Shingles
from playmart.operators.joins import adaptive_join
from playmart.operators.ranking import top_n_per_key
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialise, materialise_with_metrics

_LINKED = "doc_id bigint, root bigint, n_links bigint"

_BLOCK_SHINGLES = 500_000
_BLOCK_SETS = 500
_CONSENSUS_VOTERS = 9
_BYTES_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class SimilarityVerifier:
    """Verifies candidates within a task by checking exact Jaccard similarity against `threshold`."""

    threshold: float
    shingle_words: int

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the linked document count and minimum connected id for each linked set in a tile."""
        tile = tile.sort_by("is_right")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left = slice(0, tile["is_left"].to_numpy().sum())
        right = slice(len(ids) - tile["is_right"].to_numpy().sum(), len(ids))

        similarities = Shingles.of(tile["text"], self.shingle_words).similarities(
            left, right
        )
        is_link = (similarities >= self.threshold) & (ids[left, None] != ids[right])
        n_links = np.zeros(len(ids), np.int64)
        n_links[left], n_links[right] = is_link @ copies[right], copies[left] @ is_link

        sorted_ids, id_ranks = np.unique(ids, return_inverse=True)
        left_idx, right_idx = np.nonzero(is_link)
        roots = label_components(
            len(ids), id_ranks[left][left_idx], id_ranks[right][right_idx]
        )
        links = {"doc_id": ids, "root": sorted_ids[roots[id_ranks]], "n_links": n_links}
        return pa.table(links).filter(n_links > 0)

    def consensus(self, sample: pa.Table) -> pa.Table:
        """Return the shingles that occur in a majority of a cell's sampled members."""
        hashes = Shingles.of(sample["text"], self.shingle_words).hashes
        shingles, counts = np.unique(hashes, return_counts=True)
        majority_shingles = shingles[2 * counts > len(sample)].tobytes()
        return pa.table(
            {"leader": sample["leader"][:1], "consensus": [majority_shingles]}
        )

    def core_members(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ids of sets that deviate from their consensus by under half the tolerance.

        Two sets that together miss m of the c consensus shingles and have e extra ones have a
        similarity of at least (c - m) / (c + e). This meets the threshold t if the deviation
        m + te is at most the tolerance (1 - t)c.
        """
        for batch in split_text_batches(batches, _BYTES_AT_ONCE):
            for cell in map(
                batch.__getitem__, iter_run_slices(batch["leader"].to_numpy())
            ):
                consensus = np.frombuffer(cell["consensus"][0].as_py(), np.uint64)
                n_shared, n_extra = Shingles.of(
                    cell["text"], self.shingle_words
                ).counts_in(consensus)
                deviation = len(consensus) - n_shared + self.threshold * n_extra
                tolerance = (1 - self.threshold) * len(consensus)
                yield cell.select(["doc_id"]).filter(2 * deviation < tolerance - 1e-6)


def assign_primary_leaders(groups: DataFrame, small_bucket: int) -> DataFrame:
    """Assign each candidate the minimum `leader` of its large groups, falling back to small ones."""
    primary_group = F.min(
        F.struct((F.col("size") <= small_bucket).alias("is_small"), "leader")
    )
    return groups.groupBy("doc_id").agg(primary_group["leader"].alias("leader"))


def count_links(
    candidates: DataFrame, groups: DataFrame, verifier: SimilarityVerifier
) -> DataFrame:
    """Return rows of `doc_id`, a `root` it is connected to, and a partial `n_links` count.

    `candidates` is read multiple times and must contain each set's `doc_id`, `text`, `n_shingles`,
    `copies` and primary `leader`.
    """
    assignments = _assign_cells(candidates, verifier)
    tile_links = (
        candidates.select("doc_id", "text", "copies")
        .join(_assign_tiles(assignments, groups), "doc_id")
        .repartition(get_shuffle_partitions(candidates.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(lambda tile: verifier.link_tile(tile), _LINKED)
    )
    core_members = assignments.filter("cell.is_core")
    core_totals = core_members.groupBy("cell").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    core_links = adaptive_join(core_members, core_totals, ["cell"]).selectExpr(
        "doc_id", "root", "all - copies n_links"
    )
    return materialise(tile_links.unionByName(core_links))


def _count_blocks_by(key: str, sets: DataFrame) -> DataFrame:
    weight = F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_SETS))
    return sets.groupBy(key).agg(
        F.ceil(F.sum(weight) / _BLOCK_SHINGLES).alias("n_blocks")
    )


def _assign_cells(candidates: DataFrame, verifier: SimilarityVerifier) -> DataFrame:
    """Assign each candidate a `cell` and drop its `text`. Each core forms a separate cell."""
    large_cells, metrics = materialise_with_metrics(
        _count_blocks_by("leader", candidates).filter("n_blocks > 1"),
        cells=F.count("*"),
    )
    cell = F.struct("leader", F.coalesce("is_core", F.lit(False)).alias("is_core"))
    assignments = candidates.drop("text")
    if not metrics["cells"]:
        return assignments.withColumn("is_core", F.lit(False)).withColumn("cell", cell)

    members = adaptive_join(candidates, large_cells, ["leader"], "left_semi")
    consensus = (
        top_n_per_key(members, ["leader"], [F.hash("doc_id")], _CONSENSUS_VOTERS)
        .groupBy("leader")
        .applyInArrow(
            lambda sample: verifier.consensus(sample), "leader bigint, consensus binary"
        )
    )
    core_members = (
        adaptive_join(candidates, materialise(consensus), ["leader"])
        .mapInArrow(verifier.core_members, "doc_id bigint")
        .withColumn("is_core", F.lit(True))
    )
    return materialise(
        assignments.join(core_members, "doc_id", "left").withColumn("cell", cell)
    )


def _assign_tiles(assignments: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each candidate to its tiles, flagging whether it is on the left, the right or both."""
    block_counts = _count_blocks_by("cell", assignments)
    group_cells = groups.join(assignments, "doc_id").select("group", "cell").distinct()
    other_cells = adaptive_join(group_cells, block_counts, ["cell"]).selectExpr(
        "group", "cell other", "n_blocks others"
    )
    cell_pairs = (
        adaptive_join(group_cells, other_cells, ["group"]).drop("group").distinct()
    )
    pairs_to_compare = cell_pairs.filter("NOT (cell = other AND cell.is_core)")

    own_block = F.struct(
        "cell", F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("block")
    )
    other_block = F.struct(F.col("other").alias("cell"), "block")
    tile = F.struct(
        F.least(own_block, other_block).alias("left"),
        F.greatest(own_block, other_block).alias("right"),
    )
    side_flags = (own_block <= other_block).alias("is_left"), (
        own_block >= other_block
    ).alias("is_right")
    return (
        adaptive_join(
            assignments,
            adaptive_join(pairs_to_compare, block_counts, ["cell"]),
            ["cell"],
        )
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1))
        )
        .select("doc_id", tile.alias("tile"), *side_flags)
    )
