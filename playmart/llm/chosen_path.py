"""Candidate generation with the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is embedded as a sketch of tokens. A bucket samples 1 / threshold token positions on
average and splits by the token value at each one. Two sets at the threshold therefore share one
path on average, while dissimilar sets are separated. Small buckets are compared by brute force,
dense buckets (whose sets are all similar) are left unsplit, and the rest are split recursively.
Each pass processes enough independent runs to reach the target recall. Spark splits a bucket until
it fits in a single task, which then continues the recursion locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    expand_counts,
    flatten_bytes,
    label_components,
    splitmix64,
)
from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.shingles import SKETCH_TOKENS
from playmart.operators.joins import adaptive_join
from playmart.session import get_shuffle_partitions
from playmart.sources.frames import union_all
from playmart.sources.scratch import materialise, materialise_with_metrics

_PATH_SCHEMA = "path bigint, doc_id bigint, parent_size bigint"
_GROUP_SCHEMA = "group bigint, doc_id bigint, size bigint, leader bigint"

_SPLITS_PER_PASS = 3
_PASSES = 4
_MEMBERS_PER_BATCH = 20_000


@dataclass(frozen=True)
class ChosenPath:
    """Parameters for the Chosen Path similarity join.

    A pair at `threshold` is found with probability at least `recall`, and more similar pairs with
    higher probability. Buckets of up to `small_bucket` sets are compared by brute force, and those
    of up to `task_bucket` sets are processed within a single task.
    """

    threshold: float = 0.8
    recall: float = 0.995
    small_bucket: int = 64
    task_bucket: int = 20_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens between two sketches, using 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    @property
    def runs(self) -> int:
        """Minimum runs to reach the target recall, even if a pair must survive every split."""
        n_children, extra_child_prob = divmod(1 / self.threshold, 1)
        match_rate = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        survival = (np.arange(SKETCH_TOKENS + 1) >= self.min_agreement).astype(float)
        for _ in range(_PASSES * _SPLITS_PER_PASS):
            child_survival = match_rate * survival
            survival = 1 - (1 - child_survival) ** n_children * (
                1 - extra_child_prob * child_survival
            )
        pmf = self._agreement_odds()
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - (1 - survival) ** runs) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_groups(sketches: DataFrame, search: ChosenPath) -> DataFrame:
    """Group distinct `doc_id` and `sketch` rows into candidate groups containing the similar pairs.

    Returns one row per member, with its `group`, the group's `size` and its `leader` (the minimum
    id hash in the group). Groups that overlap heavily usually have the same leader.
    """
    sketches = sketches.select("doc_id", "sketch")
    root_paths = F.explode(
        F.sequence(F.lit(1), F.lit(search.runs)).cast("array<bigint>")
    )
    pending = sketches.withColumns({"size": F.lit(2**62), "path": root_paths})

    # If splitting barely shrinks a bucket, its sets are highly similar.
    fits_task = F.col("size") <= search.task_bucket
    is_dense = (
        F.col("size") >= F.col("parent_size") * search.threshold**_SPLITS_PER_PASS
    )
    finished, n_local_members = [], 0
    for passes_left in reversed(range(_PASSES)):
        is_finished = fits_task | is_dense | F.lit(passes_left == 0)
        members, metrics = materialise_with_metrics(
            _drop_singleton_buckets(
                pending.mapInArrow(partial(_extend_path_batches, search), _PATH_SCHEMA)
            ),
            for_tasks=F.count_if(fits_task),
            unfinished=F.count_if(~is_finished),
        )
        finished.append(
            members.filter(is_finished).withColumn("passes_left", F.lit(passes_left))
        )
        n_local_members += metrics["for_tasks"]
        if not metrics["unfinished"]:
            break
        pending = adaptive_join(members.filter(~is_finished), sketches, ["doc_id"])

    members = union_all(finished)
    n_partitions = max(
        get_shuffle_partitions(sketches.sparkSession),
        n_local_members // _MEMBERS_PER_BATCH,
    )
    local_members = members.filter(fits_task).select("path", "doc_id", "passes_left")
    local_groups = (
        adaptive_join(local_members, sketches, ["doc_id"])
        .withColumn("lot", F.pmod("path", F.lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "lot")
        .withColumn("id_hash", F.xxhash64("doc_id"))
        .groupBy("lot")
        .applyInArrow(
            lambda partition: pa.concat_tables(
                _group_buckets_locally(search, partition)
            ),
            _GROUP_SCHEMA,
        )
    )
    oversized_groups = members.filter(~fits_task).selectExpr(
        "path AS group", "doc_id", "size", "leader"
    )
    return materialise(local_groups.distinct().unionByName(oversized_groups))


def _extend_paths(
    search: ChosenPath, sketches: np.ndarray, members: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each member's path by one pass. The path hash seeds the sampling of token positions."""
    n_children, extra_child_prob = divmod(1 / search.threshold, 1)
    paths = splitmix64(paths)
    for _ in range(_SPLITS_PER_PASS):
        parent, child = expand_counts(
            int(n_children) + (paths / 2.0**64 < extra_child_prob)
        )
        samples = splitmix64(paths[parent] + child.astype(np.uint64))
        members = members[parent]
        paths = splitmix64(samples + sketches[members, samples % SKETCH_TOKENS])
    return members, paths.astype(np.int64)


def _extend_path_batches(
    search: ChosenPath, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = np.arange(len(batch))
        members, paths = _extend_paths(
            search, _sketch_matrix(batch), row_indices, batch["path"].to_numpy()
        )
        ids = batch["doc_id"].take(members)
        sizes = batch["size"].take(members)
        yield pa.record_batch({"path": paths, "doc_id": ids, "parent_size": sizes})


def _group_buckets_locally(
    search: ChosenPath, partition: pa.Table
) -> Iterator[pa.Table]:
    """Process all buckets in a partition together, yielding one `_GROUP_SCHEMA` table per pass."""
    ids = partition["doc_id"].to_numpy()
    id_hashes = partition["id_hash"].to_numpy()
    sketches = _sketch_matrix(partition)
    members = np.arange(len(partition))
    paths = partition["path"].to_numpy()
    for passes_done in range(_PASSES):
        order = np.lexsort([id_hashes[members], paths])
        members, paths = members[order], paths[order]
        _, starts, bucket, sizes = np.unique(paths, True, True, True)

        # Sample each bucket's pairs by pairing members at a cyclic offset of half the bucket size.
        paired_rows = (
            starts[bucket]
            + (expand_counts(sizes)[1] + sizes[bucket] // 2) % sizes[bucket]
        )
        match_counts = _count_matching_tokens(sketches, members, members[paired_rows])
        is_dense = np.bincount(bucket, match_counts) >= sizes * search.min_agreement
        is_small = sizes[bucket] <= search.small_bucket
        is_last_pass = partition["passes_left"].to_numpy()[members] == passes_done
        needs_split = ~(is_small | is_dense[bucket] | is_last_pass)

        leaders = _brute_force_buckets(
            search, sketches, members, paths, np.flatnonzero(is_small)
        )
        leaders = np.where(is_small | needs_split, leaders, starts[bucket])
        yield _build_group_table(ids[members], id_hashes[members], leaders)
        members, paths = _extend_paths(
            search, sketches, members[needs_split], paths[needs_split]
        )
        if not len(members):
            break


def _brute_force_buckets(
    search: ChosenPath,
    sketches: np.ndarray,
    members: np.ndarray,
    paths: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Compare all pairs in the buckets of `rows` and label each row with its component's first row."""
    edges = [np.zeros((2, 0), np.int64)]
    min_agreement = search.min_agreement
    for offset in range(1, search.small_bucket):
        rows = rows[rows + offset < len(paths)]
        rows = rows[paths[rows] == paths[rows + offset]]
        is_match = (
            _count_matching_tokens(sketches, members[rows], members[rows + offset])
            >= min_agreement
        )
        edges.append(np.stack([rows[is_match], rows[is_match] + offset]))
    return label_components(len(paths), *np.hstack(edges))


def _count_matching_tokens(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (sketches[left] == sketches[right]).sum(axis=1, dtype=np.uint8)


def _build_group_table(
    ids: np.ndarray, id_hashes: np.ndarray, leaders: np.ndarray
) -> pa.Table:
    """Build the group rows. A group's id is the sum of its id hashes, so it is stable across runs."""
    group_ids = np.zeros(len(ids), np.int64)
    np.add.at(group_ids, leaders, id_hashes)
    sizes = np.bincount(leaders)[leaders]
    groups = {
        "group": group_ids[leaders],
        "doc_id": ids,
        "size": sizes,
        "leader": id_hashes[leaders],
    }
    return pa.table(groups).filter(sizes > 1)


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add the bucket's `size` and `leader` to the remaining rows."""
    buckets = members.groupBy("path").agg(
        F.count("*").alias("size"), F.min(F.xxhash64("doc_id")).alias("leader")
    )
    return bloom_filtered_join(members, buckets.filter("size > 1"), ["path"], "inner")


def _sketch_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return flatten_bytes(batch["sketch"])[0].view(np.uint16).reshape(-1, SKETCH_TOKENS)
