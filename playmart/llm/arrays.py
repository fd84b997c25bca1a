"""NumPy and Arrow helpers for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the finaliser of the SplitMix64 generator."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several stretches of these lengths starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts [2, 0, 3], the owners [0, 0, 2, 2, 2] and the steps [0, 1, 0, 1, 2]."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def merge_counts(
    cells: np.ndarray, counts: np.ndarray, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct cells and their counts, after one more count for each of `hits`."""
    new_cells, new_counts = np.unique(hits, return_counts=True)
    if not len(cells):
        return new_cells, new_counts
    cells, slots = np.unique(np.append(cells, new_cells), return_inverse=True)
    return cells, np.bincount(slots, np.append(counts, new_counts)).astype(np.int64)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """The slices over which `values` does not change."""
    if len(values):
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*ends) for ends in pairwise([0, *changes.tolist(), len(values)])
        )


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit` plus their last item."""
    return iter_run_slices(counts_to_offsets(weights)[:-1] // limit)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets of each in them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about `limit` bytes of `text`, so that working arrays stay small."""
    for batch in batches:
        for rows in iter_weighted_slices(
            np.diff(flatten_bytes(batch["text"])[1]), limit
        ):
            yield batch[rows]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the little-endian 64-bit number that starts at each byte, bar the last seven."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node of a small graph, the least node that the edges connect it to."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
