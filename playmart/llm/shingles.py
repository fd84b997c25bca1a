"""Word shingle hashes, MinHash sketches and exact Jaccard similarity for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    sliding_uint64_view,
    expand_counts,
    flatten_bytes,
    counts_to_offsets,
    splitmix64,
    iter_run_slices,
)

SKETCH_TOKENS = 128

_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Shingles:
    """The 64-bit hashes of each text's shingles in text order, delimited by `offsets`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Shingles:
        """Build word shingles, splitting on ASCII whitespace. Pad short texts to one shingle."""
        word_hashes, n_words = _hash_words(*flatten_bytes(texts))
        lengths = np.maximum(n_words, shingle_size)
        pad_positions = np.repeat(counts_to_offsets(n_words)[1:], lengths - n_words)
        word_hashes = np.insert(word_hashes, pad_positions, 0)

        n_windows = len(word_hashes) - shingle_size + 1
        hashes = np.zeros(n_windows, np.uint64)
        for i, factor in enumerate(splitmix64(np.arange(1, shingle_size + 1)) | 1):
            hashes += word_hashes[i : i + n_windows] * factor
        cross_text_windows = counts_to_offsets(lengths)[1:-1, None] - np.arange(
            1, shingle_size
        )
        hashes = np.delete(hashes, cross_text_windows.ravel())
        return Shingles(
            splitmix64(hashes), counts_to_offsets(lengths - shingle_size + 1)
        )

    def digests(self) -> list[bytes]:
        """Return a digest per text that identifies its word sequence."""
        bounds = pairwise(self.offsets.tolist())
        return [
            blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in bounds
        ]

    def sketches(self) -> np.ndarray:
        """Return a row of 16-bit MinHash values per text.

        The fraction of matching values in two rows estimates the texts' Jaccard similarity.
        """
        factors = splitmix64(np.arange(1, SKETCH_TOKENS + 1)).astype(np.uint32) | 1
        values = (self.hashes >> 32).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(values * factor, self.offsets[:-1])
            for factor in factors
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint16)

    def counts_in(self, other_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's distinct shingles present in and absent from `other_hashes`."""
        hashes, text_ids = self._memberships()
        n_matched = np.bincount(text_ids, np.isin(hashes, other_hashes))
        return n_matched, np.bincount(text_ids) - n_matched

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the texts in `left` and `right`."""
        n_texts = len(self.offsets) - 1
        hashes, text_ids = self._memberships()
        is_new_shingle = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        sizes = np.bincount(text_ids)

        # A shingle unique to one text contributes to no intersection, so it needs no column.
        is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
        text_ids = text_ids[is_shared]
        columns = np.cumsum(is_new_shingle[is_shared]) - 1
        n_common = np.zeros((len(sizes[left]), len(sizes[right])))
        for batch in iter_run_slices(columns // _COLUMNS_PER_BATCH):
            batch_columns = columns[batch] % _COLUMNS_PER_BATCH
            incidence = np.zeros((n_texts, batch_columns[-1] + 1), np.float32)
            incidence[text_ids[batch], batch_columns] = 1
            n_common += incidence[left] @ incidence[right].T
        indices = np.arange(n_texts)
        n_common = np.where(
            indices[left, None] == indices[right], sizes[right], n_common
        )
        return n_common / (sizes[left, None] + sizes[right] - n_common)

    def _memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, text index) pairs, sorted by hash and then index."""
        order = np.argsort(self.hashes, kind="stable")
        lengths = np.diff(self.offsets)
        hashes = self.hashes[order]
        text_ids = np.repeat(np.arange(len(lengths)), lengths)[order]
        is_new = np.concatenate(
            [[True], (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])]
        )
        return hashes[is_new], text_ids[is_new]


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    padded = np.append(np.insert(data, offsets[:-1], 0x20), np.full(8, 0x20, np.uint8))
    is_whitespace = (padded == 0x20) | ((padded >= 0x09) & (padded <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    word_idx, chunk_idx = expand_counts((lengths + 7) // 8)
    bytes_left = (lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = sliding_uint64_view(padded)[starts[word_idx] + 8 * chunk_idx] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(hashes, word_idx, splitmix64(chunks + bytes_left * 0x9E3779B97F4A7C15))
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
