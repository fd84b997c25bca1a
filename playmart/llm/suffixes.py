"""In-memory representation and sorting of a byte buffer's suffixes within a task.

Only the first `window` bytes of a suffix are compared. Its *anchor* is its minimizer: the position
with the smallest content hash among its leading positions, so equal windows have the same anchor
offset. Suffixes are compared from the anchor outwards: first by a short substring at the anchor
(the *core*), then by a longer core around it, then by the full window. Adjacent suffixes usually
share an anchor and therefore a core. They are shuffled and sorted as one *run*, which is split
into smaller runs only while it ties with another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import sliding_uint64_view, expand_counts

_WORD_BYTES = 8
_MIN_CORE_BYTES = 32
_SCAN_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def get_max_run_sizes(window: int) -> tuple[int, int, int]:
    """Return the maximum number of suffixes per run at each of the three comparison depths."""
    if window < _WORD_BYTES:
        raise ValueError(f"A window needs at least {_WORD_BYTES} bytes")
    fanout = math.isqrt(
        window + 1 - min(_MIN_CORE_BYTES, max(_WORD_BYTES, window // 4))
    )
    return fanout * fanout, fanout, 1


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of `count` consecutive suffixes of `data` that begin at `start` and share `anchor`."""

    data: bytes
    window: int
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: np.ndarray | slice) -> SuffixRuns:
        return self._with(self.start[index], self.count[index], self.anchor[index])

    @property
    def end(self) -> np.ndarray:
        """The exclusive end offset of each run's last window."""
        return self.start + self.count + self.window - 1

    @staticmethod
    def joined(parts: Sequence[SuffixRuns]) -> SuffixRuns:
        columns = zip(*[(part.start, part.count, part.anchor) for part in parts])
        return parts[0]._with(*map(np.concatenate, columns))

    def texts(self) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(self.start.tolist(), self.end.tolist())
        ]

    def cut(self, run_size: int) -> SuffixRuns:
        """Split runs wherever the distance to the anchor crosses a multiple of `run_size`."""
        max_dist = self.anchor - self.start
        min_dist = max_dist - self.count + 1
        run_idx, block_idx = expand_counts(
            max_dist // run_size - min_dist // run_size + 1
        )
        block_start = (max_dist[run_idx] // run_size - block_idx) * run_size
        upper = np.minimum(max_dist[run_idx], block_start + run_size - 1)
        lower = np.maximum(min_dist[run_idx], block_start)
        return self._with(
            self.anchor[run_idx] - upper, upper - lower + 1, self.anchor[run_idx]
        )

    def core_starts(self, run_size: int) -> np.ndarray:
        """Return the start offset of each run's core after `cut(run_size)`.

        The core is the `window - run_size + 1` bytes shared by all windows in the run.
        """
        return self.anchor - (self.anchor - self.start) // run_size * run_size

    def sort_keys(self, run_sizes: Sequence[int]) -> np.ndarray:
        """Build a byte string key per run by concatenating its cores for the given run sizes."""
        data = np.frombuffer(self.data, np.uint8)
        keys = np.hstack(
            [
                sliding_window_view(data, self.window - n + 1)[self.core_starts(n)]
                for n in run_sizes
            ]
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def split_copies(self) -> tuple[SuffixRuns, SuffixRuns]:
        """Return the runs deduplicated by content, and all runs whose content is repeated."""
        content_ids, _ = pd.factorize(np.array(self.texts(), dtype=object))
        _, first_indices, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        return self[first_indices], self[counts[content_ids] > 1]

    def _with(
        self, start: np.ndarray, count: np.ndarray, anchor: np.ndarray
    ) -> SuffixRuns:
        return SuffixRuns(self.data, self.window, start, count, anchor)


def iter_suffix_runs(
    data: bytes, offsets: np.ndarray, window: int
) -> Iterator[SuffixRuns]:
    """Yield, in order, runs of all suffixes whose window fits in a text delimited by `offsets`."""
    words = sliding_uint64_view(np.frombuffer(data, np.uint8))
    max_run_size = get_max_run_sizes(window)[0]
    for low in range(0, len(data) - window + 1, _SCAN_BYTES):
        high = min(low + _SCAN_BYTES, len(data) - window + 1)
        anchors = _sliding_argmin(
            words[low : high + max_run_size - 1] * _HASH_MULTIPLIER, max_run_size
        )
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[offsets[slice(*np.searchsorted(offsets, [low, high]))] - low] = (
            True
        )

        start = low + np.flatnonzero(is_run_start)
        text_end = offsets[np.searchsorted(offsets, start, "right")]
        count = np.minimum(np.append(start[1:], high), text_end - window + 1) - start
        yield SuffixRuns(data, window, start, count, low + anchors[start - low])[
            count > 0
        ]


def find_repeated_runs(runs: SuffixRuns) -> SuffixRuns:
    """Return the suffixes whose window occurs more than once in `runs`."""
    words = sliding_uint64_view(np.frombuffer(runs.data, np.uint8))
    repeated_runs = []
    for run_size in get_max_run_sizes(runs.window):
        runs = runs.cut(run_size)
        if run_size > 1:
            runs, duplicates = runs.split_copies()
            repeated_runs.append(duplicates)
        ranks = multikey_quicksort(
            words, runs.core_starts(run_size), runs.window - run_size + 1
        )
        runs = runs[np.bincount(ranks)[ranks] > 1]
    return SuffixRuns.joined([*repeated_runs, runs])


def multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the rank of each `length`-byte string: the number of strictly smaller strings.

    Uses the Bentley-Sedgewick algorithm with eight-byte characters. Each range is partitioned
    three ways around a pivot, and only the equal partition advances to the next character. All
    unsorted ranges are partitioned together, each identified by its starting rank.
    """
    ranks = np.zeros(len(starts), np.int64)
    pivots = np.zeros(len(starts), np.uint64)
    unsorted = np.random.default_rng(0).permutation(len(starts))
    depth = np.zeros(len(starts), np.int64)
    while len(unsorted):
        range_start = ranks[unsorted]
        # The last character may overlap the previous one, which is already equal across the range.
        character = words[
            starts[unsorted] + np.minimum(depth, length - _WORD_BYTES)
        ].byteswap()
        pivots[range_start] = character
        is_less = character < pivots[range_start]
        is_greater = character > pivots[range_start]

        partition = 3 * range_start + 1 - is_less + is_greater
        sizes = np.bincount(partition, minlength=3 * range_start.max() + 3)
        ranks[unsorted] = (
            range_start
            + ~is_less * sizes[3 * range_start]
            + is_greater * sizes[3 * range_start + 1]
        )
        depth += _WORD_BYTES * ~(is_less | is_greater)
        is_active = (sizes[partition] > 1) & (depth < length)
        unsorted = unsorted[is_active]
        depth = depth[is_active]
    return ranks


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first index of the minimum hash per window of `width`, by repeated doubling."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).astype(np.int64)
