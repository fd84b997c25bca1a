"""Approximate string matching: find passages of indexed items in texts, within an edit budget.

By the q-gram lemma, a passage of m characters matched with k edits keeps at least m - q + 1 - kq of
its q-grams, and these lie on k + 1 adjacent diagonals. The q-gram hits of whole items are therefore
counted in a sliding window over overlapping diagonal bands, and only windows that reach this
threshold are aligned (Rasmussen, Stoye and Myers, 2006). The filter has no false negatives, and
the alignment removes all false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import expand_counts, counts_to_offsets, iter_weighted_slices
from playmart.llm.folding import FoldedTexts

GRAM_CHARS = 7

_SLOTS_PER_GRAM = 8
_CHARS_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 18
_BANDS_AT_ONCE = 1 << 12

# A hit is a packed integer: the band in the high bits, the position in the items in these low bits.
_PLACE_BITS = 31
_PLACE_MASK = (1 << _PLACE_BITS) - 1


@dataclass(frozen=True)
class PassageIndex:
    """A q-gram hash index over concatenated, normalised items, with passages sorted by start.

    For each position in `chars`, `passages_before` counts the passages that start earlier, and
    `least_hits` is the minimum q-gram threshold across that item's passages.
    """

    chars: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    passages_before: np.ndarray
    least_hits: np.ndarray
    slot_offsets: np.ndarray
    slot_is_used: np.ndarray
    gram_places: np.ndarray
    longest: int
    stride: int

    @staticmethod
    def of(items: Sequence[str], passages: Sequence[np.ndarray]) -> PassageIndex:
        """Build an index from items and their (start, length, edit budget) passage rows.

        Each edit budget must leave at least one q-gram intact.
        """
        chars = np.frombuffer("".join(items).encode("utf-32-le"), np.uint32)
        sizes, n_passages = (np.array([*map(len, seq)]) for seq in (items, passages))
        item_ids = np.repeat(np.arange(len(items)), n_passages)
        starts, lengths, budgets = np.concatenate(passages).T
        starts = starts + counts_to_offsets(sizes)[item_ids]
        thresholds = lengths - GRAM_CHARS + 1 - budgets * GRAM_CHARS
        min_hits = np.minimum.reduceat(thresholds, counts_to_offsets(n_passages)[:-1])
        order = np.argsort(starts, kind="stable")

        gram_item_ids, positions = expand_counts(sizes - GRAM_CHARS + 1)
        positions += counts_to_offsets(sizes)[gram_item_ids]
        n_slots = 1 << (_SLOTS_PER_GRAM * len(positions)).bit_length()
        slots = _hash_qgrams(chars, n_slots)[positions]
        counts = np.bincount(slots, minlength=n_slots)
        return PassageIndex(
            chars,
            *(
                column[order].astype(np.int32)
                for column in (item_ids, starts, lengths, budgets)
            ),
            counts_to_offsets(np.bincount(starts, minlength=len(chars))).astype(
                np.int32
            ),
            np.repeat(min_hits, sizes).astype(np.int32),
            counts_to_offsets(counts).astype(np.int32),
            counts > 0,
            positions[np.argsort(slots)].astype(np.int32),
            int(lengths.max()),
            int(budgets.max()) + 1,
        )

    def search(self, texts: FoldedTexts) -> np.ndarray:
        """Return matches as rows of (text, item, edit distance, end position in `texts.chars`).

        Each (text, item) pair has at most one row: its earliest match with the fewest edits.
        """
        matches = np.zeros((0, 4), np.int64)
        pending = []
        n_pending = 0
        for windows in self._promising_windows(texts):
            pending.append(windows)
            n_pending += len(windows)
            if n_pending >= _HITS_AT_ONCE:
                matches = self._improved(matches, texts, np.concatenate(pending))
                pending, n_pending = [], 0
        return (
            self._improved(matches, texts, np.concatenate(pending))
            if n_pending
            else matches
        )

    def _promising_windows(self, texts: FoldedTexts) -> Iterator[np.ndarray]:
        """Yield candidate rows of (text, passage, first diagonal of band, lower bound on edits)."""
        # Pad between texts so that no window contains hits from two of them.
        padding = self.longest + 2 * self.stride
        shifts = padding * np.arange(1, len(texts.offsets))
        max_span = self.longest - GRAM_CHARS
        for hits in self._hits(texts, shifts, padding):
            last = np.arange(-1, len(hits) - 1) + self.least_hits.take(
                hits & _PLACE_MASK
            )
            dense = np.flatnonzero(hits.take(last, mode="clip") - hits <= max_span)

            # Assign each passage to the first hit at or after its start.
            positions = hits[dense] & _PLACE_MASK
            gaps = np.where(dense, hits[dense] - hits[dense - 1] - 1, max_span).clip(
                max=max_span
            )
            first_passage = self.passages_before[(positions - gaps).clip(min=0)]
            n_passages = self.passages_before[positions + 1] - first_passage
            for batch in iter_weighted_slices(n_passages, _HITS_AT_ONCE):
                hit, offset = expand_counts(n_passages[batch])
                passage = first_passage[batch][hit] + offset
                first = dense[batch][hit]
                pos = positions[batch][hit]
                n_grams = self.lengths[passage] - GRAM_CHARS + 1
                stop = np.searchsorted(
                    hits, hits[first] - pos + self.starts[passage] + n_grams
                )
                min_edits = -((stop - first - n_grams) // GRAM_CHARS)
                candidates = np.flatnonzero(min_edits <= self.budgets[passage])

                diagonal = (hits[first[candidates]] >> _PLACE_BITS) * self.stride
                text_pos = diagonal + pos[candidates] + 2 * self.stride
                text = np.searchsorted(texts.offsets[:-1] + shifts, text_pos) - 1
                yield np.stack(
                    [
                        text,
                        passage[candidates],
                        diagonal - shifts[text],
                        min_edits[candidates],
                    ],
                    axis=1,
                )

    def _hits(
        self, texts: FoldedTexts, shifts: np.ndarray, overlap: int
    ) -> Iterator[np.ndarray]:
        """Yield sorted, deduplicated hits for text chunks that overlap enough to contain any match.

        Bands are two strides wide and start at every stride, so any match lies entirely within one.
        """
        for start in range(0, len(texts.chars), _CHARS_AT_ONCE):
            chunk = texts.chars[start : start + _CHARS_AT_ONCE + overlap]
            slots = _hash_qgrams(chunk, len(self.slot_is_used))
            positions = np.flatnonzero(self.slot_is_used.take(slots))
            first_gram = self.slot_offsets[slots[positions]]
            n_grams = self.slot_offsets[slots[positions] + 1] - first_gram
            positions += start
            positions += np.repeat(
                shifts, np.diff(np.searchsorted(positions, texts.offsets))
            )

            for batch in iter_weighted_slices(n_grams, _HITS_AT_ONCE):
                extended = slice(
                    batch.start,
                    np.searchsorted(positions, positions[batch.stop - 1] + overlap),
                )
                hit, offset = expand_counts(n_grams[extended])
                item_pos = self.gram_places[first_gram[extended][hit] + offset]
                hits = (
                    (positions[extended][hit] - item_pos) // self.stride << _PLACE_BITS
                ) + item_pos
                hits = np.concatenate([hits, hits - (1 << _PLACE_BITS)])
                hits.sort()
                yield hits[np.append(True, hits[1:] != hits[:-1])]

    def _improved(
        self, matches: np.ndarray, texts: FoldedTexts, windows: np.ndarray
    ) -> np.ndarray:
        """Return the best match per (text, item) pair across `matches` and the new `windows`.

        Each pair's top candidate is aligned first, to prune windows that cannot improve the result.
        """
        text, passage, diagonal, min_edits = windows.T
        ends = diagonal + self.starts[passage] + self.lengths[passage] - 1
        candidates = np.stack([text, self.items[passage], min_edits, ends], axis=1)
        matches = np.concatenate(
            [matches, *self._align(texts, windows[_best_match_indices(candidates)])]
        )
        matches = matches[_best_match_indices(matches)]
        if len(matches):
            best = matches.take(
                np.searchsorted(
                    _encode_pair_keys(matches), _encode_pair_keys(candidates)
                ),
                0,
                mode="clip",
            )
            can_improve = (min_edits < best[:, 2]) | (
                (min_edits == best[:, 2]) & (ends < best[:, 3])
            )
            windows = windows[
                can_improve | (_encode_pair_keys(best) != _encode_pair_keys(candidates))
            ]
        matches = np.concatenate([matches, *self._align(texts, windows)])
        return matches[_best_match_indices(matches)]

    def _align(self, texts: FoldedTexts, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Compute banded edit distances for batches of windows, one passage character at a time."""
        diagonals = np.arange(2 * self.stride, dtype=np.int16)[:, None]
        for start in range(0, len(windows), _BANDS_AT_ONCE):
            text, passage, diagonal, _ = windows[start : start + _BANDS_AT_ONCE].T
            origin = diagonal + self.starts[passage]
            positions = origin + np.arange(len(diagonals) + self.longest)[:, None]
            in_bounds = (positions >= texts.offsets[text]) & (
                positions < texts.offsets[text + 1] - 1
            )
            region = np.where(in_bounds, texts.chars.take(positions, mode="clip"), 0)

            edits = np.zeros((len(diagonals), len(text)), np.int16)
            for pos in range(self.longest):
                prev_row = edits
                passage_chars = self.chars[self.starts[passage] + pos]
                edits = prev_row + (region[pos : pos + len(diagonals)] != passage_chars)
                np.minimum(edits[:-1], prev_row[1:] + 1, out=edits[:-1])
                edits = np.minimum.accumulate(edits - diagonals) + diagonals

                min_edits = edits.min(axis=0)
                within_budget = min_edits <= self.budgets[passage]
                is_complete = self.lengths[passage] == pos + 1
                if (is_match := within_budget & is_complete).any():
                    ends = origin + pos + edits.argmin(axis=0)
                    yield np.column_stack([text, self.items[passage], min_edits, ends])[
                        is_match
                    ]
                if not (is_active := within_budget & ~is_complete).all():
                    text = text[is_active]
                    passage = passage[is_active]
                    origin = origin[is_active]
                    edits = edits[:, is_active]
                    region = region[:, is_active]
                if not len(text):
                    break


def _encode_pair_keys(matches: np.ndarray) -> np.ndarray:
    return (matches[:, 0] << 32) + matches[:, 1]


def _best_match_indices(matches: np.ndarray) -> np.ndarray:
    """Return the row index with the lowest (edits, end) per (text, item) pair, sorted by pair."""
    order = np.lexsort(matches.T[::-1])
    return order[np.diff(_encode_pair_keys(matches)[order], prepend=-1) != 0]


def _hash_qgrams(chars: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the hash slot of the q-gram at each position. Collisions only inflate hit counts."""
    hashes = np.zeros(max(len(chars) - GRAM_CHARS + 1, 0), np.uint32)
    for offset in range(GRAM_CHARS):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= 0x9E3779B1
    return hashes >> (33 - n_slots.bit_length())
