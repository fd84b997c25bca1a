"""Convert texts to code point arrays, normalising case, punctuation and whitespace."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from playmart.llm.arrays import counts_to_offsets

SPACE = ord(" ")


@cache
def build_folding_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else SPACE for c in characters), np.uint32
    )


@dataclass(frozen=True)
class FoldedTexts:
    """Concatenated texts, normalised to lowercase words that are each followed by one space.

    `is_kept` is a mask of the original characters that were retained, and `starts` holds the start
    offsets of the original texts.
    """

    chars: np.ndarray
    offsets: np.ndarray
    is_kept: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(texts: Sequence[str], folding_table: np.ndarray) -> FoldedTexts:
        chars = folding_table[
            np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        ]
        is_kept = chars != SPACE
        is_kept[1:] |= chars[:-1] != SPACE
        starts = counts_to_offsets([len(text) + 1 for text in texts])
        lengths = [
            np.count_nonzero(is_kept[start:end]) for start, end in pairwise(starts)
        ]
        return FoldedTexts(chars[is_kept], counts_to_offsets(lengths), is_kept, starts)

    def origins(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in `chars` back to character offsets in their original texts."""
        return np.flatnonzero(self.is_kept)[positions] - self.starts[text_indices]

    def strings(self) -> list[str]:
        decoded = self.chars.tobytes().decode("utf-32-le")
        return [decoded[start:end].rstrip() for start, end in pairwise(self.offsets)]
