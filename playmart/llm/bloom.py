"""A blocked Bloom filter made of built-in expressions, and a join that it keeps small."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import adaptive_join
from playmart.sources.frames import is_broadcastable
from playmart.sources.scratch import materialise_with_metrics

MAX_BROADCAST_BYTES = 32 << 20

# About one key in a thousand passes wrongly at this density.
_BITS_PER_KEY = 16
_WORDS = [f"_word{number}" for number in range(8)]
_BLOCK_BYTES = 8 * len(_WORDS)


class BlockedBloomFilter:
    """A table of 512-bit blocks. A key sets one bit in each word of a single block.

    Because a key touches one block, a probe is an equi-join, and the filter may be of any size.
    """

    def __init__(self, keys: DataFrame, key_hash: Column, n_keys: int) -> None:
        self._n_blocks = max(1, math.ceil(n_keys * _BITS_PER_KEY / (8 * _BLOCK_BYTES)))
        bits = [F.bit_or(bit).alias(word) for word, bit in _bit_masks().items()]
        self._blocks = self._placed(keys, key_hash).groupBy("_block").agg(*bits)

    @property
    def fits_broadcast(self) -> bool:
        return self._n_blocks * _BLOCK_BYTES <= MAX_BROADCAST_BYTES

    def probe(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Add `possible_hit`, which is false only for rows whose key is certainly absent.

        The rows stay where they are if the filter fits a broadcast, and go to their block if not.
        """
        blocks = F.broadcast(self._blocks) if self.fits_broadcast else self._blocks
        is_set = [
            F.col(word).bitwiseAND(bit) != 0 for word, bit in _bit_masks().items()
        ]
        return (
            adaptive_join(self._placed(rows, key_hash), blocks, ["_block"], "left")
            .withColumn("possible_hit", F.coalesce(reduce(and_, is_set), F.lit(False)))
            .drop("_block", "_pattern", *_WORDS)
        )

    def possible_hits(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        return self.probe(rows, key_hash).filter("possible_hit").drop("possible_hit")

    def _placed(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        block = F.pmod(key_hash, F.lit(self._n_blocks))
        return rows.withColumns({"_block": block, "_pattern": F.xxhash64(key_hash)})


def bloom_filtered_join(
    rows: DataFrame, findings: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """An inner, left, semi or anti join that shuffles only the `rows` that may have a finding.

    Meant for a scan of wide rows, few of which match; it is read twice if unmatched rows are
    kept. Findings under the session's broadcast threshold need no filter, and those too many for
    a broadcast filter are joined in the ordinary way.
    """
    findings, measured = materialise_with_metrics(findings, count=F.count("*"))
    if is_broadcastable(findings):
        return adaptive_join(rows, F.broadcast(findings), on, how)
    key_hash = F.xxhash64(*on)
    screen = BlockedBloomFilter(findings, key_hash, measured["count"])
    if not screen.fits_broadcast:
        return adaptive_join(rows, findings, on, how)

    joined = adaptive_join(screen.possible_hits(rows, key_hash), findings, on, how)
    if how in ("inner", "left_semi"):
        return joined
    misses = (
        screen.probe(rows, key_hash).filter("NOT possible_hit").drop("possible_hit")
    )
    return joined.unionByName(misses, allowMissingColumns=True)


def _bit_masks() -> dict[str, Column]:
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(_pattern, {6 * number}) & 63))")
        for number, word in enumerate(_WORDS)
    }
