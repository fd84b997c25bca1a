"""MinHash LSH candidate generation for sets that have no rare token to join on."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.holders import generate_token_pairs, add_token_frequency
from playmart.sources.scratch import materialise

# Expected band collisions for a pair at the similarity threshold, giving at least 97% recall.
_EXPECTED_COLLISIONS = 8
_HASHES_PER_BAND_ROW = 32


def find_lsh_candidate_pairs(
    tokens_df: DataFrame, n_owners: int, threshold: float
) -> DataFrame:
    """Return candidate pairs `a` < `b` as (`size`, `owner`) structs, one row per matching band.

    The band size grows logarithmically with the number of owners, which keeps false positives
    from growing quadratically.
    """
    rows_per_band = max(2, round(math.log(n_owners, 8)))
    seeds = range(rows_per_band * _HASHES_PER_BAND_ROW)
    rng = random.Random(0)
    n_bands = math.ceil(_EXPECTED_COLLISIONS / threshold**rows_per_band)
    band_indices = [rng.sample(seeds, rows_per_band) for _ in range(n_bands)]
    bands = F.from_json(F.lit(json.dumps(band_indices)), "array<array<int>>")

    signatures_df = materialise(
        tokens_df.select("owner", F.xxhash64("token").alias("token"))
        .withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds[-1]))))
        .groupBy("owner", "seed")
        .agg(
            F.count("*").alias("size"),
            F.min(F.xxhash64("seed", "token")).alias("least"),
        )
        .groupBy("owner", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("seed", "least")))["least"].alias(
                "signature"
            )
        )
    )
    band_values = [F.get("signature", F.col("band")[i]) for i in range(rows_per_band)]
    banded_df = signatures_df.withColumn("band", F.explode(bands)).select(
        "owner", "size", F.xxhash64(*band_values).alias("token")
    )
    return generate_token_pairs(
        add_token_frequency(banded_df), F.struct("size", "owner")
    )
