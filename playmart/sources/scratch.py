"""Temporary tables stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage, valid until the application exits."""
    return (
        _get_application_folder(spark, _get_scratch_root(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    ).path


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, freezes values that depend on partitioning, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise `rows` and return the result with metrics observed during the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialise(rows.observe(observation, *metric_exprs)), observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, root).new_temporary("playmart")
