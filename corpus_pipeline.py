"""Build a training mix from raw documents through sequential cleaning and sampling stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import jobs, mixing
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.jaccard_join import drop_near_duplicates
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.tables import BENCHMARK, DOCUMENTS
from playmart.llm.toxicity import drop_toxic
from playmart.sources.datasets import read_dataset
from playmart.sources.scratch import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in `sf_dir` and drop documents scored as toxic."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicated line only in its first document and update `n_chars` to match."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_repeated_lines(docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENTS.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster; empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; `copy_no` distinguishes copies."""
    plan = jobs.plan_standard_mix(
        mixing.compute_source_sizes(docs, mixing.word_count())
    )
    return mixing.mix_documents(docs, plan)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
