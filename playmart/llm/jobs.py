"""Jobs that run the text operators on a data directory, each returning one row per input record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import mixing, quality_rules, toxicity
from playmart.llm.capture_index import build_sorted_index, with_capture_history
from playmart.llm.decontamination import mark_contaminated
from playmart.llm.documents import null_to_empty
from playmart.llm.jaccard_join import cluster_near_duplicates
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.suffix_dedup import remove_repeated_spans
from playmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from playmart.llm.warc import read_archives, write_archives
from playmart.sources.datasets import read_dataset
from playmart.sources.frames import repartition_if_needed
from playmart.sources.scratch import materialise, new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_dataset(spark, data_dir, DOCUMENTS))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of linked documents."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by span deduplication, and a digest of the remainder."""
    docs = read_documents(spark, data_dir)
    sized_docs = docs.withColumn(
        "n_bytes", F.octet_length(null_to_empty("text")).cast("bigint")
    )
    return remove_repeated_spans(sized_docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines removed per document by line deduplication, and a digest of the remainder."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and minimum edit distance."""
    benchmark = read_dataset(spark, data_dir, BENCHMARK)
    return mark_contaminated(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it and its source pass the quality rules."""
    return quality_rules.evaluate_document_quality(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        *quality_rules.STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_documents(spark, data_dir)
    return toxicity.add_toxicity_scores(
        docs, train_toxicity_model(docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC (to a scratch directory by default), then read and index them."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(
        repartition_if_needed(read_dataset(spark, data_dir, PAGES)), output_dir
    )
    index = build_sorted_index(read_archives(spark, output_dir, with_payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return with_capture_history(index).select(
        *record_columns, "url_key", "position", "capture_no"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, and its source's target."""
    docs = read_documents(spark, data_dir)
    row_no = F.monotonically_increasing_id().alias("row_no")
    sized_docs = materialise(
        docs.select(row_no, "doc_id", "source", mixing.word_count().alias("size"))
    )
    plan = plan_standard_mix(mixing.compute_source_sizes(sized_docs, F.col("size")))
    sampled_sizes = (
        mixing.mix_documents(sized_docs, plan)
        .groupBy("row_no")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        mixing.with_plan(sized_docs, plan)
        .join(sampled_sizes, "row_no", "left")
        .fillna({"taken": 0})
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_dataset(docs.sparkSession, data_dir, LABELS)
    return toxicity.train(docs, labels.filter(~is_held_out()))


def plan_standard_mix(source_sizes: DataFrame) -> DataFrame:
    weighted = mixing.with_round_robin_weights(source_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(weighted, MIX_BUDGET_SHARE, MIX_MAX_REPEATS)
