"""Integration tests for the jobs and the corpus pipeline on sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from playmart.llm import jobs, sql
from playmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from playmart.sources.frames import create_small_df
from playmart.sources.scratch import materialise
from tests.comparing import assert_matches_sql
from tests.llm import plain
from tests.llm.plain import generate_text, replace_random_words
from tests.llm.test_toxicity import text as toxic_or_clean
from tests.plan_rules import assert_scalable, get_physical_plan


@pytest.fixture(autouse=True)
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every intermediate table and assert that it is scalable."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_scalable(writer._df)
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return plans


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def test_repeated_lines(spark, sample_data):
    assert_matches_sql(
        jobs.repeated_lines(spark, sample_data), sql.REPEATED_LINES, sample_data
    )


def test_quality_verdicts_match_sql_without_python_udfs(
    spark, sample_data, written_plans
):
    quality_df = jobs.quality_verdicts(spark, sample_data)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), sql.TEXT_STATISTICS, sample_data
    )
    assert quality_df.where("kept = base_failed").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(quality_df)])
    )


def test_source_mix_matches_sql_without_python_udfs(spark, sample_data, written_plans):
    mix_df = jobs.source_mix(spark, sample_data)
    assert_matches_sql(mix_df.select(mix_df.columns[:4]), sql.MIX_TARGETS, sample_data)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(mix_df)])
    )
    rows = mix_df.collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.05
    )


def test_near_duplicate_classes(spark, sample_data):
    actual = {
        row[0]: row[1:]
        for row in jobs.near_duplicate_classes(spark, sample_data).collect()
    }
    assert actual == plain.compute_similarity_clusters(
        read_column_by_id(sample_data, "documents", "text")
    )


def test_repeated_passages(spark, sample_data):
    texts = read_column_by_id(sample_data, "documents", "text")
    expected = dict(zip(texts, plain.without_repeats(list(texts.values()), 200)))
    for row in jobs.repeated_passages(spark, sample_data).collect():
        remaining_bytes, removed_spans = expected.pop(row.doc_id)
        n_bytes = len(texts[row.doc_id].encode())
        assert row[1:] == (
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(removed_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
    assert not expected


def test_benchmark_leaks_flags_documents_with_ten_gram_overlap(spark, sample_data):
    def get_ngrams(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *map(get_ngrams, read_column_by_id(sample_data, "benchmark", "text").values())
    )
    texts = read_column_by_id(sample_data, "documents", "text")
    actual = {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_leaks(spark, sample_data).collect()
    }
    assert actual == {
        doc_id: bool(get_ngrams(text) & benchmark_ngrams)
        for doc_id, text in texts.items()
    }


def test_detects_toxicity_in_held_out_documents(spark, large_sample_data):
    labels = read_column_by_id(large_sample_data, "labels", "toxic")
    rows = jobs.toxicity_scores(spark, large_sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 30 * confusion_matrix[0, 1]
    )


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out_ids = [n for n in range(200) if zlib.crc32(b"%d" % n) % 5 == 0]
    labels = {
        "doc_id": held_out_ids,
        "toxic": pa.array([n % 2 for n in held_out_ids], pa.int32()),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    docs_df = plain.make_documents_df(
        spark, [(n, toxic_or_clean(n, 30, n % 2)) for n in range(200)]
    )
    assert len(jobs.train_toxicity_model(docs_df, str(tmp_path)).slots) == 0


def test_archived_pages(spark, sample_data):
    pages = read_column_by_id(sample_data, "pages", "html")
    actual = {
        row.page_id: row.payload_bytes
        for row in jobs.archived_pages(spark, sample_data).collect()
    }
    assert actual == {page_id: len(html.encode()) for page_id, html in pages.items()}


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    benchmark_item = generate_text(1, 40)
    footer = "a footer on many pages"
    texts = {n: toxic_or_clean(n, 120, n >= 200) for n in range(260)}
    texts |= {
        10: f"{texts[10]}\n{footer}",
        11: f"{texts[11]}\n{footer}",
        12: None,
        13: texts[1],
        14: replace_random_words(texts[2], 1, 1),
        15: f"{texts[15]} {benchmark_item}",
    }
    rows = [
        (n, text, "xx", f"s{n % 3}", text and len(text)) for n, text in texts.items()
    ]
    tables = [
        (DOCUMENTS, rows),
        (LABELS, [(n, int(n >= 200)) for n in texts]),
        (BENCHMARK, [(1, benchmark_item)]),
    ]
    for spec, table_rows in tables:
        table_df = create_small_df(
            spark, [dict(zip(spec.columns, row)) for row in table_rows], spec.ddl
        )
        table_df.write.parquet(str(tmp_path / f"{spec.name}.parquet"))

    docs_df = jobs.read_documents(spark, str(tmp_path))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert dict(docs_df.dtypes) == DOCUMENTS.columns
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())

    id_diffs = [
        set(range(200)) ^ {row.doc_id for row in output} for output in stage_outputs[:4]
    ]
    assert id_diffs == [set(), set(), {13, 14}, {13, 14, 15}]
    assert [row.doc_id for row in stage_outputs[1] if footer in (row.text or "")] == [
        10
    ]
    assert all(
        row.n_chars == len(row.text) for row in stage_outputs[1] if row.text is not None
    )
    n_words_before, n_words_after = (
        sum(len(plain.split_words(row.text)) for row in output)
        for output in stage_outputs[3:]
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.1)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for spec in (DOCUMENTS, LABELS, BENCHMARK):
        create_small_df(spark, [], spec.ddl).write.parquet(
            str(tmp_path / f"{spec.name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    duplicate_text = generate_text(1, 80)
    long_text = generate_text(2, 50_000)
    rows = [
        (1, duplicate_text, None, None),
        (1, duplicate_text, None, None),
        (2, None),
        (3, ""),
        (None, long_text, "xx", "s"),
    ]
    schema = DOCUMENTS.ddl.replace("`", "")
    tables = {
        "documents": plain.with_conflicting_columns(plain.make_df(spark, rows, schema)),
        "labels": plain.make_df(
            spark, [(1, None), (None, 1), (2, 0)], "doc_id bigint, toxic int"
        ),
        "benchmark": plain.make_df(
            spark, [(None, None), (1, "")], "item_id bigint, text string"
        ),
    }
    for name, table_df in tables.items():
        table_df.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs_df, stage_outputs = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(Counter(row[:2] for row in docs_df.collect()))
        docs_df = plain.with_conflicting_columns(docs_df.select(*DOCUMENTS.columns))
    assert stage_outputs[0] == stage_outputs[1] == Counter(row[:2] for row in rows)
    assert (
        stage_outputs[2]
        == stage_outputs[3]
        == {(1, duplicate_text): 1, (2, None): 1, (None, long_text): 1}
    )
    assert stage_outputs[4][1, duplicate_text] == 2 and stage_outputs[4][
        None, long_text
    ] in (1, 2)
