import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.schemas import TableSpec
from playmart.sources.filesystem import Folder
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import Warehouse, split_folders_by_partition
from playmart.star.loading import reload_table
from tests.comparing import to_multiset
from tests.rows import make_df

SAMPLE_SPEC = TableSpec(
    "things", {"id": "int", "name": "string"}, key="id", required=("name",)
)


def make_sample_df(spark, *rows):
    return make_df(spark, "id int, name string", rows)


def test_create_if_absent_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(SAMPLE_SPEC)
    assert not table.exists() and table.read().isEmpty()
    table.create_if_absent(make_sample_df(spark, (1, "a")))
    table.create_if_absent(make_sample_df(spark, (2, "b")))
    table.create_if_absent()
    assert list(to_multiset(table.read())) == [(1, "a")]


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.table(SAMPLE_SPEC).replace(make_sample_df(spark, (1, "a")))
    warehouse.table(TableSpec("things", {"name": "string"})).replace(
        make_sample_df(spark, (2, "b"))
    )
    assert list(to_multiset(warehouse.read("things"))) == [("b",)]
    assert list(to_multiset(snapshot_df)) == [(1, "a")]


def test_failed_and_unpublished_loads_are_not_visible_to_readers(spark, warehouse):
    table = warehouse.table(SAMPLE_SPEC)
    table.replace(make_sample_df(spark, (1, "a")))
    table.write(make_sample_df(spark, (2, "b")))
    failing_col = F.when(F.col("id") == 9, F.raise_error("made-up failure")).otherwise(
        "c"
    )
    with pytest.raises(PySparkException):
        table.replace(spark.range(10, numPartitions=2).withColumn("name", failing_col))
    assert list(to_multiset(table.read())) == [(1, "a")]


@pytest.mark.parametrize(
    ("rows", "violating"),
    [
        ([(2, "b"), (2, "b"), (3, "c")], 2),
        ([(None, "b"), (3, "c")], 1),
        ([(2, None), (2, "b"), (3, None), (4, "d")], 3),
    ],
)
def test_load_with_constraint_violations_is_refused(
    spark, warehouse, caplog, rows, violating
):
    table = warehouse.table(SAMPLE_SPEC)
    assert reload_table(table, make_sample_df(spark, (1, "a"))).status == "published"
    result = reload_table(table, make_sample_df(spark, *rows))
    assert result.status == "refused"
    assert (result.built_rows, result.violating_rows) == (len(rows), violating)
    assert list(to_multiset(table.read())) == [(1, "a")]
    assert table.read_folders(result.folders).count() == len(rows)
    assert "Refused the load of things" in caplog.text


def test_refused_load_reports_all_duplicate_keys(spark, warehouse):
    table = warehouse.table(SAMPLE_SPEC)
    result = reload_table(
        table,
        make_sample_df(spark, (1000, "a"), *[(key, "b") for key in range(99)] * 2),
    )
    violations_df = spark.read.parquet(
        f"{table.path_of(result.folders[0])}/_refused/violations"
    )
    assert set(to_multiset(violations_df)) == {
        ("things", "duplicate_key", "id", str(k), 2) for k in range(99)
    }


def test_partitions_can_be_overwritten_independently(spark, warehouse):
    table = warehouse.table(SAMPLE_SPEC)
    table.publish(
        table.write(make_sample_df(spark, (1, "a"), (2, "b")), part=F.col("name"))
    )
    _, other_folders = split_folders_by_partition(
        table.current().folders, lambda partition: partition == "b"
    )
    table.publish(
        other_folders + table.write(make_sample_df(spark, (3, "b")), part=F.col("name"))
    )
    assert set(to_multiset(table.read())) == {(1, "a"), (3, "b")}


def test_tables_can_be_queried_by_name_from_another_session(spark, warehouse):
    warehouse.table(SAMPLE_SPEC).replace(make_sample_df(spark, (1, "a")))
    reopened = Warehouse(spark.newSession(), warehouse.folder.path)
    reopened.create_views()
    assert reopened.spark.sql("SELECT name FROM things").first().name == "a"
    with pytest.raises(LookupError):
        reopened.read("nothing")


@pytest.mark.parametrize("by_name", [False, True])
def test_compaction_preserves_rows_metadata_and_partitions(spark, warehouse, by_name):
    table = warehouse.table(SAMPLE_SPEC)
    df = make_sample_df(spark, (1, "a"), (2, "b"))
    for batch_id in range(3):
        folders = table.write(df, F.col("name") if by_name else None)
        table.publish(folders, append=True, batch=batch_id)
    warehouse.compact("things")
    version = table.current()
    assert to_multiset(table.read()) == {
        (1, "a"): 3,
        (2, "b"): 3,
    } and version.notes == {"batch": 2}
    matched_folders, other_folders = split_folders_by_partition(
        version.folders, lambda partition: partition == "b"
    )
    assert (len(matched_folders), len(other_folders)) == (int(by_name), 1)


def test_superseded_and_unpublished_loads_are_listed_as_unused(spark, warehouse):
    table = warehouse.table(SAMPLE_SPEC)
    df = make_sample_df(spark, (1, "a"), (2, "b"))
    superseded = table.write(df)
    unpublished = table.write(df)
    table.publish(superseded)
    published_partition, unpublished_partition = table.write(df, part=F.col("name"))
    table.publish([published_partition])
    expected = map(table.path_of, [*superseded, *unpublished, unpublished_partition])
    assert sorted(warehouse.unused_folders()) == sorted(expected)


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        folder.create_json("1.json", {"writer": "second"})
    assert folder.read_json("1.json") == {"writer": "first"}


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_table_without_key_refuses_null_violation_and_keeps_existing_rows(
    spark, warehouse
):
    table = warehouse.table(TableSpec("things", SAMPLE_SPEC.columns, required=("id",)))
    reload_table(table, make_sample_df(spark, (1, "a"), (1, "b")))
    result = reload_table(table, make_sample_df(spark, (None, "c"), (2, "d")))
    assert (result.status, result.built_rows, result.violating_rows) == (
        "refused",
        2,
        1,
    )
    assert to_multiset(table.read()) == {(1, "a"): 1, (1, "b"): 1}
