import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from playmart.session import build_session
from playmart.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data
from tests.plan_rules import LARGE_DATA_SETTINGS, get_shuffled_columns
from tests.rows import write_data_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a zone far from UTC, with DST, to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written as Parquet during the test."""
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture
def shuffles(written, no_broadcasts):
    """Return a function listing each shuffle's columns for writes so far and the given results."""
    return lambda *result_dfs: [
        columns
        for df in (*written, *result_dfs)
        for columns in get_shuffled_columns(df)
    ]


@pytest.fixture
def count_reads(spark):
    """Return a function that instruments a DataFrame with an accumulator of row evaluations."""

    def instrument(df: DataFrame):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return instrument
