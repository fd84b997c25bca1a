"""Input datasets in a data directory, each a Parquet file or directory named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.schemas import TableSpec

APP_EVENTS = TableSpec("app_events", {**schemas.EVENT_COLUMNS, "log_date": "date"})
SONG_CATALOG = TableSpec("song_catalog", schemas.SONG_COLUMNS)

LOG_LINES = TableSpec("log_lines", {**schemas.LINE_ORIGIN, "line": "string"})
SONG_FILES = TableSpec("song_files", {"file_path": "string", "content": "string"})
LOG_UPLOADS = TableSpec("log_uploads", {"file_path": "string", "content": "binary"})

PRIOR_USERS = TableSpec("prior_users", schemas.USERS.columns)
PRIOR_SONGS = TableSpec("prior_songs", schemas.SONGS.columns)
PRIOR_ARTISTS = TableSpec("prior_artists", schemas.ARTISTS.columns)

MATCH_LABELS = TableSpec(
    "match_labels",
    {
        "label_id": "bigint",
        "song": "string",
        "artist": "string",
        "length": schemas.WHOLE_NUMBER,
        "song_id": "string",
        "reviewed_on": "date",
        "is_match": "boolean",
    },
)


def dataset_path(data_dir: str, dataset: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{dataset.name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, dataset: TableSpec) -> DataFrame:
    return spark.read.schema(dataset.ddl).parquet(dataset_path(data_dir, dataset))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged event history, including each row's delivery date (`log_date`)."""
    return read_dataset(spark, data_dir, APP_EVENTS)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged song catalogue."""
    return read_dataset(spark, data_dir, SONG_CATALOG)


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged events and song catalogue."""
    return read_events(spark, data_dir), read_catalog(spark, data_dir)
