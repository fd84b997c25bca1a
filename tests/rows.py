"""Build small tables for the tests. All names, titles and IDs are synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from playmart.schemas import WHOLE_NUMBER, TableSpec
from playmart.sources import datasets
from playmart.sources.frames import create_small_df

# Sunday 2024-11-03, 00:00 UTC: the day daylight saving time ends in the tests' session time zone.
SUNDAY_MS = 1_730_592_000_000

DATASETS = (
    datasets.APP_EVENTS,
    datasets.SONG_CATALOG,
    datasets.LOG_LINES,
    datasets.SONG_FILES,
    datasets.LOG_UPLOADS,
    datasets.PRIOR_USERS,
    datasets.PRIOR_SONGS,
    datasets.PRIOR_ARTISTS,
    datasets.MATCH_LABELS,
)

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "binary": pyarrow.binary(),
    "boolean": pyarrow.bool_(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "date": pyarrow.date32(),
    WHOLE_NUMBER: pyarrow.decimal128(18, 0),
}


def play(**overrides) -> dict:
    """Return a staged play event that matches `song()`."""
    return {
        "artist": "Ada Lane",
        "song": "North",
        "length": 200,
        "page": "NextSong",
        "userid": 1,
        "firstname": "Kim",
        "lastname": "Vo",
        "gender": "F",
        "level": "free",
        "sessionid": 10,
        "iteminsession": 0,
        "ts": SUNDAY_MS,
        "log_date": date(2024, 11, 3),
    } | overrides


def song(**overrides) -> dict:
    return {
        "song_id": "SO1",
        "title": "North",
        "artist_id": "AR1",
        "artist_name": "Ada Lane",
        "duration": 200,
        "year": 2001,
    } | overrides


def raw_play(**overrides) -> str:
    """Return the raw JSON line for a play event that matches `song()`."""
    record = {
        "artist": "Ada Lane",
        "song": "North",
        "length": 199.6,
        "page": "NextSong",
        "userId": "1",
        "level": "free",
        "sessionId": 10,
        "itemInSession": 0,
        "ts": SUNDAY_MS,
    }
    return json.dumps(record | overrides)


def make_arrow_table(spec: TableSpec, rows) -> pyarrow.Table:
    def coerce_value(value, sql_type):
        return (
            Decimal(value) if sql_type == WHOLE_NUMBER and value is not None else value
        )

    return pyarrow.table(
        {
            name: pyarrow.array(
                [coerce_value(row.get(name), column_type) for row in rows],
                _ARROW_TYPES[column_type],
            )
            for name, column_type in spec.columns.items()
        }
    )


def events(spark, rows):
    return spark.createDataFrame(make_arrow_table(datasets.APP_EVENTS, rows))


def make_catalog_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(datasets.SONG_CATALOG, rows))


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    names = [column.split()[0] for column in ddl.split(", ")]
    return create_small_df(spark, [dict(zip(names, row)) for row in rows], ddl)


def write_table(path: Path, spec: TableSpec, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(spec, rows), path)


def write_data_folder(data_dir: Path, **tables) -> str:
    """Write every dataset as Parquet and return the directory. Omitted tables are written empty."""
    for spec in DATASETS:
        write_table(data_dir / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(data_dir)


def write_files(output_dir: Path, files: dict) -> str:
    """Write raw files, each given as bytes or a list of lines, and return the directory."""
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        content_bytes = (
            content if isinstance(content, bytes) else "\n".join(content).encode()
        )
        (output_dir / name).write_bytes(content_bytes)
    return str(output_dir)
