"""Schemas and constraints of the staging and star tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MAX_TEXT_CHARS = 256
WHOLE_NUMBER = "decimal(18,0)"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their SQL types, and the constraints a load must satisfy.

    `key` is the primary key (unique and not null). `required` lists the other NOT NULL columns.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select the table's columns and cast them to their declared types."""
        return [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        ]

    @property
    def not_null(self) -> tuple[str, ...]:
        return (self.key, *self.required) if self.key else self.required

    @property
    def text_columns(self) -> list[str]:
        return [name for name, sql_type in self.columns.items() if sql_type == "string"]

    def with_types(self, **sql_types: str) -> TableSpec:
        return replace(self, columns={**self.columns, **sql_types})


EVENT_COLUMNS = {
    "artist": "string",
    "auth": "string",
    "firstname": "string",
    "gender": "string",
    "iteminsession": "int",
    "lastname": "string",
    "length": WHOLE_NUMBER,
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": WHOLE_NUMBER,
    "sessionid": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "useragent": "string",
    "userid": "bigint",
}

SONG_COLUMNS = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_name": "string",
    "artist_latitude": WHOLE_NUMBER,
    "artist_longitude": WHOLE_NUMBER,
    "artist_location": "string",
    "song_id": "string",
    "title": "string",
    "duration": WHOLE_NUMBER,
    "year": "int",
}

LINE_ORIGIN = {"file_path": "string", "line_no": "bigint"}
REJECT_COLUMNS = {
    **LINE_ORIGIN,
    "line": "string",
    "reason": "string",
    "column_name": "string",
}

STAGING_EVENTS = TableSpec("staging_events", {**LINE_ORIGIN, **EVENT_COLUMNS})
STAGING_SONGS = TableSpec("staging_songs", {**LINE_ORIGIN, **SONG_COLUMNS})
REJECTED_EVENTS = TableSpec("rejected_events", REJECT_COLUMNS)
REJECTED_SONGS = TableSpec("rejected_songs", REJECT_COLUMNS)

PLAY_COLUMNS = {
    "start_time": "timestamp_ntz",
    "userid": "bigint",
    "level": "string",
    "songid": "string",
    "artistid": "string",
    "sessionid": "bigint",
    "location": "string",
    "user_agent": "string",
}

SONGPLAYS = TableSpec(
    "songplays",
    {"playid": "string", **PLAY_COLUMNS},
    key="playid",
    required=("start_time", "userid"),
)

USERS = TableSpec(
    "users",
    {
        "userid": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="userid",
)

SONGS = TableSpec(
    "songs",
    {
        "songid": "string",
        "title": "string",
        "artistid": "string",
        "year": "int",
        "duration": WHOLE_NUMBER,
    },
    key="songid",
)

# The "lattitude" misspelling is kept because existing reports on this table use it.
ARTISTS = TableSpec(
    "artists",
    {
        "artistid": "string",
        "name": "string",
        "location": "string",
        "lattitude": WHOLE_NUMBER,
        "longitude": WHOLE_NUMBER,
    },
    key="artistid",
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
)
