"""Event and song feed definitions: source files, JSON fields and target tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from playmart import schemas
from playmart.ingest.fields import Field, NumberField, TextField, UserIdField
from playmart.schemas import WHOLE_NUMBER, TableSpec
from playmart.sources.datasets import dataset_path
from playmart.sources.raw_files import EVENT_FILES, SONG_FILES, FileSet


@dataclass(frozen=True)
class Feed:
    name: str
    files: FileSet
    staging: TableSpec
    quarantine: TableSpec
    fields: tuple[Field, ...]

    def archive_in(self, data_dir: str) -> str:
        """Return the path of this feed's archive in `data_dir`."""
        return dataset_path(data_dir, self.files.archive)

    def with_pattern(self, pattern: str | None) -> Feed:
        """Return a copy with the given file pattern, or this feed if no pattern is given."""
        return (
            replace(self, files=replace(self.files, pattern=pattern))
            if pattern
            else self
        )


EVENTS = Feed(
    "events",
    EVENT_FILES,
    schemas.STAGING_EVENTS,
    schemas.REJECTED_EVENTS,
    (
        TextField("artist"),
        TextField("auth"),
        TextField("firstName"),
        TextField("gender"),
        NumberField("itemInSession", "int"),
        TextField("lastName"),
        NumberField("length", WHOLE_NUMBER),
        TextField("level"),
        TextField("location"),
        TextField("method"),
        TextField("page"),
        NumberField("registration", WHOLE_NUMBER),
        NumberField("sessionId", "int"),
        TextField("song"),
        NumberField("status", "int"),
        NumberField("ts", "bigint"),
        TextField("userAgent"),
        UserIdField("userId"),
    ),
)

SONGS = Feed(
    "songs",
    SONG_FILES,
    schemas.STAGING_SONGS,
    schemas.REJECTED_SONGS,
    (
        NumberField("num_songs", "int"),
        TextField("artist_id"),
        TextField("artist_name"),
        NumberField("artist_latitude", WHOLE_NUMBER),
        NumberField("artist_longitude", WHOLE_NUMBER),
        TextField("artist_location"),
        TextField("song_id"),
        TextField("title"),
        NumberField("duration", WHOLE_NUMBER),
        NumberField("year", "int"),
    ),
)
