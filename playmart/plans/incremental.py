"""Incrementally refresh a warehouse from event files that have not been staged yet."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from playmart.ingest.feeds import EVENTS
from playmart.ingest.staging import UNREAD, ParsedLoad, build_parsed_spec, write_parsed
from playmart.plans.refresh import Refresh, RefreshReport
from playmart.quality.suite import NOT_NULL_COLUMNS_BY_TABLE
from playmart.sources.raw_files import RawArchive, RawFolder, open_location
from playmart.sources.scratch import materialise
from playmart.sources.warehouse import (
    RUNS_FOLDER,
    StoredTable,
    split_folders_by_partition,
)
from playmart.star.loading import LoadResult
from playmart.streaming.sink import MicroBatch, process_available_batches

# All parsed lines are appended to this table, and the staging and quarantine tables share its
# folders. A full refresh between incremental runs therefore cannot cause a file to load twice.
_ARRIVED_EVENTS = replace(
    EVENTS, staging=replace(EVENTS.staging, name="arrived_events")
)


class IncrementalRefresh(Refresh):
    """A refresh that parses only new event files.

    Songs are restaged and the star schema is rebuilt, because a late-arriving play renumbers all
    later plays. The result matches a full refresh as long as files are only added. Unreadable
    files are quarantined and retried on every run until they can be read.
    """

    def run(self) -> RefreshReport:
        """Run the refresh, or only the checks if nothing changed since the last completed run."""
        inputs = [
            self._retries.run("new event files", lambda: self._received),
            open_location(
                self.warehouse.spark, self.songs, self._song_feed.files
            ).fingerprint(),
            self.profile.name,
        ]
        last_run = self._arrived.current().notes
        if last_run.get("state") == self._state(inputs):
            self._records = self.warehouse.folder / RUNS_FOLDER / last_run["run_id"]
            return super().run()

        # A resumed run staged its files earlier, so it may not reflect the current inputs.
        is_resumed = self._records.exists()
        report = super().run()
        if not is_resumed:
            self._arrived.publish(
                [], append=True, state=self._state(inputs), run_id=self.run_id
            )
        return report

    def _stage_events(self) -> LoadResult:
        ParsedLoad(self.warehouse, EVENTS, self._received).publish()
        return self._staged(EVENTS, self.warehouse.table(EVENTS.staging).read().count())

    @property
    def _arrived(self) -> StoredTable:
        return self.warehouse.table(build_parsed_spec(_ARRIVED_EVENTS))

    @cached_property
    def _received(self) -> list[str]:
        """Ingest new files and return the folders containing all parsed lines."""
        source = open_location(self.warehouse.spark, self.events, EVENTS.files)
        if isinstance(source, RawFolder):
            self._receive_files(source)
        elif source.folder.exists():
            self._receive_stream(source)
        return self._arrived.current().folders

    def _receive_stream(self, source: RawArchive) -> None:
        def append_batch(batch: MicroBatch) -> None:
            load = write_parsed(self.warehouse, _ARRIVED_EVENTS, batch.rows)
            batch.publish(self._arrived, load.folders, append=True)

        process_available_batches(
            source.stream(), self.warehouse, "event_files", append_batch
        )

    def _receive_files(self, source: RawFolder) -> None:
        """Ingest new files and retry previously unreadable ones.

        Progress is derived from the stored lines, so there is no separate checkpoint that could
        get out of sync.
        """
        table = self._arrived

        def get_file_paths(folders: list[str]) -> DataFrame:
            return table.read_folders(folders).select("file_path").distinct()

        def read_source_lines(folders: list[str], how: str) -> DataFrame:
            files_df = source.listing.join(get_file_paths(folders), "file_path", how)
            return source.lines(materialise(files_df))

        failed, loaded = split_folders_by_partition(
            table.current().folders, UNREAD.__eq__
        )
        lines_df = read_source_lines(loaded + failed, "left_anti")
        if failed:
            partially_loaded_df = table.read_folders(loaded).join(
                get_file_paths(failed), "file_path", "left_semi"
            )
            retry_df = read_source_lines(failed, "left_semi").join(
                partially_loaded_df, ["file_path", "line_no"], "left_anti"
            )
            lines_df = lines_df.unionByName(retry_df)

        new_folders = write_parsed(self.warehouse, _ARRIVED_EVENTS, lines_df).folders
        still_failed, newly_loaded = split_folders_by_partition(
            new_folders, UNREAD.__eq__
        )
        failed_file_dfs = [
            get_file_paths(folders)
            for folders in (failed, still_failed, failed + still_failed)
        ]
        if newly_loaded or len({df.count() for df in failed_file_dfs}) > 1:
            table.publish(loaded + new_folders)

    def _state(self, inputs: list) -> str:
        versions = [
            self._table(name).current().number for name in NOT_NULL_COLUMNS_BY_TABLE
        ]
        return hashlib.sha256(json.dumps([inputs, versions]).encode()).hexdigest()
