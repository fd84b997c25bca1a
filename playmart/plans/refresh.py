"""Rebuild two staging tables, five star schema tables and a quality report from raw files."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from playmart import schemas
from playmart.concurrency import Result, run_concurrently
from playmart.ingest.feeds import EVENTS, SONGS, Feed
from playmart.ingest.staging import stage_files
from playmart.quality import suite
from playmart.sources.frames import create_small_df
from playmart.sources.retention import remove_expired_folders
from playmart.sources.warehouse import RUN_OUTCOME, RUNS_FOLDER, StoredTable, Warehouse
from playmart.star.loading import (
    PUBLISHED,
    REFUSED,
    SKIPPED,
    LoadResult,
    reload_fact,
    reload_table,
)
from playmart.star.profiles import PROFILES

log = logging.getLogger(__name__)

# Loads within a wave are independent and run concurrently.
WAVES = (
    ("staging_songs", "staging_events"),
    ("songplays",),
    ("users", "songs", "artists"),
    ("time",),
)

_REPORT_COLUMNS = (
    "table_name string, status string, built_rows bigint, violating_rows bigint, "
    "stored_rows bigint, matched_rows bigint, checks_passed boolean"
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for loads that raise an exception. A `REFUSED` result is not retried."""

    times: int = 5
    pause_seconds: float = 5.0

    def run(self, name: str, load_fn: Callable[[], Result]) -> Result:
        for attempt in range(1, self.times + 1):
            try:
                return load_fn()
            except Exception:
                log.exception(
                    "The load of %s failed; retry %d of %d", name, attempt, self.times
                )
                time.sleep(self.pause_seconds)
        return load_fn()


@dataclass(frozen=True)
class RefreshReport:
    """The result of each load and quality check."""

    loads: Sequence[LoadResult]
    checks: Sequence[Row]

    @property
    def failure(self) -> str | None:
        """The failure reason, or None if the run succeeded."""
        refused = [load.table_name for load in self.loads if load.status == REFUSED]
        return (
            f"refused {', '.join(refused)}"
            if refused
            else suite.first_failure(self.checks)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table with its status and built, violating and stored row counts."""
        row_counts = {
            c.table_name: c.observed
            for c in self.checks
            if c.check_name == suite.NOT_EMPTY
        }
        passed = self.failure is None
        rows = [
            {
                **asdict(load),
                "stored_rows": row_counts[load.table_name],
                "checks_passed": passed,
            }
            for load in self.loads
        ]
        return create_small_df(spark, rows, _REPORT_COLUMNS)


class Refresh:
    """A single refresh run that can be interrupted at any point and resumed.

    `events` and `songs` are folders or archives of raw files. Each completed load is recorded
    under `_runs/RUN_ID` in the warehouse, and a `Refresh` with the same `run_id` skips the
    recorded loads. Use a separate warehouse for each profile. If `keep_versions` is set,
    `retention.remove_expired_folders` is called at the end of the run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        events: str,
        songs: str,
        profile: str = "main",
        *,
        run_id: str | None = None,
        song_pattern: str | None = None,
        retries: RetryPolicy = RetryPolicy(),
        keep_versions: int | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.events = events
        self.songs = songs
        self.profile = PROFILES[profile]
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self._song_feed = SONGS.with_pattern(song_pattern)
        self._retries = retries
        self._keep_versions = keep_versions
        self._records = warehouse.folder / RUNS_FOLDER / self.run_id

    def run(self) -> RefreshReport:
        """Run the pending loads, then the quality checks, and record the run status."""
        loads = self.load_through(WAVES[-1][-1])
        tables = {
            name: self._table(name).read() for name in suite.NOT_NULL_COLUMNS_BY_TABLE
        }
        report = RefreshReport(loads, suite.run_checks(tables).collect())
        if self._records.read_json(RUN_OUTCOME) is None:
            status = "failed" if report.failure else "succeeded"
            self._records.create_json(
                RUN_OUTCOME, {"status": status, "reason": report.failure}
            )
        if report.failure:
            log.error("Run %s failed: %s", self.run_id, report.failure)
        if self._keep_versions is not None:
            remove_expired_folders(self.warehouse, self._keep_versions)
        return report

    def load_through(self, last_table: str) -> list[LoadResult]:
        """Run the pending loads up to and including the wave that contains `last_table`."""
        for spec in self.profile.tables:
            self.warehouse.table(spec).create_if_absent()
        results: list[LoadResult] = []
        for wave in WAVES:
            if self.profile.stops_at_refusal and any(
                r.status == REFUSED for r in results
            ):
                results += [LoadResult(name, SKIPPED) for name in wave]
            else:
                results += run_concurrently(self.warehouse.spark, self._load_once, wave)
            if last_table in wave:
                break
        return results

    def built(self, name: str) -> DataFrame:
        """Return the rows this run built for a table, regardless of later changes to the table."""
        return self._table(name).read_folders(self._recorded(name).folders)

    def _load_once(self, name: str) -> LoadResult:
        result = self._recorded(name)
        if result is None:
            result = self._retries.run(name, lambda: self._load(name))
            self._records.create_json(f"{name}.json", asdict(result))
        return result

    def _recorded(self, name: str) -> LoadResult | None:
        record = self._records.read_json(f"{name}.json")
        return LoadResult(**record) if record else None

    def _load(self, name: str) -> LoadResult:
        table, profile = self._table(name), self.profile
        match name:
            case "staging_songs":
                return self._stage(self._song_feed, self.songs)
            case "staging_events":
                return self._stage_events()
            case "songplays":
                staging_dfs = self.built("staging_events"), self.built("staging_songs")
                return reload_fact(table, profile, *staging_dfs)
            case "users":
                return reload_table(table, profile.users(self.built("staging_events")))
            case "songs":
                return reload_table(table, profile.songs(self.built("staging_songs")))
            case "artists":
                return reload_table(table, profile.artists(self.built("staging_songs")))
            case _:
                return reload_table(table, profile.time(self.built("songplays")))

    def _stage_events(self) -> LoadResult:
        return self._stage(EVENTS, self.events)

    def _stage(self, feed: Feed, location: str) -> LoadResult:
        counts = stage_files(self.warehouse, feed, location)
        return self._staged(feed, counts["records_loaded"])

    def _staged(self, feed: Feed, rows: int) -> LoadResult:
        folders = self.warehouse.table(feed.staging).current().folders
        return LoadResult(
            feed.staging.name, PUBLISHED, rows, violating_rows=0, folders=folders
        )

    def _table(self, name: str) -> StoredTable:
        specs = (schemas.STAGING_SONGS, schemas.STAGING_EVENTS, *self.profile.tables)
        return self.warehouse.table(next(spec for spec in specs if spec.name == name))


def refresh(
    spark: SparkSession,
    events: str,
    songs: str,
    warehouse: str | None,
    profile: str = "main",
) -> RefreshReport:
    """Rebuild the warehouse at the given location from the raw event and song files."""
    return Refresh(Warehouse(spark, warehouse), events, songs, profile).run()
