"""Reconcile every delivered file against the staging and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.ingest import json_text
from playmart.ingest.feeds import EVENTS, SONGS, Feed
from playmart.ingest.records import UNREADABLE
from playmart.ingest.staging import stage_lines
from playmart.schemas import TableSpec
from playmart.sources.frames import union_all
from playmart.sources.raw_files import open_location
from playmart.sources.warehouse import Warehouse

_COUNTS = ("lines_delivered", "records_staged", "lines_quarantined")
FILE_LEDGER = TableSpec(
    "file_ledger",
    dict.fromkeys(("source", "file_path", "status"), "string")
    | dict.fromkeys(_COUNTS, "bigint"),
)

_FILES_NAMED = 20


class ReconciliationError(RuntimeError):
    """Raised when delivered lines are neither staged nor quarantined, or are stored twice."""


def stage_and_reconcile(warehouse: Warehouse, events: str, songs: str) -> DataFrame:
    """Stage both feeds from their folders or archives, and write a row per file to `file_ledger`.

    If any file's counts do not reconcile, publish the ledger with the `failed` flag set and raise
    `ReconciliationError`.
    """
    deliveries = [(EVENTS, events), (SONGS, songs)]
    ledgers = run_concurrently(
        warehouse.spark, lambda args: _build_file_ledger(warehouse, *args), deliveries
    )
    table = warehouse.table(FILE_LEDGER)
    folders = table.write(union_all(ledgers))

    ledger = table.read_folders(folders)
    mismatched = ledger.filter("lines_delivered != records_staged + lines_quarantined")
    failed_paths = [
        row.file_path for row in mismatched.orderBy("file_path").take(_FILES_NAMED)
    ]
    table.publish(folders, failed=bool(failed_paths))
    if failed_paths:
        raise ReconciliationError(
            f"Counts do not add up for {failed_paths}; {FILE_LEDGER.name} lists all"
        )
    return ledger


def _build_file_ledger(warehouse: Warehouse, feed: Feed, location: str) -> DataFrame:
    source = open_location(warehouse.spark, location, feed.files)
    lines = source.lines()
    stage_lines(warehouse, feed, lines)
    quarantine = warehouse.table(feed.quarantine).read()
    metric_dfs = {
        "listed": source.listing,
        "read_errors": lines.filter(F.isnull("line")),
        "lines_delivered": lines.filter(~json_text.is_blank(F.col("line"))),
        "records_staged": warehouse.table(feed.staging).read(),
        "lines_quarantined": quarantine.filter(F.col("reason") != UNREADABLE),
    }
    status = (
        F.when(~feed.files.selects(), "ignored")
        .when(F.col("read_errors") > 0, "unreadable")
        .when(F.col("lines_delivered") == 0, "empty")
        .when(F.col("records_staged") == 0, "rejected")
        .when(F.col("lines_quarantined") > 0, "partial")
        .otherwise("loaded")
    )
    tagged = [
        df.select("file_path", F.lit(name).alias("of"))
        for name, df in metric_dfs.items()
    ]
    return (
        union_all(tagged)
        .groupBy("file_path")
        .agg(*[F.count_if(F.col("of") == name).alias(name) for name in metric_dfs])
        .withColumns({"source": F.lit(feed.name), "status": status})
    )
