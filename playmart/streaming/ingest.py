"""Stage raw event lines as they arrive and monitor the reject rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import ANONYMOUS_USER
from playmart.ingest.feeds import EVENTS
from playmart.ingest.records import BLANK, LOADED, REJECTED
from playmart.ingest.staging import write_parsed
from playmart.schemas import TableSpec
from playmart.sources.frames import repartition_if_needed
from playmart.sources.warehouse import Warehouse
from playmart.streaming.sink import MicroBatch, process_available_batches

ALERT_RATE = 0.015

_COUNT_COLUMNS = ("blank_lines", "loaded", "rejected", "anonymous")
FILE_QUALITY = TableSpec(
    "file_quality",
    {
        "file_path": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "reject_rate": "double",
        "alert": "boolean",
    },
)


def ingest_lines(
    lines: DataFrame, warehouse: Warehouse, alert_rate: float = ALERT_RATE
) -> DataFrame:
    """Route a stream of event lines to staging or quarantine, and record counts in `file_quality`.

    A file is flagged while its reject rate over non-blank lines exceeds `alert_rate`. Lines are
    appended, so do not use a warehouse that a refresh also loads from the same files.
    """
    table = warehouse.table(FILE_QUALITY)
    outcome = F.col("outcome")
    is_anonymous = (outcome == LOADED) & (F.col("userid") == ANONYMOUS_USER)

    def stage_and_count(batch: MicroBatch) -> None:
        load = write_parsed(warehouse, EVENTS, repartition_if_needed(batch.rows))
        for destination, folders in load.destinations():
            batch.publish(destination, folders, append=True)
        counts_df = load.lines.groupBy("file_path").agg(
            F.count_if(outcome == BLANK).alias("blank_lines"),
            F.count_if(outcome == LOADED).alias("loaded"),
            F.count_if(outcome == REJECTED).alias("rejected"),
            F.count_if(is_anonymous).alias("anonymous"),
        )
        totals_df = (
            counts_df.unionByName(table.read().select(*counts_df.columns))
            .groupBy("file_path")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .withColumn(
                "reject_rate", F.expr("rejected / greatest(loaded + rejected, 1)")
            )
            .withColumn("alert", F.col("reject_rate") > alert_rate)
        )
        batch.replace(table, totals_df)

    process_available_batches(lines, warehouse, FILE_QUALITY.name, stage_and_count)
    return table.read()
