"""Reload a table atomically using the write-audit-publish pattern."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart.quality.constraints import (
    ValidationResult,
    validate_constraints,
    find_violations,
)
from playmart.sources.frames import repartition_if_needed
from playmart.sources.warehouse import StoredTable
from playmart.star.census import with_unit_weight
from playmart.star.profiles import Profile

log = logging.getLogger(__name__)

PUBLISHED = "published"
REFUSED = "refused"
SKIPPED = "skipped"

# Table metadata key for the cumulative row count across all published loads.
ROWS_ISSUED = "rows_issued"


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a table load. `folders` contain the written rows, whether published or not."""

    table_name: str
    status: str
    built_rows: int | None = None
    violating_rows: int | None = None
    matched_rows: int | None = None
    folders: list[str] = field(default_factory=list)


def reload_table(
    table: StoredTable, rows: DataFrame, matched_by: str | None = None
) -> LoadResult:
    """Overwrite the table, or keep its existing data if any new row violates a constraint.

    Validation reads the written files, so the rows are computed once and readers see exactly the
    validated data. `matched_by` names a column whose non-null count is reported as `matched_rows`.
    """
    table_name = table.spec.name
    observation = Observation()
    matched_count = F.count(matched_by) if matched_by else F.lit(None).cast("bigint")
    observed_df = rows.observe(
        observation, F.count("*").alias("built"), matched_count.alias("matched")
    )
    folders = table.write(observed_df)
    built_rows = observation.get["built"]
    matched_rows = observation.get["matched"]

    validation = validate_constraints(
        table.read_folders(folders), table.spec, built_rows
    )
    if validation.violating_rows:
        _report_rejected_load(table, folders[0], validation)
    else:
        table.publish(folders, **{ROWS_ISSUED: get_rows_issued(table) + built_rows})
        match_summary = f", {matched_rows} with a {matched_by}" if matched_by else ""
        log.info("Loaded %s: %d rows%s", table_name, built_rows, match_summary)
    status = REFUSED if validation.violating_rows else PUBLISHED
    return LoadResult(
        table_name, status, built_rows, validation.violating_rows, matched_rows, folders
    )


def reload_fact(
    table: StoredTable, profile: Profile, events: DataFrame, catalog: DataFrame
) -> LoadResult:
    """Build and reload the profile's fact table. Serial play ids resume after the last published id."""
    fact_df = profile.fact(
        repartition_if_needed(events), catalog, get_rows_issued(table)
    )
    return reload_table(table, fact_df, matched_by="songid")


def get_rows_issued(table: StoredTable) -> int:
    return table.current().notes.get(ROWS_ISSUED, 0)


def _report_rejected_load(
    table: StoredTable, folder: str, validation: ValidationResult
) -> None:
    log.warning("Refused the load of %s in %s: %s", table.spec.name, folder, validation)
    rejected_df = with_unit_weight(table.read_folders([folder]))
    violations_df = (
        find_violations(rejected_df, table.spec) if validation.repeated_keys else None
    )
    table.mark_refused(folder, asdict(validation), violations_df)
