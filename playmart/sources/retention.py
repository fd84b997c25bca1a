"""Clean up data superseded by reloads, retaining current table versions and unfinished runs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from playmart.sources.warehouse import (
    REFUSAL_FOLDER,
    RUN_OUTCOME,
    RUNS_FOLDER,
    Warehouse,
    get_load_folder,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionResult:
    """The expired folders that were `removed`, and those `left` for manual cleanup."""

    removed: list[str]
    left: list[str]


def find_expired_folders(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """Return folders that were rejected or are no longer referenced by a retained table version.

    Excludes the output of unfinished runs and loads that are waiting to be published.
    """
    if keep_versions < 1:
        raise ValueError("The current version of a table is always kept")
    published = set()
    retained = _get_unfinished_run_folders(warehouse)
    for name in warehouse.table_names():
        versions = warehouse.stored(name).versions()
        published.update(folder for version in versions for folder in version.folders)
        retained.update(
            folder
            for version in versions[-keep_versions:]
            for folder in version.folders
        )

    superseded_loads = set(map(get_load_folder, published)) - set(
        map(get_load_folder, retained)
    )
    return sorted(
        folder
        for folder in warehouse.written_folders() - retained
        if folder in published
        or get_load_folder(folder) in superseded_loads
        or (warehouse.folder / folder / REFUSAL_FOLDER).exists()
    )


def remove_expired_folders(
    warehouse: Warehouse, keep_versions: int = 1
) -> RetentionResult:
    """Remove the folders from `find_expired_folders` that this `Warehouse` instance wrote.

    The library only deletes data it created, so pre-existing folders are just reported. Current
    data is never modified, so cleanup is safe to interrupt and rerun.
    """
    result = RetentionResult([], [])
    for folder in find_expired_folders(warehouse, keep_versions):
        was_removed = warehouse.remove_if_own(folder)
        (result.removed if was_removed else result.left).append(
            (warehouse.folder / folder).path
        )
    log.info("Expired: %s", result)
    return result


def _get_unfinished_run_folders(warehouse: Warehouse) -> set[str]:
    runs_folder = warehouse.folder / RUNS_FOLDER
    runs = [runs_folder / name for name in runs_folder.names()]
    return {
        folder
        for run in runs
        if not (run / RUN_OUTCOME).exists()
        for file_name in run.names("*.json")
        for folder in run.read_json(file_name)["folders"]
    }
