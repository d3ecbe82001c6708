"""Roll back to an earlier load, and expire loads that are no longer needed."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Set
from dataclasses import dataclass
from pathlib import PurePosixPath

from tallyhouse.sources import files
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import sql_catalog
from tallyhouse.warehouse.draft import drafting
from tallyhouse.warehouse.history import LoadHistory, Load
from tallyhouse.warehouse.stored import Warehouse

logger = logging.getLogger(__name__)

ABANDONED_AFTER_HOURS = 72.0


@dataclass(frozen=True)
class ExpiryResult:
    """The result of :func:`expire` for one load. ``state`` is ``live``, ``kept``, ``running`` or ``expired``.

    ``removed`` lists the unreferenced directories that were deleted, and ``to_remove`` those awaiting deletion.
    """

    load_no: int
    kind: str
    state: str
    removed: list[str]
    to_remove: list[str]


def expire(
    lake: Lake,
    keep_earlier: int = 1,
    abandoned_after_hours: float = ABANDONED_AFTER_HOURS,
) -> list[ExpiryResult]:
    """Expire all loads except the live one, the last ``keep_earlier`` published before it, and any still running.

    An expired load can no longer be opened, restored or completed. A load that has neither been published nor failed
    counts as running for ``abandoned_after_hours``. A directory is retained while any remaining load references it.
    For example, an append references earlier facts, so only an expired load's restated days may be removable.

    The library never deletes data written by another run. Unreferenced directories are removed only if this
    process created them; the rest are reported on every call until they are deleted.
    """
    if keep_earlier < 0:
        raise ValueError("keep_earlier must not be negative")
    history = LoadHistory(lake)
    # Read loads before versions, so a concurrently published load is seen as running or live and is not expired.
    loads = history.loads()
    versions = history.versions()
    expired = {
        load_no for load_no, load in loads.items() if load.outcome == "expired"
    } - set([*versions][-1:])
    available = [load_no for load_no in versions if load_no not in expired]
    states = dict.fromkeys(available[-1 - keep_earlier :], "kept") | dict.fromkeys(
        available[-1:], "live"
    )
    referenced_dirs = {
        folder for load_no in states for folder in versions[load_no].folders
    }
    for load in loads.values():
        if load.load_no not in versions and _may_be_running(
            load, abandoned_after_hours
        ):
            states[load.load_no] = "running"
            referenced_dirs.update(
                [load.folder, loads[load.staged or load.load_no].folder]
            )
            referenced_dirs.update(
                *(versions[load_no].folders for load_no in load.builds_on)
            )
        elif load.load_no not in states and load.outcome != "expired":
            history.update(load.load_no, outcome="expired")
    if live := Warehouse.live(lake):
        sql_catalog.refresh_if_stale(live)
    ancestor_dirs = {
        str(parent)
        for folder in referenced_dirs
        for parent in PurePosixPath(folder).parents
    }
    return [
        _remove_unused_dirs(
            lake,
            load,
            states.get(load.load_no, "expired"),
            referenced_dirs,
            ancestor_dirs,
        )
        for load in loads.values()
    ]


def restore(lake: Lake, load_no: int) -> Warehouse:
    """Roll the warehouse back to an earlier load without copying any tables."""
    with drafting(
        lake, "restore", Warehouse.open(lake), base=Warehouse.open(lake, load_no)
    ) as draft:
        logger.info("Load %d restores load %d", draft.load.load_no, load_no)
    return Warehouse(lake, draft.version)


def _may_be_running(load: Load, abandoned_after_hours: float) -> bool:
    return (
        not load.outcome
        and time.time() - load.started_at < 3600 * abandoned_after_hours
    )


def _remove_unused_dirs(
    lake: Lake,
    load: Load,
    state: str,
    referenced_dirs: Set[str],
    ancestor_dirs: Set[str],
) -> ExpiryResult:
    def find_unused_dirs(folder: str) -> Iterator[str]:
        """Yield the topmost directories at or below ``folder`` that contain no referenced data."""
        path = lake.within(folder).root
        if folder in ancestor_dirs and folder not in referenced_dirs:
            for name in files.list_subdirs(lake.spark, path):
                yield from find_unused_dirs(f"{folder}/{name}")
        elif folder not in referenced_dirs and files.exists(lake.spark, path):
            yield files.qualify_path(lake.spark, path)

    result = ExpiryResult(load.load_no, load.kind, state, [], [])
    for path in find_unused_dirs(load.folder) if state == "expired" else ():
        (
            result.removed
            if files.remove_dir_if_owned(lake.spark, path)
            else result.to_remove
        ).append(path)
    if result.to_remove:
        logger.warning(
            "Load %d has expired; these folders can be removed: %s",
            load.load_no,
            result.to_remove,
        )
    return result
