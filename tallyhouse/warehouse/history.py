"""Warehouse load history: which loads were started, which were published, and what each version contains.

A *load* is any run that changes the warehouse. It writes only to its own folder. The *version* it publishes
is a manifest of each table's data folders, which may include folders written by earlier loads.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from tallyhouse.errors import WarehouseError
from tallyhouse.sources import files
from tallyhouse.sources.lake import Lake

LOADS_DIR = "loads"
FACTS_TABLE = "fact_transactions"

_LOAD_METADATA_NAME = "load"
_VERSION_METADATA_NAME = "version"


@dataclass(frozen=True)
class Load:
    """Metadata for a load that has been started.

    ``builds_on`` lists the versions it depends on, and ``staged`` identifies the load that staged its delivery.
    ``outcome`` is ``stopped`` after an unexpected error, ``refused`` after a failed validation, or ``expired``.
    """

    load_no: int
    kind: str
    folder: str
    started_at: float
    builds_on: list[int]
    staged: int | None = None
    outcome: str | None = None


@dataclass(frozen=True)
class Partition:
    """A folder of Parquet files. Facts are partitioned by ``day``, with ``rows`` and ``last_id`` statistics.

    Complaints modified after their full load are partitioned by ``month``: yyyyMM, or 0 if the date is null.
    """

    folder: str
    load_no: int
    day: int | None = None
    rows: int | None = None
    last_id: int | None = None
    month: int | None = None

    def lies_within(self, first_day: int, last_day: int) -> bool:
        """Return whether this is a fact partition for a day from ``first_day`` to ``last_day`` inclusive."""
        return self.day is not None and first_day <= self.day <= last_day


@dataclass
class Version:
    """A snapshot of the warehouse after a load.

    ``is_checked`` means that all facts passed the quality gate, and ``is_extended`` that they were loaded
    incrementally. ``restatements`` maps each backfill to the folders it wrote.
    """

    load_no: int
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, list[Partition]] = field(default_factory=dict)
    last_payment_id: int = 0
    is_checked: bool = True
    is_extended: bool = False
    restatements: dict[str, list[str]] = field(default_factory=dict)

    @property
    def fact_rows(self) -> int:
        """The row count of the fact table."""
        return sum(part.rows for part in self.parts.get(FACTS_TABLE, []))

    @property
    def folders(self) -> set[str]:
        """The folders that must be retained for this version to remain readable."""
        return {part.folder for parts in self.parts.values() for part in parts}


@dataclass(frozen=True)
class LoadHistory:
    """The loads and versions of the warehouse in ``lake``."""

    lake: Lake

    def exists(self) -> bool:
        """Return whether any load has been started."""
        return files.exists(self.lake.spark, self.lake.within(LOADS_DIR).root)

    def loads(self) -> dict[int, Load]:
        """Return all loads keyed by load number, starting at 1."""
        return {
            index + 1: Load(index + 1, **metadata)
            for index, metadata in self.lake.notes(_LOAD_METADATA_NAME).items()
        }

    def load(self, load_no: int) -> Load:
        """Read the current metadata for a load."""
        return Load(
            load_no, **self.lake.read_note(f"{_LOAD_METADATA_NAME}-{load_no - 1}")
        )

    def versions(self) -> dict[int, Version]:
        """Return all versions keyed by load number, in the order they were published."""
        return {
            metadata["load_no"]: _parse_version(metadata)
            for metadata in self.lake.notes(_VERSION_METADATA_NAME).values()
        }

    def live(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        metadata = self.lake.latest_note(_VERSION_METADATA_NAME)
        return _parse_version(metadata) if metadata else None

    def begin(
        self, kind: str, builds_on: Iterable[int] = (), staged: int | None = None
    ) -> Load:
        """Record a new load and create its folder."""
        folder = f"{LOADS_DIR}/{kind}-{uuid.uuid4().hex}"
        metadata = {
            "kind": kind,
            "folder": folder,
            "started_at": time.time(),
            "builds_on": [*builds_on],
            "staged": staged,
        }
        load = Load(
            self.lake.append_note(_LOAD_METADATA_NAME, metadata) + 1, **metadata
        )
        files.create_owned_dir(self.lake.spark, self.lake.within(folder).root)
        return load

    def update(self, load_no: int, **changes: object) -> None:
        """Apply ``changes`` to a load's stored metadata."""
        metadata = asdict(replace(self.load(load_no), **changes))
        self.lake.write_note(
            f"{_LOAD_METADATA_NAME}-{metadata.pop('load_no') - 1}", metadata
        )

    def publish(self, version: Version, replaces: Version | None) -> None:
        """Publish ``version`` using optimistic concurrency: fail if ``replaces`` is no longer the live version."""
        next_index = self.lake.next_note_number(_VERSION_METADATA_NAME)
        if self.live() != replaces:
            raise WarehouseError(
                f"Another load went live while load {version.load_no} ran; run it again"
            )
        if self.load(version.load_no).outcome:
            raise WarehouseError(
                f"Load {version.load_no} was given up as abandoned; run it again"
            )
        self.lake.append_note(_VERSION_METADATA_NAME, asdict(version), next_index)


def _parse_version(metadata: dict) -> Version:
    parts = {
        table: [Partition(**part) for part in parts]
        for table, parts in metadata["parts"].items()
    }
    return Version(**{**metadata, "parts": parts})
