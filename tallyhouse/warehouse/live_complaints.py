"""Incremental complaint loads for a live warehouse: appending new exports and applying versioned updates.

Both run as regular loads (:mod:`draft`), so views, reports and the catalog are updated together or not at all.
Output is partitioned by month received, and partitions with no changed complaints are reused. A full load stores
all complaints in a single directory, which is split into monthly partitions the first time one of them changes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.errors import DataQualityError, QualityGateError, WarehouseError
from tallyhouse.functions.reshape import cast_to_schema
from tallyhouse.ingest import deliveries, register
from tallyhouse.ingest.complaints import inspect_new_files, parse_complaints
from tallyhouse.operators.constraints import require_same_row_count
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.complaints import VERSION_ORDER, filter_by_products, conform
from tallyhouse.warehouse.draft import Draft, drafting, finish_noop_load
from tallyhouse.warehouse.history import Partition
from tallyhouse.warehouse.stored import (
    COMPLAINT_REGISTER_TABLE,
    COMPLAINT_VERSIONS_TABLE,
    COMPLAINTS_TABLE,
    Warehouse,
)

logger = logging.getLogger(__name__)

DELIVERED_RECORDS = "ingested_complaints"
DELIVERED_FILES = "complaints_files"
REJECTED_COMPLAINTS = "rejected_complaints"

_KEY = "complaint_id"
_MONTH = "coalesce(100 * year(date_received) + month(date_received), 0) AS month"


def append_delivery(lake: Lake, files: CsvFiles, strict: bool = False) -> Warehouse:
    """Append the complaints in ``files`` whose ids have never been loaded into the warehouse in ``lake``.

    Exports may overlap or grow under the same file name, so a file is skipped only if it was already ingested with
    the same content. Exports carry no timestamp, so they never update a stored complaint. Records that differ from
    the stored row go to ``rejected_complaints`` as ``conflicting_id``. With ``strict``, a rejected file fails the load.
    """
    live = _open_for_update(lake)
    with deliveries.failing_as_ingest("complaints"):
        checked_files = inspect_new_files(
            files, register.FileRegistry(live.table(COMPLAINT_REGISTER_TABLE)), strict
        )
    if not checked_files.rows:
        return finish_noop_load(live)
    with drafting(lake, "complaints", live, base=live) as draft:
        existing_df = live.table(COMPLAINTS_TABLE)
        conformed_df, rejected_df = conform(
            _stage_files(draft, files, checked_files), existing_df
        )
        incoming_ids, _ = run_concurrently(
            lake.spark,
            lambda: materialize(conformed_df.select(_KEY)),
            lambda: draft.add(REJECTED_COMPLAINTS, rejected_df),
        )
        known_ids_df = existing_df.select(_KEY).union(
            live.table(COMPLAINT_VERSIONS_TABLE).select(_KEY)
        )
        inserts = materialize(
            _join_on_id(
                conformed_df,
                materialize(_join_on_id(known_ids_df, incoming_ids).distinct()),
                "left_anti",
            )
        )
        _write_months(draft, inserts.frame)
        _validate_changes(draft, _select_ids(inserts), gained=inserts.rows)
    return Warehouse(lake, draft.version)


def apply_updates(lake: Lake, updates: DataFrame) -> Warehouse:
    """Apply the latest version of each complaint in ``updates``, ordered by ``updated_at`` and then ``update_id``.

    Each complaint is upserted, or deleted if it no longer passes the product filter. Applied versions are
    recorded in ``complaint_versions``, so updates are idempotent and may arrive out of order.
    """
    live = _open_for_update(lake)
    changes = _get_pending_updates(live, updates)
    if not changes.rows:
        return finish_noop_load(live)
    changed_ids = _select_ids(changes)
    upserts_df = cast_to_schema(filter_by_products(changes.frame), schemas.COMPLAINTS)
    with drafting(lake, "updates", live, base=live) as draft:
        (affected_partitions, removed_count), added_count, _ = run_concurrently(
            lake.spark,
            lambda: _find_partitions_with_ids(live, changed_ids),
            upserts_df.count,
            lambda: draft.add(
                COMPLAINT_VERSIONS_TABLE,
                cast_to_schema(changes.frame, schemas.COMPLAINT_VERSIONS),
            ),
        )
        unchanged_df = _join_on_id(
            live.table(COMPLAINTS_TABLE, affected_partitions), changed_ids, "left_anti"
        )
        _write_months(
            draft, unchanged_df.unionByName(upserts_df), instead_of=affected_partitions
        )
        _validate_changes(draft, changed_ids, gained=added_count - removed_count)
    return Warehouse(lake, draft.version)


def read_versioned_complaints(warehouse: Warehouse) -> DataFrame:
    """Return the complaints with their current ``updated_at`` and ``update_id``, which are null if never updated."""
    applied_versions = materialize(
        _get_last_applied_versions(warehouse.table(COMPLAINT_VERSIONS_TABLE))
    )
    return _join_on_id(
        warehouse.table(COMPLAINTS_TABLE), applied_versions, "left"
    ).select(*schemas.COMPLAINTS.names, "applied.*")


def _open_for_update(lake: Lake) -> Warehouse:
    live = Warehouse.open(lake)
    if (
        live.schema(COMPLAINTS_TABLE).simpleString()
        != schemas.COMPLAINTS.simpleString()
    ):
        raise WarehouseError(
            f"The stored table {COMPLAINTS_TABLE} has other columns and cannot be changed; reload first"
        )
    return live


def _select_ids(complaints: SizedFrame) -> SizedFrame:
    return SizedFrame(
        complaints.frame.select(_KEY), complaints.rows, size=16 * complaints.rows
    )


def _join_on_id(
    complaints: DataFrame, right: SizedFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup(complaints, right, [_KEY], how, hot=())


def _stage_files(draft: Draft, files: CsvFiles, checked_files: SizedFrame) -> DataFrame:
    """Write the records, file report and registry entries for ``checked_files``, and return the staged rows."""
    tables = {
        DELIVERED_RECORDS: deliveries.with_outcome(
            parse_complaints(files, checked_files)
        ),
        DELIVERED_FILES: checked_files.frame.select(*deliveries.FILE_REPORT_COLUMNS),
        COMPLAINT_REGISTER_TABLE: register.get_new_entries(checked_files),
    }
    with deliveries.failing_as_ingest("complaints"):
        records_df, *_ = run_concurrently(
            draft.lake.spark, *(partial(draft.add, *table) for table in tables.items())
        )
    return deliveries.get_staged_rows(records_df)


def _get_last_applied_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(_KEY).agg(F.max(F.struct(*VERSION_ORDER)).alias("applied"))


def _get_pending_updates(live: Warehouse, updates: DataFrame) -> SizedFrame:
    """Return the latest update for each complaint, unless that version or a later one has already been applied."""
    version = F.struct(
        *VERSION_ORDER, *(name for name in schemas.COMPLAINTS.names if name != _KEY)
    )
    latest_df = (
        updates.groupBy(_KEY)
        .agg(F.max(version).alias("newest"))
        .select(_KEY, "newest.*")
    )
    latest_updates = materialize(latest_df, without_id=F.count_if(F.isnull(_KEY)))
    if latest_updates.metrics["without_id"]:
        raise DataQualityError(f"Some updates have no {_KEY}")
    applied_versions = materialize(
        _get_last_applied_versions(
            _join_on_id(
                live.table(COMPLAINT_VERSIONS_TABLE), _select_ids(latest_updates)
            )
        )
    )
    is_newer = F.isnull("applied") | (F.col("applied") < F.struct(*VERSION_ORDER))
    return materialize(
        _join_on_id(latest_updates.frame, applied_versions, "left")
        .filter(is_newer)
        .drop("applied")
    )


def _find_partitions_with_ids(
    live: Warehouse, ids: SizedFrame
) -> tuple[list[Partition], int]:
    """Return the partitions that may contain ``ids`` and the number of matching complaints in them."""

    def count_by_month(parts: Sequence[Partition]) -> dict[int, int]:
        return dict(
            _join_on_id(live.table(COMPLAINTS_TABLE, parts), ids)
            .groupBy(F.expr(_MONTH))
            .count()
            .collect()
        )

    full_load_parts = [
        part for part in live.parts(COMPLAINTS_TABLE) if part.month is None
    ]
    monthly_parts = [
        part for part in live.parts(COMPLAINTS_TABLE) if part.month is not None
    ]
    full_load_counts = count_by_month(full_load_parts)
    monthly_counts = count_by_month(monthly_parts)
    affected_partitions = (full_load_parts if full_load_counts else []) + [
        part for part in monthly_parts if part.month in monthly_counts
    ]
    return affected_partitions, sum(full_load_counts.values()) + sum(
        monthly_counts.values()
    )


def _write_months(
    draft: Draft, complaints: DataFrame, instead_of: Sequence[Partition] = ()
) -> None:
    """Write ``complaints`` partitioned by month. Skewed months are rebalanced across several tasks."""
    rebalanced_df = (
        cast_to_schema(complaints, schemas.COMPLAINTS)
        .selectExpr("*", _MONTH)
        .hint("rebalance", "month")
    )
    written_df = draft.folder.replace(
        COMPLAINTS_TABLE, rebalanced_df.sortWithinPartitions("month", _KEY), "month"
    )
    draft.version.schemas.setdefault(COMPLAINTS_TABLE, schemas.COMPLAINTS.jsonValue())
    draft.version.parts[COMPLAINTS_TABLE] = [
        part for part in draft.base.parts(COMPLAINTS_TABLE) if part not in instead_of
    ] + [
        Partition(
            f"{draft.load.folder}/{COMPLAINTS_TABLE}.parquet/month={month}",
            draft.load.load_no,
            rows=row_count,
            month=month,
        )
        for month, row_count in sorted(written_df.groupBy("month").count().collect())
    ]


def _validate_changes(draft: Draft, changed_ids: SizedFrame, gained: int) -> None:
    """Raise unless the row count changed by exactly ``gained`` and none of ``changed_ids`` is duplicated."""
    draft_df = Warehouse(draft.lake, draft.version).table(COMPLAINTS_TABLE)
    duplicates_df = (
        _join_on_id(draft_df.select(_KEY), changed_ids)
        .groupBy(_KEY)
        .count()
        .filter("count > 1")
    )
    count_before, count_after, duplicate_count = run_concurrently(
        draft.lake.spark,
        draft.base.table(COMPLAINTS_TABLE).count,
        draft_df.count,
        duplicates_df.count,
    )
    require_same_row_count(
        "Changing the complaints", count_before + gained, count_after
    )
    if duplicate_count:
        raise QualityGateError("duplicate_complaint_ids", duplicate_count)
    logger.info(
        "Load %d leaves %d complaints where there were %d",
        draft.load.load_no,
        count_after,
        count_before,
    )
