"""Backfill a range of days in an existing warehouse from a corrected delivery."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from tallyhouse.functions import calendar, ledger
from tallyhouse.ingest import deliveries, payments, register
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import incremental
from tallyhouse.warehouse.draft import drafting, finish_noop_load
from tallyhouse.warehouse.history import Version
from tallyhouse.warehouse.stored import FACTS_TABLE, Warehouse

logger = logging.getLogger(__name__)


def restate_days(
    lake: Lake, files: CsvFiles, first_day: int, last_day: int, strict: bool = False
) -> Warehouse:
    """Replace the facts from ``first_day`` to ``last_day`` inclusive with those days' valid payments in ``files``.

    New ids continue from the previous maximum, ordered by file name and record number. Facts for other days are
    neither read nor written, and existing dimension ids are preserved. The files may reuse earlier file names;
    payments outside the range are ignored. Rerunning with the same days and files is a no-op.
    """
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    live = incremental.open_for_append(lake) or Warehouse.open(lake)

    def get_partition_folders(version: Version) -> list[str]:
        return [
            part.folder
            for part in version.parts[FACTS_TABLE]
            if part.lies_within(first_day, last_day)
        ]

    with deliveries.failing_as_ingest("transactions"):
        checked_files = payments.inspect_all_files(
            files, incremental.get_file_register(live), strict
        )
    (fingerprint,) = checked_files.frame.selectExpr(
        "bit_xor(xxhash64(file_name, checksum))"
    ).first()
    restatement_key = f"days {first_day} to {last_day} from {fingerprint}"
    if live.version.restatements.get(restatement_key) == get_partition_folders(
        live.version
    ):
        logger.info(
            "Days %d to %d are already restated from these files", first_day, last_day
        )
        return finish_noop_load(live)

    with drafting(lake, "backfill", live, base=live) as draft:
        draft.remove_days(first_day, last_day)
        incremental.stage(draft, files, checked_files)
        staged_df = incremental.add_staged_to_draft(draft, draft.load).withColumn(
            "reject_reason", ledger.reject_reason()
        )
        # Registered files keep their numbers, which may not be in name order. Their invalid payments are already stored.
        numbered_df = lookup(
            staged_df, register.number_files_by_name(checked_files), ["file_name"]
        )
        in_range_if_valid = F.when(
            F.isnull("reject_reason"), calendar.sim_day().between(first_day, last_day)
        )
        backfill_df = numbered_df.filter(
            in_range_if_valid.otherwise(F.col("is_new"))
        ).withColumn("place", register.payment_id())
        incremental.extend(draft, backfill_df, order="place")
        draft.version.restatements[restatement_key] = get_partition_folders(
            draft.version
        )
    return Warehouse(lake, draft.version)
