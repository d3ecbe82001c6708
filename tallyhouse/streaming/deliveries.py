"""Stage payment files as they arrive, or load them directly into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.ingest import payments, register
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming import runner
from tallyhouse.warehouse import incremental
from tallyhouse.warehouse.history import Version
from tallyhouse.warehouse.stored import Warehouse

AUDIT_SCHEMA = "file_name string, accepted boolean, rows_staged bigint, rows_rejected bigint, total_amount double"


def stage_payment_files(
    file_stream: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> DataFrame:
    """Validate and stage each incoming file once, and return the audit table with one row per file.

    ``file_stream`` contains complete files, either as records or as raw CSV lines. Staged and
    quarantined records are appended to ``ingested_payments``, and audit rows to ``payment_file_audit``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = _to_csv_files(batch_df)
        inspected_files = payments.inspect_new_files(
            files, register.FileRegistry(register.read_registry(lake, batch_id))
        )
        staged_df = payments.stage_batch(files, inspected_files, lake, batch_id)
        lake.write_batch(
            "payment_file_audit",
            _build_file_audit(inspected_files.frame, staged_df),
            batch_id,
        )

    runner.run_query(
        file_stream.writeStream.foreachBatch(process_batch),
        lake,
        "stage_payment_files",
        trigger_interval,
    )
    return lake.read_all_batches("payment_file_audit", StructType.fromDDL(AUDIT_SCHEMA))


def append_payment_files(
    file_stream: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> Warehouse:
    """Append each micro-batch of files to the warehouse in ``lake`` as one validated load, and return the warehouse.

    Files are added to the warehouse's registry when their facts are published, so replayed batches and files already
    loaded by a batch job are skipped. A batch that fails validation stops the stream and is never visible to readers.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incremental.append_delivery(lake, _to_csv_files(batch_df))

    incremental.open_for_append(lake)
    runner.run_query(
        file_stream.writeStream.foreachBatch(process_batch),
        lake,
        "append_payment_files",
        trigger_interval,
    )
    return Warehouse.live(lake) or Warehouse(lake, Version(0))


def _to_csv_files(batch_df: DataFrame) -> CsvFiles:
    return (
        CsvFiles.of_records(batch_df)
        if "record_no" in batch_df.columns
        else CsvFiles.of_lines(batch_df)
    )


def _build_file_audit(inspected_files: DataFrame, staged_df: DataFrame) -> DataFrame:
    totals = staged_df.groupBy("file_name").agg(
        F.count("*").alias("staged"), F.sum("amount").alias("total_amount")
    )
    return inspected_files.join(totals, "file_name", "left").selectExpr(
        "file_name",
        "accepted",
        "coalesce(staged, 0) AS rows_staged",
        "data_records - coalesce(staged, 0) AS rows_rejected",
        "total_amount",
    )
