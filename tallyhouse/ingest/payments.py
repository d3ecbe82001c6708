"""Stage delivered payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.ingest import deliveries, register
from tallyhouse.operators.materialize import SizedFrame
from tallyhouse.schemas import FILE_REGISTER, PAYMENT_VALUES, PAYMENTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.lake import Lake

# Required payment file columns, in the same order as the staged columns they map to.
REQUIRED_HEADER = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

_STAGED_FILES = "staged_payment_files"


def stage_payments(
    files: CsvFiles, lake: Lake, strict: bool = False
) -> deliveries.IngestResult:
    """Overwrite the staged payments, quarantined records and file report. With ``strict``, raise on a rejected file.

    The file registry is append-only, so a file restaged from any directory keeps its payment ids, while a
    corrected file gets new ones.
    """
    checked_files = inspect_all_files(
        files, register.FileRegistry(register.read_registry(lake)), strict
    )
    result, _, _ = run_concurrently(
        lake.spark,
        lambda: deliveries.write_ingest(
            lake, "payments", checked_files, parse_payments(files, checked_files)
        ),
        lambda: lake.write_batch(
            register.REGISTRY_TABLE, register.get_new_entries(checked_files)
        ),
        lambda: lake.replace(
            _STAGED_FILES, checked_files.frame.select(*FILE_REGISTER.names)
        ),
    )
    return result


def inspect_all_files(
    files: CsvFiles, registry: register.FileRegistry, strict: bool = False
) -> SizedFrame:
    """Validate and number all files, whether already registered, new, or corrections of registered files."""
    return _inspect(registry.match(files.profiles), registry, strict)


def inspect_new_files(
    files: CsvFiles, registry: register.FileRegistry, strict: bool = False
) -> SizedFrame:
    """Validate and number unregistered files, rejecting any whose name is registered with different content."""
    return _inspect(
        registry.match(files.profiles).filter("is_new"),
        registry,
        strict,
        is_changed="is_changed",
    )


def stage_batch(
    files: CsvFiles, checked_files: SizedFrame, lake: Lake, batch_id: int
) -> DataFrame:
    """Write the records of ``checked_files`` as one batch, then register the files and return the staged rows."""
    parsed_df = deliveries.with_outcome(parse_payments(files, checked_files))
    ingested_df = lake.write_batch(
        "ingested_payments", parsed_df, batch_id, partition_by="outcome"
    )
    lake.write_batch(
        register.REGISTRY_TABLE, register.get_new_entries(checked_files), batch_id
    )
    return deliveries.get_staged_rows(ingested_df)


def parse_payments(
    files: CsvFiles, checked_files: SizedFrame, quarantine_known: bool = True
) -> DataFrame:
    """Parse the records of ``checked_files`` and assign payment ids.

    Rejected records from already registered files are dropped unless ``quarantine_known`` is set.
    """
    parsed_df = deliveries.parse_records(
        files.records, checked_files, PAYMENT_VALUES, ["file_no", "is_new"]
    )
    filtered_df = (
        parsed_df
        if quarantine_known
        else parsed_df.filter("is_new OR reject_reason IS NULL")
    )
    return filtered_df.withColumn("payment_id", register.payment_id()).drop(
        "file_no", "is_new"
    )


def read_staged_payments(lake: Lake) -> DataFrame:
    """Read the staged payments with their ids, file names and record numbers, excluding extra fields."""
    return deliveries.read_staged(lake, "payments", PAYMENTS)


def read_staged_files(lake: Lake) -> DataFrame:
    """Read the registry entries for the source files of :func:`read_staged_payments`."""
    return (
        lake.read(_STAGED_FILES, FILE_REGISTER)
        if lake.has(_STAGED_FILES)
        else register.read_registry(lake)
    )


def _inspect(
    matched_df: DataFrame,
    registry: register.FileRegistry,
    strict: bool,
    is_changed: str = "false",
) -> SizedFrame:
    checked_files, _ = run_concurrently(
        matched_df.sparkSession,
        lambda: deliveries.inspect_files(
            matched_df, REQUIRED_HEADER, strict, is_changed
        ),
        lambda: registry.last_numbers,
    )
    return registry.number(checked_files)
