"""Stage delivered complaint files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.ingest import deliveries
from tallyhouse.ingest.register import FileRegistry
from tallyhouse.operators.materialize import SizedFrame
from tallyhouse.schemas import COMPLAINTS, IN_SCOPE_PRODUCTS
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.lake import Lake

# Required complaint file columns, in the same order as the warehouse columns they map to.
REQUIRED_HEADER = (
    "Complaint ID",
    "Date received",
    "Product",
    "Sub-product",
    "Issue",
    "Company",
    "State",
    "Company response to consumer",
)

STAGED_VALUES = StructType(
    [StructField(name, StringType()) for name in REQUIRED_HEADER]
)


def stage_complaints(
    files: CsvFiles,
    lake: Lake,
    strict: bool = False,
    products: Sequence[str] = IN_SCOPE_PRODUCTS,
) -> deliveries.IngestResult:
    """Overwrite the staged complaints with those for ``products``, stored as strings with the source column names.

    Also overwrites the quarantined records and the file report. With ``strict``, a rejected file raises an error.
    """
    checked_files = deliveries.inspect_files(files.summaries, REQUIRED_HEADER, strict)
    return deliveries.write_ingest(
        lake,
        "complaints",
        checked_files,
        parse_complaints(files, checked_files, products),
    )


def inspect_new_files(
    files: CsvFiles, registry: FileRegistry, strict: bool = False
) -> SizedFrame:
    """Validate and number the files that have no ``registry`` entry with the same name and checksum."""
    return registry.number(
        deliveries.inspect_files(
            registry.match(files.profiles).filter("is_new"), REQUIRED_HEADER, strict
        )
    )


def parse_complaints(
    files: CsvFiles,
    checked_files: SizedFrame,
    products: Sequence[str] = IN_SCOPE_PRODUCTS,
) -> DataFrame:
    """Parse ``checked_files``, keeping the records for ``products`` and all rejected records."""
    parsed_df = deliveries.parse_records(
        files.records, checked_files, STAGED_VALUES
    ).drop("extra_fields")
    return parsed_df.filter(
        F.col("Product").isin(*products) | F.isnotnull("reject_reason")
    )


def read_staged_complaints(lake: Lake) -> DataFrame:
    """Read the complaints written to ``lake`` by the latest :func:`stage_complaints` run."""
    return deliveries.read_staged(lake, "complaints", STAGED_VALUES)


def with_warehouse_names(staged_df: DataFrame) -> DataFrame:
    """Rename the staged columns to match the warehouse complaints table."""
    return staged_df.withColumnsRenamed(
        dict(zip(REQUIRED_HEADER, COMPLAINTS.names, strict=True))
    )
