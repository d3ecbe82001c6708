"""Parse delivered CSV records against the header of their source file.

Input records have ``file_name``, ``record_no`` and ``record_text`` columns, with the header as record 1. Only
the headers are joined to the records, so a file of any size is parsed with the same parallelism as it is read.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import IngestionError
from tallyhouse.functions.parsing import (
    convert,
    field_text,
    is_missing,
    split_fields,
    unescape,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, materialize
from tallyhouse.schemas import CSV_RECORDS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import IS_DATA_RECORD
from tallyhouse.sources.lake import Lake

logger = logging.getLogger(__name__)

FILE_REPORT_COLUMNS = (
    "file_name",
    "accepted",
    "first_missing",
    "extra_columns",
    "data_records",
)
MAX_LOGGED_FILES = 100

_REJECTION_MESSAGES = {
    "refused_file": "its header lacks the column {}",
    "changed_file": "it came before with other content",
}


@dataclass(frozen=True)
class IngestResult:
    """Staged rows and audit counts from ingesting one source."""

    staged: DataFrame
    failed_inputs: int
    rows_read: int
    rows_kept: int


def validate_headers(
    summaries_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Validate each file's header, adding the ``FILE_REPORT_COLUMNS`` and record ``layout`` to its summary.

    A file is accepted if its header contains an exact match for every required column. A file with no header
    is treated as missing all of them.
    """
    header_names = F.col("names")
    required_names = F.lit(list(required_columns))
    first_missing = F.get(F.array_except(required_names, header_names), 0)
    extra_names = F.array_except(header_names, required_names)

    def get_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position(header_names, name) - 1).cast("int")
        )

    return summaries_df.withColumn(
        "names",
        F.coalesce(F.transform(split_fields(F.col("header")), unescape), F.array()),
    ).select(
        *summaries_df.drop("header").columns,
        first_missing.isNull().alias("accepted"),
        first_missing.alias("first_missing"),
        F.size(extra_names).alias("extra_columns"),
        F.struct(
            F.size(header_names).alias("width"),
            get_positions(required_names).alias("positions"),
            F.map_from_arrays(extra_names, get_positions(extra_names)).alias("extras"),
        ).alias("layout"),
    )


def inspect_files(
    summaries_df: DataFrame,
    required_columns: Sequence[str],
    strict: bool = False,
    is_changed: str = "false",
) -> SizedFrame:
    """Run :func:`validate_headers` and log up to ``MAX_LOGGED_FILES`` rejected files.

    With ``strict``, raise on the first rejected file instead. Files matching the SQL predicate ``is_changed``
    are also rejected. The ``refusal`` column distinguishes changed files from those with an invalid header.
    """
    rejection_expr = f"CASE WHEN {is_changed} THEN 'changed_file' WHEN NOT accepted THEN 'refused_file' END AS refusal"
    checked_files = materialize(
        validate_headers(summaries_df, required_columns)
        .selectExpr("*", rejection_expr)
        .withColumn("accepted", F.isnull("refusal")),
        refused=F.count_if(~F.col("accepted")),
        readable_records=F.expr("coalesce(sum(if(accepted, data_records, 0)), 0)"),
    )
    if checked_files.metrics["refused"]:
        for file in (
            checked_files.frame.filter("NOT accepted")
            .drop("layout")
            .orderBy("file_name")
            .take(MAX_LOGGED_FILES)
        ):
            message = f"{file.file_name} is refused: {_REJECTION_MESSAGES[file.refusal].format(file.first_missing)}"
            if strict:
                raise IngestionError(message)
            logger.warning(message)
        logger.warning("%d files are refused in all", checked_files.metrics["refused"])
    return checked_files


@contextmanager
def failing_as_ingest(source: str) -> Iterator[None]:
    """Re-raise any Spark error in the block as an :class:`IngestionError`, chaining the original as its cause."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        reason = str(getattr(error, "java_exception", error)).partition("\n")[0]
        raise IngestionError(
            f"The source {source} could not be ingested: {reason}"
        ) from error


def parse_records(
    records_df: DataFrame,
    checked_files: SizedFrame,
    schema: StructType,
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-empty data record into ``schema``, which must list the required fields in order.

    Any other fields go into the ``extra_fields`` map. ``reject_reason`` is the file's rejection reason,
    ``field_count`` if the record and its header have different field counts, ``unreadable_number``, or null
    for a valid record. ``file_columns`` are copied from ``checked_files``.
    """
    rejection_expr = "CASE WHEN NOT accepted THEN refusal WHEN size(fields) <> layout.width THEN 'field_count' END"
    field_exprs = ", ".join(
        f"get(fields, layout.positions[{index}]) AS field_{index}"
        for index in range(len(schema))
    )
    # The inline generator evaluates its columns once. Plain projections would be collapsed into later projections and
    # filters, which would re-split the record for every reference and generate code too large for the JVM to compile.
    fields_df = (
        lookup(records_df.filter(IS_DATA_RECORD), checked_files, ["file_name"])
        .withColumn("fields", split_fields(F.col("record_text")))
        .selectExpr(
            *records_df.columns,
            *file_columns,
            "if(extra_columns > 0, struct(fields, layout.extras AS positions), NULL) AS extras",
            f"inline(array(struct({rejection_expr} AS reject_reason, {field_exprs})))",
        )
    )
    raw_columns = {field: F.col(f"field_{index}") for index, field in enumerate(schema)}
    extra_fields = F.transform_values(
        "extras.positions", lambda _, index: field_text(F.get("extras.fields", index))
    )
    conversion_errors = (
        F.when(F.isnull(field.name) & ~is_missing(raw_col), "unreadable_number")
        for field, raw_col in raw_columns.items()
        if field.dataType != StringType()
    )
    return (
        fields_df.withColumns(
            {
                field.name: convert(raw_col, field.dataType)
                for field, raw_col in raw_columns.items()
            }
        )
        .withColumn("extra_fields", extra_fields)
        .withColumn("reject_reason", F.coalesce("reject_reason", *conversion_errors))
        .select(
            *records_df.columns,
            *file_columns,
            "reject_reason",
            *schema.names,
            "extra_fields",
        )
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column (``staged`` or ``quarantined``), keeping raw text only for quarantined records.

    Writing the outcomes as two partitions of one table lets them share a single parse and a single commit.
    """
    return parsed_df.withColumns(
        {
            "record_text": F.expr("if(reject_reason IS NULL, NULL, record_text)"),
            "outcome": F.expr("if(reject_reason IS NULL, 'staged', 'quarantined')"),
        }
    )


def get_staged_rows(ingested_df: DataFrame) -> DataFrame:
    """Return the staged partition of an ingested table."""
    return ingested_df.filter("outcome = 'staged'").drop(
        "outcome", "record_text", "reject_reason"
    )


def get_quarantined_records(ingested_df: DataFrame) -> DataFrame:
    """Return the file name, record number, raw text and reject reason of each quarantined record."""
    return ingested_df.filter("outcome = 'quarantined'").select(
        "file_name", "record_no", "record_text", "reject_reason"
    )


def write_ingest(
    lake: Lake, source: str, checked_files: SizedFrame, parsed_df: DataFrame
) -> IngestResult:
    """Overwrite the ``ingested_<source>`` table and its file report, ``<source>_files``."""
    ingested_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.replace(
            f"ingested_{source}", with_outcome(parsed_df), partition_by="outcome"
        ),
        lambda: lake.replace(
            f"{source}_files", checked_files.frame.select(*FILE_REPORT_COLUMNS)
        ),
    )
    staged_df = get_staged_rows(ingested_df)
    metrics = checked_files.metrics
    result = IngestResult(
        staged_df, metrics["refused"], metrics["readable_records"], staged_df.count()
    )
    logger.info(
        "%s: %d rows read, %d rows kept", source, result.rows_read, result.rows_kept
    )
    return result


def is_staged(lake: Lake, source: str) -> bool:
    """Return whether ``source`` has been ingested into ``lake``, either as a full load or in batches."""
    return lake.has(f"ingested_{source}") or lake.is_batched(f"ingested_{source}")


def read_staged(lake: Lake, source: str, value_schema: StructType) -> DataFrame:
    """Read all staged rows with their file name, record number and ``value_schema`` columns."""
    table = f"ingested_{source}"
    schema = StructType(
        [*CSV_RECORDS, *value_schema, StructField("outcome", StringType())]
    )
    return get_staged_rows(
        lake.read_all_batches(table, schema)
        if lake.is_batched(table)
        else lake.read(table, schema)
    )
