"""Jobs that ingest raw files into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ingest import audit, complaints, deliveries, indicators, payments
from tallyhouse.plans._folders import observations, open_output_lake
from tallyhouse.plans._sql import STAGED_COMPLAINTS, STAGED_PAYMENTS
from tallyhouse.schemas import COMPLAINTS, PAYMENT_VALUES
from tallyhouse.sources.inputs import read_delivery


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against the required columns before loading."""

    def validate_source(
        source: str, table: str, required_columns: tuple[str, ...]
    ) -> DataFrame:
        file_report = deliveries.validate_headers(
            read_delivery(spark, data_dir, table).summaries, required_columns
        )
        return file_report.select(
            F.lit(source).alias("source"), *deliveries.FILE_REPORT_COLUMNS
        )

    return validate_source(
        "transactions", "payment_csv", payments.REQUIRED_HEADER
    ).unionByName(
        validate_source("complaints", "complaint_csv", complaints.REQUIRED_HEADER)
    )


REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH {STAGED_PAYMENTS}, {STAGED_COMPLAINTS}
SELECT source, file_name, first_missing IS NULL AS accepted, first_missing, extra_columns, data_records
FROM (SELECT 'transactions' AS source, * FROM payment_files UNION ALL SELECT 'complaints', * FROM complaint_files)
"""


def ingest_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage the raw payment files as typed rows, quarantining rejected files and malformed records."""
    lake = open_output_lake(spark, data_dir, out_dir)
    with deliveries.failing_as_ingest("transactions"):
        staged = payments.stage_payments(
            read_delivery(spark, data_dir, "payment_csv"), lake, strict
        ).staged
    return staged.select(*PAYMENT_VALUES.names)


INGEST_TRANSACTIONS_SQL = f"WITH {STAGED_PAYMENTS} SELECT * EXCLUDE (file_name, record_no) FROM staged_payments"


def ingest_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage bank account and credit card complaints, keeping the eight required columns as strings."""
    lake = open_output_lake(spark, data_dir, out_dir)
    with deliveries.failing_as_ingest("complaints"):
        staged = complaints.stage_complaints(
            read_delivery(spark, data_dir, "complaint_csv"), lake, strict
        ).staged
    return complaints.with_warehouse_names(staged).select(*COMPLAINTS.names)


INGEST_COMPLAINTS_SQL = f"WITH {STAGED_COMPLAINTS} SELECT * FROM staged_complaints"


def ingest_macro_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each of the three macro indicator series as its own CSV and read them back."""
    lake = open_output_lake(spark, data_dir, out_dir)
    with deliveries.failing_as_ingest("macro"):
        return indicators.stage_indicators(observations(spark, data_dir), lake).staged


INGEST_MACRO_SERIES_SQL = "SELECT * FROM macro_observations WHERE series_id IN ('CPIAUCSL', 'UNRATE', 'DEXUSEU')"


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Stage payments, complaints and indicators in one run, and audit each source."""
    lake = open_output_lake(spark, data_dir, out_dir)
    return audit.ingest_sources(data_dir, lake, stop_on_failure)


INGEST_ALL_SOURCES_SQL = f"""
WITH {STAGED_PAYMENTS}, {STAGED_COMPLAINTS},
counts(source, failed_inputs, rows_read, rows_kept) AS (
    SELECT 'transactions', count(first_missing), sum(data_records) FILTER (first_missing IS NULL),
           (SELECT count(*) FROM staged_payments)
    FROM payment_files
    UNION ALL
    SELECT 'complaints', count(first_missing), sum(data_records) FILTER (first_missing IS NULL),
           (SELECT count(*) FROM staged_complaints)
    FROM complaint_files
    UNION ALL
    SELECT 'macro', 3 - count(DISTINCT series_id), (SELECT count(*) FROM macro_observations), count(*)
    FROM ({INGEST_MACRO_SERIES_SQL})
)
SELECT source, if(failed_inputs = 0, 'ok', 'failed') AS status, failed_inputs,
       coalesce(rows_read, 0)::BIGINT AS rows_read, rows_kept
FROM counts
"""
