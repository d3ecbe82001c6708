"""Ingest all three sources in one run and write an audit row for each."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import IngestionError
from tallyhouse.functions.reshape import create_literal_df
from tallyhouse.ingest.complaints import stage_complaints
from tallyhouse.ingest.deliveries import failing_as_ingest
from tallyhouse.ingest.indicators import stage_indicators
from tallyhouse.ingest.payments import stage_payments
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import read_delivery, read_table
from tallyhouse.sources.lake import Lake

logger = logging.getLogger(__name__)

SOURCES = {
    "transactions": ("payment_csv", read_delivery, stage_payments),
    "complaints": ("complaint_csv", read_delivery, stage_complaints),
    "macro": ("macro_observations", read_table, stage_indicators),
}


def ingest_sources(
    data_dir: str, lake: Lake, stop_on_failure: bool = False
) -> DataFrame:
    """Stage every source in ``data_dir`` and write the ``ingest_audit`` table.

    By default, sources run concurrently, and rejected files, empty series and unreadable
    sources are logged and counted. With ``stop_on_failure``, sources run sequentially and the
    first failure raises :class:`IngestionError`.
    """

    def ingest_source(source: str) -> tuple[int, int, int]:
        table, read, stage = SOURCES[source]
        try:
            with failing_as_ingest(source):
                result = stage(read(lake.spark, data_dir, table), lake, stop_on_failure)
        except IngestionError as error:
            if stop_on_failure:
                raise
            logger.error(error)
            return 1, 0, 0
        return result.failed_inputs, result.rows_read, result.rows_kept

    if stop_on_failure:
        source_counts = [ingest_source(source) for source in SOURCES]
    else:
        source_counts = run_concurrently(
            lake.spark, *(partial(ingest_source, source) for source in SOURCES)
        )
    audit_rows = [
        (
            source,
            "failed" if counts[0] else "ok",
            *(F.lit(count).cast("long") for count in counts),
        )
        for source, counts in zip(SOURCES, source_counts, strict=True)
    ]
    columns = ["source", "status", "failed_inputs", "rows_read", "rows_kept"]
    return lake.replace(
        "ingest_audit", create_literal_df(lake.spark, columns, audit_rows)
    )
