"""Resolve the input tables and output directories of jobs.

An input directory either contains the input tables directly or is the output directory of an upstream
ingest, load, append or upsert job. This allows jobs to be chained through their directories.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.volumes import select_measures
from tallyhouse.errors import OutputError
from tallyhouse.ingest.complaints import read_staged_complaints
from tallyhouse.ingest.deliveries import is_staged
from tallyhouse.ingest.payments import read_staged_files, read_staged_payments
from tallyhouse.ingest.register import REGISTRY_TABLE, read_registry
from tallyhouse.operators.ordering import sorted_summary
from tallyhouse.schemas import COMPLAINTS, PAYMENTS, FACTS_WITH_PAYMENT_ID
from tallyhouse.sources import files
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.complaints import (
    MERGED_TABLE,
    filter_by_products,
    conform,
    read_merged,
)
from tallyhouse.warehouse.star import Star
from tallyhouse.warehouse.stored import Warehouse
from tallyhouse.warehouse.transform import prepare_for_analysis


def open_output_lake(spark: SparkSession, data_dir: str, out_dir: str | None) -> Lake:
    """Open a job's output directory, which must differ from the input directory to avoid overwriting its tables."""
    if out_dir and files.is_same_path(spark, data_dir, out_dir):
        raise OutputError(
            f"The output folder must differ from the input folder {data_dir}"
        )
    return Lake.at(spark, out_dir)


def sort_and_maybe_write_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    report_name: str,
    summary: DataFrame,
    order: list[str],
) -> DataFrame:
    """Return ``summary`` sorted by ``order``, and also write it as a report if ``out_dir`` is set."""
    if out_dir:
        summary = open_output_lake(spark, data_dir, out_dir).write_report(
            report_name, summary, order
        )
    return sorted_summary(summary, *order)


def staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged payments, valid or not. Prefer ingest output, then the ``payments`` table, then a warehouse."""
    lake = Lake(spark, data_dir)
    if has_current_ingest(lake):
        return read_staged_payments(lake).select(*PAYMENTS.names)
    if not files.exists(spark, lake.path("payments")) and Warehouse.exists(lake):
        return Warehouse.open(lake).staged_payments()
    return read_table(spark, data_dir, "payments")


def has_current_ingest(lake: Lake) -> bool:
    """Return whether the lake has ingested payments and no warehouse that has since been extended with more."""
    return is_staged(lake, "payments") and not (
        (warehouse := Warehouse.live(lake)) and warehouse.version.is_extended
    )


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the registry entries for the source files of :func:`staged_payments`, or None if not loaded from files."""
    lake = Lake(spark, data_dir)
    return (
        read_staged_files(lake)
        if has_current_ingest(lake)
        else file_register(spark, data_dir)
    )


def file_register(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the source file registry for :func:`stored_star`, or None if it was not loaded from files."""
    lake = Lake(spark, data_dir)
    if Warehouse.exists(lake):
        return Warehouse.open(lake).file_register()
    return read_registry(lake) if lake.is_batched(REGISTRY_TABLE) else None


def valid_payments(
    spark: SparkSession, data_dir: str, with_names: bool = False
) -> DataFrame:
    """Read valid payments, prepared for analysis. A warehouse returns account IDs unless ``with_names`` is set."""
    lake = Lake(spark, data_dir)
    if Warehouse.exists(lake):
        return Warehouse.open(lake).payments(with_names)
    return prepare_for_analysis(staged_payments(spark, data_dir))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid payment totals by step and type from a warehouse, falling back to one row per payment."""
    lake = Lake(spark, data_dir)
    if Warehouse.exists(lake):
        return Warehouse.open(lake).hourly_totals()
    return select_measures(prepare_for_analysis(staged_payments(spark, data_dir)))


def volume_series(
    spark: SparkSession, data_dir: str, build_series: Callable, *order: str
) -> DataFrame:
    """Apply ``build_series`` to :func:`payment_totals` and sort by ``order``. Runs in one stage on warehouse totals."""
    summary = build_series(payment_totals(spark, data_dir))
    return (
        summary.orderBy(*order)
        if Warehouse.exists(Lake(spark, data_dir))
        else sorted_summary(summary, *order)
    )


def all_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed complaints for all available products, preferring the warehouse over other sources."""
    lake = Lake(spark, data_dir)
    if (
        Warehouse.exists(lake)
        and "complaints" in (warehouse := Warehouse.open(lake)).version.schemas
    ):
        return warehouse.table("complaints")
    if lake.is_batched(MERGED_TABLE):
        return read_merged(lake).select(*COMPLAINTS.names)
    if lake.has("ingested_complaints") and not lake.has("complaints"):
        return conform(read_staged_complaints(lake))[0]
    return read_table(spark, data_dir, "complaints")


def in_scope_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complaints about payment accounts and credit cards."""
    return filter_by_products(all_complaints(spark, data_dir))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations for all macroeconomic indicator series."""
    return read_table(spark, data_dir, "macro_observations")


def stored_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of :func:`stored_star`, such as ``accounts``. The other tables need not exist."""
    lake = Lake(spark, data_dir)
    if Warehouse.exists(lake):
        return getattr(Warehouse.open(lake).star, table_name)
    return read_table(spark, data_dir, f"wh_{table_name}")


def stored_star(
    spark: SparkSession, data_dir: str, with_payment_ids: bool = False
) -> Star:
    """Read the star schema from a loaded warehouse, falling back to the unvalidated ``wh_*`` tables."""
    lake = Lake(spark, data_dir)
    if Warehouse.exists(lake):
        return Warehouse.open(lake).star
    facts = read_table(
        spark, data_dir, "wh_facts", FACTS_WITH_PAYMENT_ID if with_payment_ids else None
    )
    return Star(
        facts,
        *(
            read_table(spark, data_dir, name)
            for name in ("wh_types", "wh_accounts", "wh_steps")
        ),
    )
