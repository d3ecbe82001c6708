"""Maintenance commands for a live warehouse. ``data_dir`` is the warehouse root unless a command reads a delivery."""

from __future__ import annotations

from dataclasses import astuple
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest.deliveries import failing_as_ingest
from tallyhouse.plans._folders import open_output_lake
from tallyhouse.sources.inputs import read_delivery, read_table
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import backfill, live_complaints, load, retention, sql_catalog
from tallyhouse.warehouse.history import LoadHistory
from tallyhouse.warehouse.stored import Warehouse


def sql(
    spark: SparkSession, data_dir: str, statement: str = "SHOW VIEWS", load_no: int = 0
) -> DataFrame:
    """Run one Spark SQL statement over the tables and views of the live warehouse, or of an earlier load."""
    return Warehouse.open(Lake(spark, data_dir), load_no or None).sql(statement)


def list_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each warehouse load with its status and the resulting fact row count."""
    history = LoadHistory(Lake(spark, data_dir))
    loads = history.loads()
    versions = history.versions()
    published_states = dict.fromkeys(versions, "superseded") | dict.fromkeys(
        [*versions][-1:], "live"
    )
    rows = [
        (
            load_no,
            entry.kind,
            datetime.fromtimestamp(entry.started_at, timezone.utc),
            entry.outcome or published_states.get(load_no, "unfinished"),
            versions[load_no].fact_rows if load_no in versions else None,
            entry.folder,
        )
        for load_no, entry in loads.items()
    ]
    schema = "load_no int, kind string, started_at timestamp, state string, fact_rows long, folder string"
    return spark.createDataFrame(rows, schema)


def restate_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    first_day: int,
    last_day: int,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a range of days in the warehouse at ``out_dir`` from the delivered files, and return row counts."""
    lake = open_output_lake(spark, data_dir, out_dir)
    with failing_as_ingest("transactions"):
        delivery = read_delivery(spark, data_dir, "payment_csv")
    return backfill.restate_days(
        lake, delivery, first_day, last_day, strict
    ).row_counts()


def append_complaints(
    spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False
) -> DataFrame:
    """Append new complaints from the delivered files to the warehouse at ``out_dir``, and return row counts."""
    lake = open_output_lake(spark, data_dir, out_dir)
    with failing_as_ingest("complaints"):
        delivery = read_delivery(spark, data_dir, "complaint_csv")
    return live_complaints.append_delivery(lake, delivery, strict).row_counts()


def update_complaints(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply the delivered complaint updates to the warehouse at ``out_dir``, and return row counts."""
    lake = open_output_lake(spark, data_dir, out_dir)
    return live_complaints.apply_updates(
        lake, read_table(spark, data_dir, "complaint_updates")
    ).row_counts()


def restore_load(spark: SparkSession, data_dir: str, load_no: int) -> DataFrame:
    """Roll the warehouse back to an earlier load, and return row counts."""
    return retention.restore(Lake(spark, data_dir), load_no).row_counts()


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the warehouse into a single load so that earlier appends can expire, and return row counts."""
    lake = Lake(spark, data_dir)
    return load.copy(lake, Warehouse.open(lake)).row_counts()


def expire_loads(
    spark: SparkSession,
    data_dir: str,
    keep_earlier: int = 1,
    abandoned_after_hours: float = retention.ABANDONED_AFTER_HOURS,
) -> DataFrame:
    """Expire failed loads and all but the latest superseded ones, and list the directories no longer needed.

    Directories written by the current run are deleted. Those from earlier runs are listed in ``to_remove``.
    """
    expired_loads = retention.expire(
        Lake(spark, data_dir), keep_earlier, abandoned_after_hours
    )
    schema = "load_no int, kind string, state string, removed array<string>, to_remove array<string>"
    return spark.createDataFrame(list(map(astuple, expired_loads)), schema)


def register_catalog(spark: SparkSession, data_dir: str, namespace: str) -> DataFrame:
    """Register the live tables and views in a Spark catalog namespace. Later loads keep them up to date."""
    sql_catalog.register(Warehouse.open(Lake(spark, data_dir)), namespace)
    return (
        spark.sql(f"SHOW TABLES IN `{namespace}`")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


COMMANDS = {
    command.__name__: command
    for command in (
        sql,
        list_loads,
        restate_days,
        append_complaints,
        update_complaints,
        restore_load,
        compact_warehouse,
        expire_loads,
        register_catalog,
    )
}
