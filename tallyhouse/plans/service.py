"""Jobs that load a warehouse and then run maintenance on it. See :mod:`maintenance` for the individual steps."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import ingest, maintenance, warehouse
from tallyhouse.plans._folders import open_output_lake, staged_files, staged_payments
from tallyhouse.plans._sql import (
    CURRENT_COMPLAINTS,
    IS_IN_SCOPE_PRODUCT,
    IS_VALID,
    IN_SCOPE_COMPLAINTS,
    NUMBERED_FACTS,
    STAGED_PAYMENTS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import live_complaints, load, sql_catalog, star, views
from tallyhouse.warehouse.stored import COMPLAINTS_TABLE, FACTS_TABLE, Warehouse

# The column summed as a control total to verify the contents of each table or view.
_CONTROL_COLUMNS = {
    FACTS_TABLE: "amount",
    "v_monthly_volume": "total_amount",
    "v_fraud_by_type": "fraud_count",
    "v_monthly_complaints": "complaint_count",
    "v_balance_anomalies": "amount",
}


def backfill_warehouse_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: int = 8,
    last_day: int = 14,
) -> DataFrame:
    """Load the staged payments if needed, then backfill a range of days from the delivered files."""
    lake = open_output_lake(spark, data_dir, out_dir)
    if not Warehouse.live(lake):
        load.load(
            lake,
            staged_payments(spark, data_dir),
            file_register=staged_files(spark, data_dir),
        )
    maintenance.restate_days(spark, data_dir, lake.root, first_day, last_day)
    return star.join_dimensions(Warehouse.open(lake).star).select(
        *(
            "transaction_id",
            "step",
            "type_name",
            "amount",
            "sender_name",
            "receiver_name",
            "is_fraud",
        ),
        F.col("sim_day").between(first_day, last_day).alias("is_restated"),
    )


BACKFILL_WAREHOUSE_DAYS_SQL = f"""
WITH {STAGED_PAYMENTS}, {NUMBERED_FACTS},
replacements AS (
    SELECT (SELECT coalesce(max(transaction_id), 0) FROM facts) + row_number() OVER (ORDER BY file_name, record_no)
               AS transaction_id, *, true AS is_restated
    FROM staged_payments WHERE {IS_VALID} AND (step::BIGINT - 1) // 24 + 1 BETWEEN 8 AND 14
),
untouched AS (SELECT *, false AS is_restated FROM facts WHERE (step::BIGINT - 1) // 24 + 1 NOT BETWEEN 8 AND 14)
SELECT transaction_id, step, type AS type_name, amount, name_orig AS sender_name, name_dest AS receiver_name,
       is_fraud <> 0 AS is_fraud, is_restated
FROM (FROM untouched UNION ALL BY NAME FROM replacements)
"""


def _ensure_lake_loaded(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Lake:
    lake = open_output_lake(spark, data_dir, out_dir)
    if not Warehouse.live(lake):
        warehouse.load_warehouse(spark, data_dir, lake.root)
    return lake


def append_live_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged tables if needed, then append the delivered complaint files and return all complaints."""
    lake = _ensure_lake_loaded(spark, data_dir, out_dir)
    maintenance.append_complaints(spark, data_dir, lake.root)
    return Warehouse.open(lake).table(COMPLAINTS_TABLE)


APPEND_LIVE_COMPLAINTS_SQL = f"""
WITH {IN_SCOPE_COMPLAINTS}, delivered AS ({warehouse.LOAD_COMPLAINTS_SQL})
FROM kept UNION ALL FROM delivered ANTI JOIN kept USING (complaint_id)
"""


def update_live_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged tables if needed, then apply the complaint updates and return all complaints."""
    lake = _ensure_lake_loaded(spark, data_dir, out_dir)
    maintenance.update_complaints(spark, data_dir, lake.root)
    return live_complaints.read_versioned_complaints(Warehouse.open(lake))


UPDATE_LIVE_COMPLAINTS_SQL = f"""
WITH {CURRENT_COMPLAINTS}
SELECT * EXCLUDE (update_id), update_id FROM current_complaints WHERE {IS_IN_SCOPE_PRODUCT}
"""


def catalog_live_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the delivered files, register the warehouse in the catalog, then reload it from the staged tables.

    After each load, a new session computes control totals for every table and view using only its catalog name.
    The default namespace is derived from a hash of the output path.
    """
    lake = open_output_lake(spark, data_dir, out_dir)
    namespace = (
        namespace or f"tallyhouse_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"
    )
    staging_dir = open_output_lake(spark, data_dir, f"{lake.root}/staging").root
    run_concurrently(
        spark,
        lambda: ingest.ingest_transactions(spark, data_dir, staging_dir),
        lambda: warehouse.load_complaints(spark, data_dir, staging_dir),
    )
    warehouse.load_warehouse(spark, staging_dir, lake.root, allow_empty=True)
    sql_catalog.register(Warehouse.open(lake), namespace)
    initial_totals = lake.replace(
        "catalog_totals_1", _control_totals(spark.newSession(), namespace, 1)
    )
    warehouse.load_warehouse(spark, data_dir, lake.root, allow_empty=True)
    return initial_totals.union(
        lake.replace(
            "catalog_totals_2", _control_totals(spark.newSession(), namespace, 2)
        )
    )


def _control_totals(spark: SparkSession, namespace: str, load_no: int) -> DataFrame:
    object_kinds = dict.fromkeys(sql_catalog.TABLES, "table") | dict.fromkeys(
        views.VIEW_DEFINITIONS, "view"
    )
    queries = (
        f"""SELECT {load_no} AS load_no, '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count,
            double(sum({_CONTROL_COLUMNS.get(name, "NULL")})) AS control_total FROM `{namespace}`.{name}"""
        for name, kind in object_kinds.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


CATALOG_LIVE_WAREHOUSE_SQL = f"""
WITH {STAGED_PAYMENTS}, {IN_SCOPE_COMPLAINTS},
facts AS (
    FROM (SELECT 1 AS load_no, * FROM staged_payments UNION ALL BY NAME SELECT 2 AS load_no, * FROM payments)
    WHERE {IS_VALID}
),
loaded AS (SELECT 1 AS load_no, * FROM ({warehouse.LOAD_COMPLAINTS_SQL}) UNION ALL SELECT 2, * FROM kept),
contents(load_no, object_name, control) AS (
    SELECT load_no, 'fact_transactions', amount FROM facts
    UNION ALL SELECT load_no, 'dim_transaction_type', NULL FROM facts GROUP BY load_no, type
    UNION ALL SELECT load_no, 'dim_account', NULL
        FROM (SELECT load_no, name_orig FROM facts UNION SELECT load_no, name_dest FROM facts)
    UNION ALL SELECT load_no, 'dim_time', NULL FROM facts GROUP BY load_no, step
    UNION ALL SELECT load_no, 'complaints', NULL FROM loaded
    UNION ALL SELECT load_no, 'v_monthly_volume', sum(amount)
        FROM facts GROUP BY load_no, type, floor(((step::BIGINT - 1) // 24) / 30)
    UNION ALL SELECT load_no, 'v_fraud_by_type', count(*) FILTER (is_fraud <> 0) FROM facts GROUP BY load_no, type
    UNION ALL SELECT load_no, 'v_monthly_complaints', count(*)
        FROM loaded GROUP BY load_no, product, date_trunc('month', date_received)
    UNION ALL SELECT load_no, 'v_balance_anomalies', amount
        FROM facts WHERE is_fraud = 0 AND abs((old_balance_org - new_balance_org) - amount) > 0.1
),
objects AS (SELECT unnest({[*sql_catalog.TABLES, *views.VIEW_DEFINITIONS]}) AS object_name),
expected AS (SELECT unnest([1, 2]) AS load_no, object_name FROM objects)
SELECT load_no, object_name, if(starts_with(object_name, 'v_'), 'view', 'table') AS object_kind,
       count(contents.load_no) AS row_count, sum(control) AS control_total
FROM expected LEFT JOIN contents USING (load_no, object_name) GROUP BY load_no, object_name
"""
