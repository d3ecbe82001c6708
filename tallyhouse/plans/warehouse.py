"""Jobs that build, incrementally load and query the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import OutputError
from tallyhouse.functions import ledger
from tallyhouse.ingest.complaints import stage_complaints
from tallyhouse.ingest.deliveries import failing_as_ingest
from tallyhouse.operators.blocks import replicate_to_blocks
from tallyhouse.operators.constraints import require_same_row_count
from tallyhouse.operators.ordering import assign_blocks
from tallyhouse.plans._folders import (
    all_complaints,
    file_register,
    has_current_ingest,
    in_scope_complaints,
    open_output_lake,
    payment_totals,
    staged_files,
    staged_payments,
    stored_star,
    stored_table,
    valid_payments,
)
from tallyhouse.plans._sql import (
    CURRENT_COMPLAINTS,
    IN_SCOPE_COMPLAINTS,
    STAGED_COMPLAINTS,
    VALID_PAYMENTS,
    delivered_facts_sql,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.inputs import read_delivery, read_table
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import complaints, incremental, load, star, views
from tallyhouse.warehouse.stored import Warehouse
from tallyhouse.warehouse.transform import transform


def _valid_staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_payments(spark, data_dir).filter(ledger.is_valid())


def transform_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign sequential IDs to all staged payments in feed order and add boolean labels, balance drain and log amount."""
    lake = open_output_lake(spark, data_dir, out_dir)
    return lake.replace(
        "transformed_payments", transform(staged_payments(spark, data_dir))
    )


TRANSFORM_TRANSACTIONS_SQL = """
SELECT row_number() OVER (ORDER BY payment_id) AS transaction_id,
       * REPLACE (is_fraud <> 0 AS is_fraud, is_flagged_fraud <> 0 AS is_flagged_fraud),
       (old_balance_org - new_balance_org) - amount AS balance_drain,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
FROM payments
"""


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: day, week and hour of every step with a valid payment."""
    return star.build_time_dimension(_valid_staged_payments(spark, data_dir))


DIM_TIME_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT DISTINCT step, sim_day, (step - 1) // 168 + 1 AS sim_week, (step - 1) % 24 AS hour_of_day FROM valid
"""


def dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction type dimension from valid payments, with surrogate keys in name order."""
    return star.build_type_dimension(_valid_staged_payments(spark, data_dir)).frame


DIM_TRANSACTION_TYPE_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT (row_number() OVER (ORDER BY type))::INT AS id, type AS type_name FROM valid GROUP BY type
"""


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from the senders and receivers of valid payments, with surrogate keys in name order."""
    return star.build_account_dimension(_valid_staged_payments(spark, data_dir)).frame


DIM_ACCOUNT_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT row_number() OVER (ORDER BY name) AS id, name
FROM (SELECT name_orig AS name FROM valid UNION SELECT name_dest FROM valid)
"""


def fact_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build only the fact table, and fail if its row count differs from the number of valid payments."""
    payments_df, blocks = assign_blocks(staged_payments(spark, data_dir), "payment_id")
    valid_df = payments_df.filter(ledger.is_valid())
    transformed_df, type_dim, account_dim, valid_count = run_concurrently(
        spark,
        lambda: transform(payments_df, blocks),
        lambda: star.build_type_dimension(valid_df),
        lambda: replicate_to_blocks(
            star.build_account_dimension(valid_df, blocks), blocks
        ),
        valid_df.count,
    )
    sorted_df = load.build_facts(
        transformed_df, type_dim, account_dim
    ).sortWithinPartitions("step")
    facts_df = open_output_lake(spark, data_dir, out_dir).replace(
        load.FACTS_TABLE, sorted_df
    )
    require_same_row_count("The fact load", valid_count, facts_df.count())
    return facts_df.drop("payment_id")


FACT_TRANSACTIONS_SQL = f"""
WITH {VALID_PAYMENTS}, types AS ({DIM_TRANSACTION_TYPE_SQL}), accounts AS ({DIM_ACCOUNT_SQL}),
positions AS (SELECT payment_id, row_number() OVER (ORDER BY payment_id) AS transaction_id FROM payments)
SELECT transaction_id, step, types.id AS transaction_type_id, amount, log_amount, drain AS balance_drain,
       sender.id AS sender_account_id, receiver.id AS receiver_account_id,
       fraud AS is_fraud, is_flagged_fraud <> 0 AS is_flagged_fraud,
       old_balance_org AS old_balance_sender, new_balance_org AS new_balance_sender,
       old_balance_dest AS old_balance_receiver, new_balance_dest AS new_balance_receiver
FROM valid
JOIN positions USING (payment_id)
JOIN types ON type = type_name
JOIN accounts sender ON name_orig = sender.name
JOIN accounts receiver ON name_dest = receiver.name
"""


def load_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered complaint files into the typed table, quarantining malformed and conflicting records."""
    lake = open_output_lake(spark, data_dir, out_dir)
    with failing_as_ingest("complaints"):
        staged_df = stage_complaints(
            read_delivery(spark, data_dir, "complaint_csv"), lake
        ).staged
    typed_df, rejected_df = complaints.conform(staged_df)
    loaded_df, _ = run_concurrently(
        spark,
        lambda: lake.replace(load.COMPLAINTS_TABLE, typed_df),
        lambda: lake.replace("rejected_complaints", rejected_df),
    )
    return loaded_df


LOAD_COMPLAINTS_SQL = f"""
WITH {STAGED_COMPLAINTS},
typed AS (
    SELECT DISTINCT * REPLACE (TRY_CAST(complaint_id AS BIGINT) AS complaint_id,
                               TRY_CAST(date_received AS DATE) AS date_received)
    FROM staged_complaints s
    WHERE regexp_full_match(s.complaint_id, ' *[+-]?[0-9]+ *') AND TRY_CAST(s.complaint_id AS BIGINT) IS NOT NULL
      AND (s.date_received IS NULL
           OR (s.date_received >= '0001' AND TRY_CAST(s.date_received AS DATE)::VARCHAR = s.date_received))
)
SELECT * FROM typed QUALIFY count(*) OVER (PARTITION BY complaint_id) = 1
"""


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Run a full warehouse load from staged payments and complaints, and return each table's row count."""
    lake = open_output_lake(spark, data_dir, out_dir)
    payments_df = staged_payments(spark, data_dir)
    complaints_df = complaints.deduplicate_complaints(
        in_scope_complaints(spark, data_dir)
    )
    return load.load(
        lake,
        payments_df,
        complaints_df,
        reload,
        allow_empty or None,
        staged_files(spark, data_dir),
    ).row_counts()


LOAD_WAREHOUSE_SQL = f"""
WITH {VALID_PAYMENTS}, {IN_SCOPE_COMPLAINTS}
SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM valid
UNION ALL SELECT 'rejected_transactions', count(*) FROM payments ANTI JOIN valid USING (payment_id)
UNION ALL SELECT 'dim_transaction_type', count(DISTINCT type) FROM valid
UNION ALL SELECT 'dim_account', count(*) FROM (SELECT name_orig FROM valid UNION SELECT name_dest FROM valid)
UNION ALL SELECT 'dim_time', count(DISTINCT step) FROM valid
UNION ALL SELECT 'complaints', count(*) FROM kept
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored facts to their dimensions to add day, type, sender and receiver."""
    return star.join_dimensions(stored_star(spark, data_dir)).select(
        "transaction_id",
        "step",
        "sim_day",
        "type_name",
        "sender_name",
        "receiver_name",
        "amount",
        "is_fraud",
    )


STAR_JOIN_SQL = """
SELECT transaction_id, step, (step - 1) // 24 + 1 AS sim_day, type_name, sender.name AS sender_name,
       receiver.name AS receiver_name, amount, is_fraud
FROM wh_facts
JOIN wh_steps USING (step)
JOIN wh_types ON transaction_type_id = wh_types.id
JOIN wh_accounts sender ON sender_account_id = sender.id
JOIN wh_accounts receiver ON receiver_account_id = receiver.id
"""


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``v_monthly_volume``: payment count and total amount per 30-day month and type."""
    return views.publish(
        "v_monthly_volume", views.monthly_volume(payment_totals(spark, data_dir))
    )


MONTHLY_VOLUME_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT (floor((sim_day - 1) / 30) + 1)::INT AS sim_month, type AS transaction_type,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM valid GROUP BY ALL
"""


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``v_fraud_by_type``: fraud count and fraud rate (as a fraction) per type."""
    return views.publish(
        "v_fraud_by_type", views.fraud_by_type(payment_totals(spark, data_dir))
    )


FRAUD_BY_TYPE_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT type AS transaction_type, count(*) FILTER (fraud) AS fraud_count, count(*) AS total_count,
       avg(fraud::INT) AS fraud_rate
FROM valid GROUP BY type
"""


def complaints_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve ``v_monthly_complaints``: complaints per product, year and month."""
    return views.publish(
        "v_monthly_complaints",
        views.monthly_complaints(in_scope_complaints(spark, data_dir)),
    )


COMPLAINTS_BY_YEAR_MONTH_SQL = f"""
WITH {IN_SCOPE_COMPLAINTS}
SELECT product, year(date_received)::INT AS year, month(date_received)::INT AS month, count(*) AS complaint_count
FROM kept GROUP BY ALL
"""


def balance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``v_balance_anomalies``: non-fraud payments whose sender balance change does not match the amount."""
    return views.publish(
        "v_balance_anomalies", views.balance_anomalies(valid_payments(spark, data_dir))
    )


BALANCE_ANOMALIES_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT payment_id, step, amount, drain AS balance_drain, fraud AS is_fraud
FROM valid WHERE NOT fraud AND abs(drain) > 0.1
"""


def account_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    payments_dir: str | None = None,
) -> DataFrame:
    """Upsert accounts from new payments into a copy of the stored dimension, preserving existing surrogate keys."""
    lake = open_output_lake(spark, data_dir, out_dir)
    accounts_df = stored_table(spark, data_dir, "accounts")
    payments_df = staged_payments(spark, payments_dir or data_dir)
    return incremental.upsert_accounts(lake, accounts_df, payments_df)


ACCOUNT_DIMENSION_UPSERT_SQL = f"""
WITH {VALID_PAYMENTS},
new_names AS (
    (SELECT name_orig AS name FROM valid UNION SELECT name_dest FROM valid)
    EXCEPT SELECT name FROM wh_accounts WHERE id IS NOT NULL
)
SELECT id, name, false AS is_new FROM wh_accounts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM wh_accounts) + row_number() OVER (ORDER BY name), name, true FROM new_names
"""


def _copy_warehouse(data_dir: str, target_lake: Lake) -> Warehouse:
    """Copy an existing warehouse, or import the ``wh_*`` tables and any complaints in ``data_dir`` without validation."""
    spark = target_lake.spark
    source_lake = Lake(target_lake.spark, data_dir)
    if Warehouse.exists(source_lake):
        return load.copy(target_lake, Warehouse.open(source_lake))
    complaints_df = (
        in_scope_complaints(spark, data_dir).distinct()
        if files.exists(spark, source_lake.path("complaints"))
        else None
    )
    star_schema = stored_star(spark, data_dir, with_payment_ids=True)
    return load.import_star_schema(
        target_lake,
        star_schema,
        gate=False,
        complaints=complaints_df,
        file_register=file_register(spark, data_dir),
    )


def fact_incremental_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    payments_dir: str | None = None,
) -> DataFrame:
    """Append new payments to a copy of the stored warehouse, reusing its keys, and return the appended facts."""
    target_lake = open_output_lake(spark, data_dir, out_dir)
    source_lake = Lake(spark, payments_dir or data_dir)
    payments_df = staged_payments(spark, source_lake.root)
    warehouse = incremental.open_for_append(target_lake) or _copy_warehouse(
        data_dir, target_lake
    )
    if has_current_ingest(source_lake):
        updated_warehouse = incremental.append_ingested(
            warehouse, payments_df, staged_files(spark, source_lake.root)
        )
    else:
        updated_warehouse = incremental.append_payments(warehouse, payments_df)
    return updated_warehouse.later_facts().selectExpr(
        "transaction_id",
        "payment_id",
        "step",
        "bigint(transaction_type_id) AS transaction_type_id",
        "amount",
        "sender_account_id",
        "receiver_account_id",
        "is_fraud",
    )


FACT_INCREMENTAL_APPEND_SQL = f"""
WITH {VALID_PAYMENTS},
accounts AS (SELECT name, min(id) AS id FROM ({ACCOUNT_DIMENSION_UPSERT_SQL}) GROUP BY name),
stored_types AS (SELECT type_name AS type, min(id) AS id FROM wh_types WHERE id IS NOT NULL GROUP BY ALL),
types AS (
    FROM stored_types
    UNION ALL
    SELECT type, (SELECT coalesce(max(id), 0) FROM wh_types) + row_number() OVER (ORDER BY type)
    FROM (SELECT type FROM valid EXCEPT SELECT type FROM stored_types)
)
SELECT (SELECT coalesce(max(transaction_id), 0) FROM wh_facts) + row_number() OVER (ORDER BY payment_id)
           AS transaction_id,
       payment_id, step, types.id AS transaction_type_id, amount,
       sender.id AS sender_account_id, receiver.id AS receiver_account_id, fraud AS is_fraud
FROM valid
JOIN types USING (type)
JOIN accounts sender ON name_orig = sender.name
JOIN accounts receiver ON name_dest = receiver.name
"""


def append_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    list_facts: bool = True,
) -> DataFrame:
    """Append a delivery's new payment files to the warehouse, and return all facts with their source lineage.

    Listing the facts requires joining the entire warehouse. With ``list_facts=False``, return table row counts instead.
    """
    lake = open_output_lake(spark, data_dir, out_dir)
    with failing_as_ingest("transactions"):
        delivery = read_delivery(spark, data_dir, "payment_csv")
    updated_warehouse = incremental.append_delivery(lake, delivery, strict)
    return (
        incremental.get_delivered_facts(updated_warehouse)
        if list_facts
        else updated_warehouse.row_counts()
    )


APPEND_DELIVERY_SQL = delivered_facts_sql("1")


def complaints_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert complaint updates into a copy of the stored table, keeping the latest version of each complaint."""
    lake = open_output_lake(spark, data_dir, out_dir)
    if Warehouse.exists(lake):
        raise OutputError(
            f"The warehouse in {lake.root} would not show a copy beside it; use update_complaints"
        )
    existing_df = all_complaints(spark, data_dir)
    updates_df = read_table(spark, data_dir, "complaint_updates")
    return complaints.upsert(existing_df, updates_df, lake).drop("update_id")


COMPLAINTS_UPSERT_SQL = f"""
WITH {CURRENT_COMPLAINTS}
SELECT * EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN complaint_id IN (SELECT complaint_id FROM complaints) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM current_complaints
"""
