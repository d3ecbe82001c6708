"""Data quality jobs for a stored warehouse. Violations are reported, and only fail a job if ``enforce`` is set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.materialize import checkpoint
from tallyhouse.plans._folders import (
    all_complaints,
    observations,
    open_output_lake,
    staged_payments,
    stored_star,
)
from tallyhouse.plans.warehouse import STAR_JOIN_SQL
from tallyhouse.warehouse import quality

_CHECKED_FACTS = """checked AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) > 1 AS duplicate_ids,
           is_fraud IS NULL AS null_is_fraud,
           NOT EXISTS (FROM wh_types WHERE id = transaction_type_id) AS fk_transaction_type_id,
           NOT EXISTS (FROM wh_accounts WHERE id = sender_account_id) AS fk_sender_account_id,
           NOT EXISTS (FROM wh_accounts WHERE id = receiver_account_id) AS fk_receiver_account_id,
           NOT EXISTS (FROM wh_steps WHERE wh_steps.step = wh_facts.step) AS fk_step,
           amount < 0 AS negative_amounts
    FROM wh_facts
)"""


def quality_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Check the facts for duplicate IDs, null labels, orphan keys and negative amounts, and flag the first failure."""
    report = quality.build_gate_report(stored_star(spark, data_dir))
    if enforce:
        report = checkpoint(report)
        quality.enforce_gate(report)
    return report


QUALITY_GATE_SQL = f"""
WITH {_CHECKED_FACTS},
report(check_no, check_name, violations) AS (
    SELECT 1, 'duplicate_ids', count(*) FROM (SELECT DISTINCT transaction_id FROM checked WHERE duplicate_ids)
    UNION ALL SELECT 2, 'null_is_fraud', count(*) FROM checked WHERE null_is_fraud
    UNION ALL SELECT 3, 'fk_transaction_type_id', count(*) FROM checked WHERE fk_transaction_type_id
    UNION ALL SELECT 4, 'fk_sender_account_id', count(*) FROM checked WHERE fk_sender_account_id
    UNION ALL SELECT 5, 'fk_receiver_account_id', count(*) FROM checked WHERE fk_receiver_account_id
    UNION ALL SELECT 6, 'fk_step', count(*) FROM checked WHERE fk_step
    UNION ALL SELECT 7, 'negative_amounts', count(*) FROM checked WHERE negative_amounts
)
SELECT *, violations > 0 AND sum(violations) OVER (ORDER BY check_no) = violations AS stops_run FROM report
"""


def dq_offending_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the facts into valid and quarantined rows, and return the quarantined rows with their failed checks."""
    quarantined = quality.quarantine_invalid_facts(
        stored_star(spark, data_dir), open_output_lake(spark, data_dir, out_dir)
    )
    return quarantined.select(
        "transaction_id",
        "step",
        "amount",
        "sender_account_id",
        "receiver_account_id",
        "reasons",
    )


DQ_OFFENDING_ROWS_SQL = f"""
WITH {_CHECKED_FACTS}
SELECT transaction_id, step, amount, sender_account_id, receiver_account_id,
       concat_ws(',', if(duplicate_ids, 'duplicate_ids', NULL), if(null_is_fraud, 'null_is_fraud', NULL),
                 if(fk_transaction_type_id, 'fk_transaction_type_id', NULL),
                 if(fk_sender_account_id, 'fk_sender_account_id', NULL),
                 if(fk_receiver_account_id, 'fk_receiver_account_id', NULL),
                 if(fk_step, 'fk_step', NULL), if(negative_amounts, 'negative_amounts', NULL)) AS reasons
FROM checked WHERE reasons <> ''
"""


def dq_table_constraints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Count the violations of each not-null, unique and foreign key constraint.

    With ``enforce``, the tables are written to ``out_dir``, but only if they satisfy all constraints.
    """
    tables = {
        f"wh_{name}": df for name, df in vars(stored_star(spark, data_dir)).items()
    }
    tables["complaints"] = all_complaints(spark, data_dir)
    report = quality.build_constraint_report(tables)
    if enforce:
        report = checkpoint(report)
        quality.write_if_valid(
            tables, report, open_output_lake(spark, data_dir, out_dir)
        )
    return report


DQ_TABLE_CONSTRAINTS_SQL = """
WITH cells(table_name, column_name, value) AS (
    SELECT 'wh_types', unnest(['id', 'type_name']), unnest([id::VARCHAR, type_name]) FROM wh_types
    UNION ALL SELECT 'wh_accounts', unnest(['id', 'name']), unnest([id::VARCHAR, name]) FROM wh_accounts
    UNION ALL SELECT 'wh_steps', 'step', step::VARCHAR FROM wh_steps
    UNION ALL SELECT 'complaints', 'complaint_id', complaint_id::VARCHAR FROM complaints
    UNION ALL
    SELECT 'wh_facts',
           unnest(['transaction_id', 'step', 'transaction_type_id', 'amount', 'sender_account_id',
                   'receiver_account_id', 'is_fraud', 'is_flagged_fraud']),
           unnest([transaction_id::VARCHAR, step::VARCHAR, transaction_type_id::VARCHAR, amount::VARCHAR,
                   sender_account_id::VARCHAR, receiver_account_id::VARCHAR, is_fraud::VARCHAR,
                   is_flagged_fraud::VARCHAR])
    FROM wh_facts
),
declared(table_name, column_name, rules, parent) AS (VALUES
    ('wh_types', 'id', ['not_null', 'unique'], NULL),
    ('wh_types', 'type_name', ['not_null', 'unique'], NULL),
    ('wh_accounts', 'id', ['not_null', 'unique'], NULL),
    ('wh_accounts', 'name', ['not_null', 'unique'], NULL),
    ('wh_steps', 'step', ['not_null', 'unique'], NULL),
    ('complaints', 'complaint_id', ['not_null', 'unique'], NULL),
    ('wh_facts', 'transaction_id', ['not_null', 'unique'], NULL),
    ('wh_facts', 'step', ['not_null', 'foreign_key'], 'wh_steps'),
    ('wh_facts', 'transaction_type_id', ['not_null', 'foreign_key'], 'wh_types'),
    ('wh_facts', 'sender_account_id', ['not_null', 'foreign_key'], 'wh_accounts'),
    ('wh_facts', 'receiver_account_id', ['not_null', 'foreign_key'], 'wh_accounts'),
    ('wh_facts', 'amount', ['not_null'], NULL),
    ('wh_facts', 'is_fraud', ['not_null'], NULL),
    ('wh_facts', 'is_flagged_fraud', ['not_null'], NULL)
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
keys AS (SELECT table_name AS parent, value, true AS known FROM counted WHERE column_name IN ('id', 'step'))
SELECT table_name, column_name, rule_name,
       coalesce(sum(CASE WHEN rule_name = 'not_null' AND value IS NULL THEN n
                         WHEN rule_name = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
                         WHEN rule_name = 'foreign_key' AND value IS NOT NULL AND known IS NULL THEN n END),
                0)::BIGINT AS violations
FROM (SELECT *, unnest(rules) AS rule_name FROM declared)
LEFT JOIN counted USING (table_name, column_name)
LEFT JOIN keys USING (parent, value)
GROUP BY table_name, column_name, rule_name
"""


def dq_row_reconciliation(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Compare the row counts before and after the fact load, the star join and the indicator join."""
    payments = staged_payments(spark, data_dir)
    report = quality.build_reconciliation_report(
        payments, stored_star(spark, data_dir), observations(spark, data_dir)
    )
    if enforce:
        report = checkpoint(report)
        quality.enforce_reconciliation(report)
    return report


DQ_ROW_RECONCILIATION_SQL = f"""
WITH months AS (
    SELECT (DATE '2019-01-01' + to_months((row_number() OVER () - 1)::INT))::DATE AS month
    FROM (SELECT DISTINCT (step::BIGINT - 1) // 24 FROM payments WHERE step IS NOT NULL)
),
counts(stage, source_rows, output_rows) AS (
    SELECT 'fact_load', count(*), count(type || name_orig || name_dest) FROM payments
    UNION ALL SELECT 'star_join', (SELECT count(*) FROM wh_facts), count(*) FROM ({STAR_JOIN_SQL})
    UNION ALL
    SELECT 'macro_join', (SELECT count(*) FROM months), count(*)
    FROM months
    JOIN macro_observations cpi ON cpi.obs_date = month AND cpi.series_id = 'CPIAUCSL'
    JOIN macro_observations unrate ON unrate.obs_date = month AND unrate.series_id = 'UNRATE'
)
SELECT *, source_rows = output_rows AS counts_match FROM counts
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals by week and type over the facts joined to all dimensions, for comparing loads."""
    return quality.compute_control_totals(stored_star(spark, data_dir))


CONTROL_TOTALS_SQL = f"""
SELECT (step - 1) // 168 + 1 AS sim_week, type_name, count(*) AS transaction_count,
       count(DISTINCT transaction_id) AS distinct_ids, count(DISTINCT sender_name) AS senders,
       count(DISTINCT receiver_name) AS receivers, sum(amount) AS total_amount
FROM ({STAR_JOIN_SQL}) GROUP BY ALL
"""
