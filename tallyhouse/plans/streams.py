"""Streaming jobs.

Each job processes the input files that have arrived since its last run in the same ``out_dir``, at most
``files_per_batch`` per micro-batch, and returns the cumulative result. If ``every`` is set to a trigger
interval such as ``"1 minute"``, it keeps running instead. A table of CSV records is never split into
micro-batches, because one delivered file may span several of the table's data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detection import rules
from tallyhouse.plans._folders import all_complaints, open_output_lake, stored_table
from tallyhouse.plans._sql import (
    CURRENT_COMPLAINTS,
    STAGED_PAYMENTS,
    VALID_PAYMENTS,
    delivered_facts_sql,
)
from tallyhouse.sources.inputs import stream_table
from tallyhouse.streaming import complaints, deliveries, payments, runner
from tallyhouse.warehouse import views


def stream_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Stage each incoming payment file once, and keep an audit record per file."""
    file_stream = stream_table(spark, data_dir, "payment_csv", files_per_batch)
    return deliveries.stage_payment_files(
        file_stream, open_output_lake(spark, data_dir, out_dir), every
    )


STREAM_INGEST_TRANSACTIONS_SQL = f"""
WITH {STAGED_PAYMENTS}
SELECT f.file_name, first_missing IS NULL AS accepted, count(s.file_name) AS rows_staged,
       data_records - rows_staged AS rows_rejected, sum(amount) AS total_amount
FROM payment_files f LEFT JOIN staged_payments s ON s.file_name = f.file_name
GROUP BY f.file_name, first_missing, data_records
"""


def stream_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming payment file to the live warehouse once, and return ``v_monthly_volume``."""
    file_stream = stream_table(spark, data_dir, "payment_csv", files_per_batch)
    warehouse = deliveries.append_payment_files(
        file_stream, open_output_lake(spark, data_dir, out_dir), every
    )
    return views.monthly_volume(warehouse.hourly_totals())


STREAM_INTO_WAREHOUSE_SQL = f"""
SELECT (floor(((step::BIGINT - 1) // 24) / 30) + 1)::INT AS sim_month, type_name AS transaction_type,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM ({delivered_facts_sql("1")}) GROUP BY ALL
"""


def stream_load_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Validate and transform incoming payments, appending each once to the target or quarantine table."""
    payment_stream = stream_table(spark, data_dir, "payments", files_per_batch)
    loaded, rejected = payments.load(
        payment_stream, open_output_lake(spark, data_dir, out_dir), every
    )
    return rejected.select("payment_id", "reject_reason").unionByName(
        loaded.select(
            "payment_id", "sim_day", "is_fraud", "balance_drain", "log_amount"
        ),
        allowMissingColumns=True,
    )


STREAM_LOAD_TRANSACTIONS_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT p.payment_id,
       CASE WHEN p.step::BIGINT + p.amount + p.is_fraud + p.is_flagged_fraud IS NULL
              OR p.type || p.name_orig || p.name_dest IS NULL THEN 'missing_value'
            WHEN p.amount < 0 THEN 'negative_amount' END AS reject_reason,
       sim_day, fraud AS is_fraud, drain AS balance_drain, log_amount
FROM payments p LEFT JOIN valid USING (payment_id)
"""


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly volume, amount and fraud counts per type, with no cutoff for late-arriving payments."""
    payment_stream = stream_table(spark, data_dir, "payments", files_per_batch)
    return payments.maintain_hourly_totals(
        payment_stream, open_output_lake(spark, data_dir, out_dir), every
    )


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT step, type AS type_name, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (fraud) AS fraud_count
FROM valid GROUP BY ALL
"""


def stream_distinct_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the payment stream so that redelivered payments are stored only once."""
    payment_stream = stream_table(spark, data_dir, "payments", files_per_batch)
    return payments.deduplicate_payments(
        payment_stream, open_output_lake(spark, data_dir, out_dir), every
    )


STREAM_DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * EXCLUDE (payment_id) FROM payments"


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
    payments_dir: str | None = None,
) -> DataFrame:
    """Alert on incoming payments that trigger at least two rules, using thresholds fitted on the stored warehouse."""
    facts, types = (
        stored_table(spark, data_dir, table_name) for table_name in ("facts", "types")
    )
    payment_stream = stream_table(
        spark, payments_dir or data_dir, "payments", files_per_batch
    )
    alerts = payments.detect_rule_alerts(
        payment_stream, rules.fit_thresholds_from_facts(facts, types)
    )
    return runner.append_to_table(
        alerts, open_output_lake(spark, data_dir, out_dir), "rule_alerts", every
    )


STREAM_RULE_ALERTS_SQL = """
WITH history AS (FROM wh_facts WHERE amount >= 0),
limits AS (
    SELECT type_name AS type, avg(amount) + 3 * stddev_samp(amount) AS amount_limit
    FROM history JOIN (SELECT DISTINCT * FROM wh_types) ON transaction_type_id = id
    GROUP BY type_name HAVING min(amount) < max(amount)
),
flagged AS (
    SELECT payment_id, coalesce(new_balance_org = 0 AND amount > median_amount, false) AS r01,
           coalesce(amount > amount_limit, false) AS r02,
           coalesce(new_balance_org = 0 AND abs(old_balance_org - amount) <= 1, false) AS r05,
           r01::INT + r02::INT + r05::INT AS flag_count
    FROM payments LEFT JOIN limits USING (type), (SELECT median(amount) AS median_amount FROM history)
)
SELECT * FROM flagged WHERE flag_count >= 2
"""


def stream_probe_then_drain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Alert on a small test purchase immediately followed by a large outflow from the same account."""
    lake = open_output_lake(spark, data_dir, out_dir)
    payment_stream = stream_table(spark, data_dir, "payments", files_per_batch)
    alerts = payments.detect_probe_then_drain(
        payment_stream, runner.get_state_partition_count(lake, "probe_alerts")
    )
    return runner.append_to_table(alerts, lake, "probe_alerts", every)


STREAM_PROBE_THEN_DRAIN_SQL = """
SELECT payment_id, name_orig, step, amount
FROM payments outflow
WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > 100000
  AND EXISTS (FROM payments probe
              WHERE probe.type = 'PAYMENT' AND probe.amount > 0 AND probe.amount < 10
                AND probe.name_orig = outflow.name_orig AND outflow.step - probe.step IN (0, 1))
"""


def stream_complaint_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Maintain complaint counts by product, month and resolution as updates arrive.

    Files that arrive during the run are also processed; the job returns once no new files are found.
    """
    existing_complaints = all_complaints(spark, data_dir)
    updates = stream_table(spark, data_dir, "complaint_updates", files_per_batch)
    return complaints.maintain_complaint_counts(
        existing_complaints, updates, open_output_lake(spark, data_dir, out_dir), every
    )


STREAM_COMPLAINT_COUNTS_SQL = f"""
WITH {CURRENT_COMPLAINTS}
SELECT product, date_trunc('month', date_received)::DATE AS month, resolution, count(*) AS complaint_count
FROM current_complaints GROUP BY ALL
"""
