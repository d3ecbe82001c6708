"""Recovery jobs that keep a valid warehouse available when deliveries or stored tables contain bad data."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyLoadError, QualityGateError, IngestionError
from tallyhouse.functions.reshape import create_literal_df
from tallyhouse.ingest.payments import read_staged_files, stage_payments
from tallyhouse.ingest.register import REGISTRY_TABLE
from tallyhouse.plans._folders import (
    file_register,
    open_output_lake,
    staged_payments,
    stored_star,
)
from tallyhouse.plans._sql import IS_VALID, STAGED_PAYMENTS
from tallyhouse.plans.quality import QUALITY_GATE_SQL
from tallyhouse.schemas import PAYMENTS
from tallyhouse.sources.inputs import read_delivery
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import load, repair, star

logger = logging.getLogger(__name__)


def publish_checked_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Try to publish the warehouse from each source, and report the outcome and live metrics after each attempt.

    The sources, in order, are the staged payments, the delivered files (only if none is rejected), the stored
    star schema, and the delivered files (skipping rejected ones). With ``enforce``, a failure stops the job.
    """
    lake = open_output_lake(spark, data_dir, out_dir)
    delivery = read_delivery(spark, data_dir, "payment_csv")

    def load_from_files(strict: bool) -> None:
        payments = stage_payments(delivery, lake, strict).staged.select(*PAYMENTS.names)
        load.load(
            lake,
            payments,
            reload=True,
            allow_empty=False,
            file_register=read_staged_files(lake),
        )

    attempts = (
        lambda: load.load(
            lake, staged_payments(spark, data_dir), reload=True, allow_empty=False
        ),
        lambda: load_from_files(strict=True),
        lambda: load.import_star_schema(
            lake, stored_star(spark, data_dir, with_payment_ids=True), allow_empty=False
        ),
        lambda: load_from_files(strict=False),
    )
    rows = []
    for attempt_no, attempt in enumerate(attempts, start=1):
        failure = _run_and_capture_failure(attempt, enforce)
        rows.append(
            (
                attempt_no,
                failure is None,
                F.lit(failure).cast("string"),
                *_get_live_metrics(lake),
            )
        )
    columns = [
        "attempt_no",
        "published",
        "failure",
        "live_facts",
        "live_accounts",
        "live_amount",
    ]
    return lake.replace("publish_attempts", create_literal_df(spark, columns, rows))


def _run_and_capture_failure(
    attempt: Callable[[], object], enforce: bool
) -> str | None:
    try:
        attempt()
    except (IngestionError, EmptyLoadError, QualityGateError) as error:
        if enforce:
            raise
        logger.warning("Not published: %s", error)
        return {IngestionError: "missing_column", EmptyLoadError: "no_facts"}.get(
            type(error)
        ) or error.check_name
    return None


def _get_live_metrics(lake: Lake) -> tuple:
    fact_count = account_count = total_amount = 0
    if warehouse := load.Warehouse.live(lake):
        fact_count, total_amount = warehouse.star.facts.agg(
            F.count("*"), F.sum("amount")
        ).first()
        account_count = warehouse.star.accounts.count()
    return (
        F.lit(fact_count).cast("long"),
        F.lit(account_count).cast("long"),
        total_amount or 0.0,
    )


PUBLISH_CHECKED_WAREHOUSE_SQL = f"""
WITH {STAGED_PAYMENTS},
offered AS (
    SELECT 1 AS attempt_no, name_orig, name_dest, amount FROM payments WHERE {IS_VALID}
    UNION ALL SELECT unnest([2, 4]), name_orig, name_dest, amount FROM staged_payments WHERE {IS_VALID}
),
figures(attempt_no, facts, accounts, amount) AS (
    SELECT attempt_no, count(*), list_unique(list(name_orig) || list(name_dest)), sum(amount) FROM offered GROUP BY 1
    UNION ALL SELECT 3, count(*), (SELECT count(*) FROM wh_accounts), coalesce(sum(amount), 0) FROM wh_facts
),
judged AS (
    SELECT *, CASE WHEN attempt_no = 2 AND (SELECT count(first_missing) FROM payment_files) > 0 THEN 'missing_column'
                   WHEN coalesce(facts, 0) = 0 THEN 'no_facts'
                   WHEN attempt_no = 3 THEN (SELECT check_name FROM ({QUALITY_GATE_SQL}) WHERE stops_run) END AS failure
    FROM (VALUES (1), (2), (3), (4)) attempts(attempt_no) LEFT JOIN figures USING (attempt_no)
)
SELECT attempt.attempt_no, attempt.failure IS NULL AS published, attempt.failure, coalesce(live.facts, 0) AS live_facts,
       coalesce(live.accounts, 0)::BIGINT AS live_accounts, coalesce(live.amount, 0) AS live_amount
FROM judged attempt ASOF LEFT JOIN (FROM judged WHERE failure IS NULL) live ON attempt.attempt_no >= live.attempt_no
"""


def repair_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a repaired copy of a star schema that satisfies all key constraints, and return its denormalized facts."""
    lake = open_output_lake(spark, data_dir, out_dir)
    if (registered_files := file_register(spark, data_dir)) is not None:
        lake.write_batch(REGISTRY_TABLE, registered_files, 0)
    return star.join_dimensions(
        repair.repair(stored_star(spark, data_dir, with_payment_ids=True), lake)
    ).select(
        *("transaction_id", "step", "transaction_type_id", "type_name", "amount"),
        *(
            "sender_account_id",
            "sender_name",
            "receiver_account_id",
            "receiver_name",
            "is_fraud",
        ),
    )


REPAIR_WAREHOUSE_SQL = """
WITH names AS (SELECT 'type' AS kind, id, type_name AS name FROM wh_types UNION SELECT 'account', * FROM wh_accounts),
sound AS (FROM names WHERE id IS NOT NULL AND name IS NOT NULL QUALIFY count(*) OVER (PARTITION BY kind, id) = 1),
moves AS (SELECT *, min(id) OVER (PARTITION BY kind, name) AS new_id FROM sound),
facts AS (
    SELECT DISTINCT f.* REPLACE (t.new_id AS transaction_type_id, s.new_id AS sender_account_id,
                                 r.new_id AS receiver_account_id),
           t.name AS type_name, s.name AS sender_name, r.name AS receiver_name
    FROM wh_facts f
    JOIN moves t ON t.kind = 'type' AND t.id = f.transaction_type_id
    JOIN moves s ON s.kind = 'account' AND s.id = f.sender_account_id
    JOIN moves r ON r.kind = 'account' AND r.id = f.receiver_account_id
    WHERE amount >= 0 AND transaction_id IS NOT NULL AND step IS NOT NULL AND is_fraud IS NOT NULL
      AND is_flagged_fraud IS NOT NULL
)
SELECT transaction_id, step, transaction_type_id, type_name, amount, sender_account_id, sender_name,
       receiver_account_id, receiver_name, is_fraud
FROM facts QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
"""
