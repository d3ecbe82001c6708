"""Jobs that query the staged payment feed, including invalid payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis import feed, sketches
from tallyhouse.plans._folders import open_output_lake, staged_payments


def total_amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts by transaction type."""
    return feed.total_amount_by_type(staged_payments(spark, data_dir))


TOTAL_AMOUNT_BY_TYPE_SQL = (
    "SELECT type, sum(amount) AS total_amount FROM payments GROUP BY type"
)


def p90_amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of payment amounts by transaction type."""
    return feed.p90_amount_by_type(staged_payments(spark, data_dir))


P90_AMOUNT_BY_TYPE_SQL = (
    "SELECT type, quantile_cont(amount, 0.9) AS p90_amount FROM payments GROUP BY type"
)


def frequent_senders(
    spark: SparkSession, data_dir: str, more_than: int = 3
) -> DataFrame:
    """List senders whose payment count exceeds ``more_than`` (three by default)."""
    return feed.frequent_senders(staged_payments(spark, data_dir), more_than)


FREQUENT_SENDERS_SQL = "SELECT name_orig, count(*) AS transaction_count FROM payments GROUP BY ALL HAVING count(*) > 3"


def running_transfer_total(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> DataFrame:
    """Return each transfer with the running total of transfer amounts up to and including its step."""
    totals = feed.running_transfer_total(staged_payments(spark, data_dir))
    return (
        totals.orderBy(F.asc_nulls_last("step"), "payment_id") if in_order else totals
    )


RUNNING_TRANSFER_TOTAL_SQL = """
SELECT payment_id, step, amount AS transfer_amount,
       sum(amount) OVER (ORDER BY step NULLS LAST) AS running_transfer_total
FROM payments WHERE type = 'TRANSFER'
"""


def emptied_account_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of payments that reduced a positive sender balance to zero."""
    return feed.compute_emptied_account_fraud_rate(staged_payments(spark, data_dir))


EMPTIED_ACCOUNT_FRAUD_SQL = """
SELECT count(*) AS total_count, count(*) FILTER (is_fraud <> 0) AS fraud_count,
       floor(10000 * fraud_count / nullif(total_count, 0) + 0.5) / 100 AS fraud_percentage
FROM payments WHERE old_balance_org > 0 AND new_balance_org = 0
"""


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments that differ only by payment ID."""
    return feed.find_duplicate_payments(staged_payments(spark, data_dir))


REPEATED_PAYMENTS_SQL = """
SELECT first_payment_id, last_payment_id, copies, step, name_orig, amount
FROM (SELECT * EXCLUDE (payment_id), min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id,
             count(*) AS copies
      FROM payments GROUP BY ALL)
WHERE copies > 1
"""


def id_range_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_id: int = 5_000_102_498,
    last_id: int = 5_000_602_497,
) -> DataFrame:
    """Write the payments in an inclusive ID range to the ``payment_extract`` table."""
    extract = feed.filter_by_id_range(
        staged_payments(spark, data_dir), first_id, last_id
    )
    return open_output_lake(spark, data_dir, out_dir).replace(
        "payment_extract", extract
    )


ID_RANGE_EXTRACT_SQL = (
    "SELECT * FROM payments WHERE payment_id BETWEEN 5000102498 AND 5000602497"
)


def approx_heavy_receivers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter receivers by share of payments, without computing counts for every account."""
    return sketches.find_frequent_receivers(staged_payments(spark, data_dir), share)
