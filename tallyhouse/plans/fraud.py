"""Jobs that compute descriptive statistics for confirmed fraud in valid payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis import fraud
from tallyhouse.operators.ordering import sorted_summary
from tallyhouse.plans._folders import (
    sort_and_maybe_write_report,
    open_output_lake,
    valid_payments,
)
from tallyhouse.plans._sql import TYPE_MOMENTS, VALID_PAYMENTS

_FRAUD_RATES = """count(*) AS total_transactions, count(*) FILTER (fraud) AS fraud_transactions,
       100 * avg(fraud::INT) AS fraud_rate"""

_DRAIN_LEVELS = """levels AS (
    SELECT unnest(['75th', '90th', '95th', '99th']) AS level_name,
           unnest(quantile_cont(abs(drain), [0.75, 0.9, 0.95, 0.99])) AS cutoff
    FROM valid
)"""

_R01 = "new_balance_org = 0 AND amount > (SELECT median(amount) FROM valid)"


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of payments that are fraudulent."""
    return fraud.fraud_rates(valid_payments(spark, data_dir))


OVERALL_FRAUD_RATE_SQL = f"WITH {VALID_PAYMENTS} SELECT {_FRAUD_RATES} FROM valid"


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by transaction type, highest rate first."""
    rates = fraud.fraud_rates(valid_payments(spark, data_dir), "type_name")
    return sorted_summary(rates, F.desc("fraud_rate"), "type_name")


FRAUD_RATE_BY_TYPE_SQL = f"WITH {VALID_PAYMENTS} SELECT type AS type_name, {_FRAUD_RATES} FROM valid GROUP BY type"


def fraud_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rate before and after the sharp drop in transaction volume."""
    return fraud.compute_fraud_rate_by_period(valid_payments(spark, data_dir))


FRAUD_RATE_BY_PERIOD_SQL = f"""
WITH {VALID_PAYMENTS} SELECT if(sim_day <= 18, 'early', 'late') AS period, {_FRAUD_RATES} FROM valid GROUP BY ALL
"""


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 95th percentile amount for fraudulent and non-fraudulent payments."""
    return sorted_summary(
        fraud.amount_statistics(valid_payments(spark, data_dir)), "group_name"
    )


AMOUNT_STATISTICS_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT if(fraud, 'fraud', 'non_fraud') AS group_name, avg(amount) AS mean_amount, median(amount) AS median_amount,
       quantile_cont(amount, 0.95) AS p95_amount
FROM valid GROUP BY fraud
"""


def fraud_amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of fraudulent to non-fraudulent amounts at the mean, median and 95th percentile."""
    return fraud.compute_amount_ratios(valid_payments(spark, data_dir))


FRAUD_AMOUNT_RATIOS_SQL = f"""
WITH figures AS (
    SELECT group_name, unnest(['mean', 'median', 'p95']) AS statistic,
           unnest([mean_amount, median_amount, p95_amount]) AS value
    FROM ({AMOUNT_STATISTICS_SQL})
)
SELECT statistic, max(value) FILTER (group_name = 'fraud') AS fraud,
       max(value) FILTER (group_name = 'non_fraud') AS non_fraud, fraud / nullif(non_fraud, 0) AS ratio
FROM (SELECT unnest(['mean', 'median', 'p95']) AS statistic) LEFT JOIN figures USING (statistic)
GROUP BY statistic
"""


def zero_balance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of fraudulent payments leaving a zero balance, separately for sender and receiver."""
    return fraud.compute_zero_balance_rates(valid_payments(spark, data_dir))


ZERO_BALANCE_RATES_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT 100 * count(*) FILTER (new_balance_org = 0) / nullif(count(*), 0) AS pct_fraud_sender_zero,
       100 * count(*) FILTER (new_balance_dest = 0) / nullif(count(*), 0) AS pct_fraud_receiver_zero
FROM valid WHERE fraud
"""


def fraud_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each fraudulent amount within its transaction type."""
    return fraud.compute_z_scores(valid_payments(spark, data_dir))


FRAUD_Z_SCORES_SQL = f"""
WITH {VALID_PAYMENTS}, {TYPE_MOMENTS}
SELECT payment_id, type AS type_name, (amount - mean) / sd AS z_score
FROM valid JOIN type_moments USING (type) WHERE fraud
"""


def z_score_box_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for the z-scores of fraudulent amounts by transaction type."""
    boxplot_stats = fraud.z_score_boxes(valid_payments(spark, data_dir))
    return sort_and_maybe_write_report(
        spark, data_dir, out_dir, "z_score_boxes", boxplot_stats, ["type_name"]
    )


Z_SCORE_BOX_STATS_SQL = f"""
WITH scores AS (SELECT type_name, z_score AS z FROM ({FRAUD_Z_SCORES_SQL}) WHERE z IS NOT NULL),
quartiles AS (
    SELECT type_name, count(*) AS fraud_count, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS median,
           quantile_cont(z, 0.75) AS q3
    FROM scores GROUP BY type_name
),
boxes AS (
    SELECT quartiles.*, least(q1, min(z) FILTER (z >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(z) FILTER (z <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM quartiles JOIN scores USING (type_name) GROUP BY type_name, fraud_count, q1, median, q3
)
SELECT boxes.*, count(*) FILTER (z < whisker_low OR z > whisker_high) AS n_outliers
FROM boxes JOIN scores USING (type_name) GROUP BY ALL
"""


def conditional_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four exact percentile cutoffs of the absolute balance drain and the fraud rate above each."""
    return sorted_summary(
        fraud.compute_conditional_probabilities(valid_payments(spark, data_dir)),
        "cutoff",
        "level_name",
    )


CONDITIONAL_FRAUD_PROBABILITY_SQL = f"""
WITH {VALID_PAYMENTS}, {_DRAIN_LEVELS}
SELECT level_name, cutoff, count(*) AS transactions_above, count(*) FILTER (fraud) AS fraud_above,
       100 * avg(fraud::INT) AS fraud_probability
FROM levels JOIN valid ON abs(drain) > cutoff GROUP BY ALL
"""


def bayes_rule_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud posterior and its Bayes terms for above-median payments that leave a zero sender balance."""
    return fraud.compute_rule_posterior(valid_payments(spark, data_dir))


BAYES_RULE_POSTERIOR_SQL = f"""
WITH {VALID_PAYMENTS}, screened AS (SELECT fraud, coalesce({_R01}, false) AS fired FROM valid)
SELECT 100 * avg(fraud::INT) AS p_fraud, 100 * avg(fired::INT) FILTER (fraud) AS p_r01_given_fraud,
       100 * avg(fired::INT) AS p_r01, 100 * avg(fraud::INT) FILTER (fired) AS p_fraud_given_r01
FROM screened
"""


def fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate condition's lift over the baseline fraud rate."""
    return fraud.compute_lift(valid_payments(spark, data_dir))


FRAUD_LIFT_SQL = f"""
WITH {VALID_PAYMENTS}, {_DRAIN_LEVELS},
rates(condition_name, transaction_count, fraud_probability) AS (
    SELECT 'drain>' || level_name, count(fraud), 100 * avg(fraud::INT)
    FROM levels LEFT JOIN valid ON abs(drain) > cutoff GROUP BY level_name
    UNION ALL SELECT 'consistent', count(*), 100 * avg(fraud::INT) FROM valid WHERE abs(drain) <= 1
    UNION ALL SELECT 'r01', count(*), 100 * avg(fraud::INT) FROM valid WHERE {_R01}
)
SELECT *, fraud_probability / (SELECT nullif(100 * avg(fraud::INT), 0) FROM valid) AS lift FROM rates
"""


def fraud_summary_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fraud summary: prevalence, rates by type, amounts, zero balances, drain levels and Bayes terms."""
    metrics = fraud.summary(valid_payments(spark, data_dir))
    lake = open_output_lake(spark, data_dir, out_dir)
    return lake.write_report(
        "fraud_summary", metrics, ["position"], columns=["section", "metric", "value"]
    )


FRAUD_SUMMARY_REPORT_SQL = f"""
SELECT 'overall' AS section, unnest(['fraud_rate_pct', 'fraud_transactions', 'total_transactions']) AS metric,
       unnest([fraud_rate, fraud_transactions, total_transactions]) AS value
FROM ({OVERALL_FRAUD_RATE_SQL})
UNION ALL SELECT 'fraud_by_type', type_name, fraud_rate FROM ({FRAUD_RATE_BY_TYPE_SQL})
UNION ALL
SELECT 'amount', group_name || unnest(['_mean', '_median', '_p95']), unnest([mean_amount, median_amount, p95_amount])
FROM ({AMOUNT_STATISTICS_SQL})
UNION ALL
SELECT 'zero_balance', * FROM ({ZERO_BALANCE_RATES_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'conditional', 'P(fraud|drain>' || level_name || ')', fraud_probability
FROM ({CONDITIONAL_FRAUD_PROBABILITY_SQL})
UNION ALL
SELECT 'bayes', * FROM ({BAYES_RULE_POSTERIOR_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""
