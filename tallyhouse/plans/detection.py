"""Jobs that detect fraud in valid payments using rules, patterns and account graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detection import networks, patterns, rules
from tallyhouse.plans._folders import open_output_lake, valid_payments
from tallyhouse.plans._sql import TYPE_MOMENTS, VALID_PAYMENTS

_FLAGGED = f"""{VALID_PAYMENTS}, {TYPE_MOMENTS},
flagged AS (
    SELECT *, coalesce(new_balance_org = 0 AND amount > median_amount, false) AS r01,
           coalesce(amount > mean + 3 * sd, false) AS r02,
           coalesce(new_balance_org = 0 AND abs(old_balance_org - amount) <= 1, false) AS r05,
           r01::INT + r02::INT + r05::INT AS flag_count
    FROM valid JOIN type_moments USING (type), (SELECT median(amount) AS median_amount FROM valid)
)"""


def _flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = valid_payments(spark, data_dir)
    return rules.apply_rules(payments, rules.fit_thresholds(payments))


def fraud_rule_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the three fraud rules to every payment and write those matching at least two to ``fraud_alerts``."""
    flagged = _flagged_payments(spark, data_dir)
    open_output_lake(spark, data_dir, out_dir).replace(
        "fraud_alerts", flagged.filter("is_alert")
    )
    return flagged.select("payment_id", *rules.RULES, "flag_count", "is_alert")


FRAUD_RULE_FLAGS_SQL = f"""
WITH {_FLAGGED} SELECT payment_id, r01, r02, r05, flag_count, flag_count >= 2 AS is_alert FROM flagged
"""


def fraud_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each rule, the composite rule and the source system's fraud flag."""
    return rules.evaluate(_flagged_payments(spark, data_dir))


FRAUD_RULE_EVALUATION_SQL = f"""
WITH {_FLAGGED},
outcomes AS (
    SELECT fraud, unnest(['r01', 'r02', 'r05', 'composite', 'source_flag']) AS rule_name,
           unnest([r01, r02, r05, flag_count >= 2, is_flagged_fraud <> 0]) AS fired
    FROM flagged
)
SELECT rule_name, count(*) FILTER (fired AND fraud) AS tp, count(*) FILTER (fired AND NOT fraud) AS fp,
       count(*) FILTER (NOT fired AND fraud) AS fn, count(*) FILTER (NOT fired AND NOT fraud) AS tn,
       tp / nullif(tp + fp, 0) AS rule_precision, tp / nullif(tp + fn, 0) AS rule_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT unnest(['r01', 'r02', 'r05', 'composite', 'source_flag']) AS rule_name)
LEFT JOIN outcomes USING (rule_name)
GROUP BY rule_name
"""


def rule_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes fraud posterior and observed counts for every combination of rule flags."""
    return rules.compute_naive_bayes_posteriors(_flagged_payments(spark, data_dir))


RULE_NAIVE_BAYES_SQL = f"""
WITH {_FLAGGED},
combinations AS (SELECT range & 1 > 0 AS a, range & 2 > 0 AS b, range & 4 > 0 AS c FROM range(8)),
classes AS (
    SELECT a, b, c, fraud, count(*) FILTER (r01 = a AND r02 = b AND r05 = c) AS observed,
           count(fraud) * ((count(*) FILTER (r01 = a) + 1) / (count(fraud) + 2))
                        * ((count(*) FILTER (r02 = b) + 1) / (count(fraud) + 2))
                        * ((count(*) FILTER (r05 = c) + 1) / (count(fraud) + 2)) AS weight
    FROM combinations LEFT JOIN flagged ON true GROUP BY a, b, c, fraud
)
SELECT a AS r01, b AS r02, c AS r05, sum(observed)::BIGINT AS transaction_count,
       sum(if(fraud, observed, 0))::BIGINT AS fraud_count,
       sum(if(fraud, weight, 0)) / nullif(sum(weight), 0) AS posterior
FROM classes GROUP BY a, b, c
"""


def amount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every amount threshold, separately for transfers and cash-outs."""
    return rules.sweep_thresholds(valid_payments(spark, data_dir))


AMOUNT_THRESHOLD_SWEEP_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT DISTINCT type AS type_name, amount AS threshold, count(*) OVER above AS flagged,
       count(*) FILTER (fraud) OVER above AS fraud_flagged, fraud_flagged / flagged AS rule_precision,
       fraud_flagged / nullif(count(*) FILTER (fraud) OVER (PARTITION BY type), 0) AS rule_recall
FROM valid WHERE type IN ('TRANSFER', 'CASH_OUT')
WINDOW above AS (PARTITION BY type ORDER BY amount DESC)
"""


def transfer_cash_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose receiver cashes out the same amount within 24 hours."""
    return patterns.match_transfers_to_cash_outs(
        valid_payments(spark, data_dir, with_names=True)
    )


TRANSFER_CASH_OUT_PAIRS_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT t.payment_id AS transfer_id, c.payment_id AS cash_out_id, t.name_dest AS account, t.amount,
       c.step - t.step AS steps_between, t.fraud AND c.fraud AS both_fraud
FROM valid t JOIN valid c ON c.name_orig = t.name_dest AND c.amount = t.amount AND c.step - t.step BETWEEN 0 AND 24
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
QUALIFY row_number() OVER (PARTITION BY t.payment_id ORDER BY c.step, c.payment_id) = 1
"""


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender velocity features over the 24 hours preceding each payment."""
    return patterns.compute_sender_velocity(valid_payments(spark, data_dir))


SENDER_VELOCITY_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT payment_id, count(*) OVER recent AS count_24h, coalesce(sum(amount) OVER recent, 0) AS amount_24h,
       max(amount) OVER recent AS max_amount_24h, step - max(step) OVER history AS steps_since_last
FROM valid
WINDOW recent AS (PARTITION BY name_orig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
       history AS (PARTITION BY name_orig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def account_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's sent and received payments."""
    return patterns.build_account_profiles(
        valid_payments(spark, data_dir, with_names=True)
    )


ACCOUNT_FLOW_PROFILE_SQL = f"""
WITH {VALID_PAYMENTS}, touched AS (SELECT *, unnest(list_distinct([name_orig, name_dest])) AS account FROM valid)
SELECT account, count(*) FILTER (name_orig = account) AS sent_count,
       sum(if(name_orig = account, amount, 0)) AS sent_amount,
       count(*) FILTER (name_dest = account) AS received_count,
       sum(if(name_dest = account, amount, 0)) AS received_amount,
       count(DISTINCT coalesce(nullif(name_orig, account), nullif(name_dest, account))) AS counterparties,
       count(*) FILTER (fraud) AS fraud_count, min(step) AS first_step, max(step) AS last_step
FROM touched GROUP BY account
"""


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the transfer graph and count fraud in each to identify money mule rings."""
    return networks.find_transfer_components(
        valid_payments(spark, data_dir, with_names=True)
    )


def fraud_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace fraudulent funds through subsequent transfers to every reachable account."""
    return networks.trace_fraudulent_transfers(
        valid_payments(spark, data_dir, with_names=True)
    )


FRAUD_MONEY_TRACE_SQL = f"""
WITH RECURSIVE {VALID_PAYMENTS},
transfers AS (SELECT payment_id, step, name_orig, name_dest, fraud FROM valid WHERE type = 'TRANSFER'),
tainted AS (
    SELECT * FROM transfers WHERE fraud
    UNION
    SELECT onward.* FROM tainted JOIN transfers onward
    ON onward.name_orig = tainted.name_dest AND onward.step >= tainted.step
)
SELECT name_dest AS account, min(step) AS first_step, count(*) AS tainted_received, bool_or(fraud) AS is_direct
FROM tainted GROUP BY name_dest
"""


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by amount-weighted PageRank over transfers and cash-outs."""
    return networks.compute_pagerank(valid_payments(spark, data_dir, with_names=True))
