"""Three fraud rules, a composite alert, and their evaluation against confirmed fraud.

* ``r01``: an amount above the median empties the sender's account.
* ``r02``: the amount is more than three standard deviations above the mean for its type.
* ``r05``: the amount equals the sender's opening balance, and the closing balance is zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ledger, stats
from tallyhouse.functions.reshape import stack
from tallyhouse.operators.distributions import moments
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import SizedFrame, materialize
from tallyhouse.operators.ordering import running_sums
from tallyhouse.operators.quantiles import overall_quantile
from tallyhouse.schemas import OUTFLOW_TYPES
from tallyhouse.session import run_concurrently

RULES = ("r01", "r02", "r05")
THRESHOLD_DEVIATIONS = 3
MIN_FLAGS_FOR_ALERT = 2


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds fitted on historical payments: the median amount and an ``amount_limit`` per ``type_name``."""

    median_amount: float | None
    by_type: SizedFrame


def fit_thresholds(
    history: DataFrame, typed_history: DataFrame | None = None
) -> RuleThresholds:
    """Compute the median and per-type limits from ``history``, using ``typed_history`` for the limits if given."""
    type_stats = moments(typed_history or history, "amount", ["type_name"]).filter(
        "sd > 0"
    )
    limits = type_stats.select(
        "type_name",
        (F.col("mean") + F.col("sd") * THRESHOLD_DEVIATIONS).alias("amount_limit"),
    )
    tasks = (
        lambda: overall_quantile(history, "amount", 0.5),
        lambda: materialize(limits),
    )
    return RuleThresholds(*run_concurrently(history.sparkSession, *tasks))


def fit_thresholds_from_facts(facts: DataFrame, types: DataFrame) -> RuleThresholds:
    """Fit thresholds on a stored fact table, excluding negative amounts and deduplicating the type dimension."""
    history = facts.filter("amount >= 0")
    type_names = materialize(
        types.selectExpr("id AS transaction_type_id", "type_name").distinct()
    )
    return fit_thresholds(history, lookup(history, type_names, ["transaction_type_id"]))


def emptied_by_large_amount(median_amount: float | None) -> Column:
    """Return the predicate for rule ``r01``, which can be null if an input is missing."""
    return ledger.sender_emptied() & (F.col("amount") > F.lit(median_amount))


def apply_rules(payments: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    """Add a flag per rule, ``flag_count`` and ``is_alert`` to a batch or stream. Null conditions count as false."""
    conditions = {
        "r01": emptied_by_large_amount(thresholds.median_amount),
        "r02": F.expr("amount > amount_limit"),
        "r05": ledger.sender_emptied()
        & (F.expr("abs(old_balance_org - amount)") <= ledger.LEDGER_TOLERANCE),
    }
    return (
        lookup(
            payments,
            thresholds.by_type,
            ["type_name"],
            "left",
            hot=() if payments.isStreaming else None,
        )
        .withColumns(
            {
                rule: F.coalesce(condition, F.lit(False))
                for rule, condition in conditions.items()
            }
        )
        .withColumn("flag_count", F.expr(" + ".join(f"int({rule})" for rule in RULES)))
        .select(
            *payments.columns,
            *RULES,
            "flag_count",
            (F.col("flag_count") >= MIN_FLAGS_FOR_ALERT).alias("is_alert"),
        )
    )


def evaluate(flagged: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each rule, the composite alert and the source flag."""
    detectors = {
        **{rule: rule for rule in RULES},
        "composite": "is_alert",
        "source_flag": "is_flagged_fraud",
    }
    counts = flagged.selectExpr(
        "count_if(is_fraud) AS fraud",
        "count_if(NOT is_fraud) AS other",
        *(
            f"count_if({column} AND is_fraud) AS {name}_tp"
            for name, column in detectors.items()
        ),
        *(
            f"count_if({column} AND NOT is_fraud) AS {name}_fp"
            for name, column in detectors.items()
        ),
    )
    rows = [(name, F.col(f"{name}_tp"), F.col(f"{name}_fp")) for name in detectors]
    return (
        counts.select(stack(["rule_name", "tp", "fp"], rows), "fraud", "other")
        .selectExpr("rule_name", "tp", "fp", "fraud - tp AS fn", "other - fp AS tn")
        .withColumns(stats.classification_scores())
        .withColumnsRenamed({"precision": "rule_precision", "recall": "rule_recall"})
    )


def compute_naive_bayes_posteriors(flagged: DataFrame) -> DataFrame:
    """Compute counts and Laplace-smoothed naive Bayes posteriors for all eight combinations of rule outcomes."""
    all_combinations = flagged.sparkSession.range(
        2 ** len(RULES), numPartitions=1
    ).selectExpr(
        *(f"bit_get(id, {bit}) = 1 AS {rule}" for bit, rule in enumerate(RULES)),
        "boolean(NULL) AS is_fraud",
    )
    combination_counts = (
        flagged.select(*RULES, "is_fraud")
        .unionByName(all_combinations)
        .groupBy(*RULES)
        .agg(
            F.count("is_fraud").alias("transaction_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )

    def score_class(class_count: Column) -> Column:
        global_window = Window.partitionBy()
        total = F.sum(class_count).over(global_window)
        hit_counts = {
            rule: F.sum(F.when(F.col(rule), class_count)).over(global_window)
            for rule in RULES
        }
        outcome_counts = (
            F.when(F.col(rule), hits).otherwise(total - hits)
            for rule, hits in hit_counts.items()
        )
        return prod(
            ((count + 1) / (total + 2) for count in outcome_counts), start=total
        )

    scored = combination_counts.withColumns(
        {
            "fraud": score_class(F.col("fraud_count")),
            "other": score_class(F.expr("transaction_count - fraud_count")),
        }
    )
    return scored.selectExpr(
        *combination_counts.columns, "try_divide(fraud, fraud + other) AS posterior"
    )


def sweep_thresholds(payments: DataFrame) -> DataFrame:
    """Compute precision and recall for transfers and cash-outs, using each distinct amount as the minimum to flag."""
    outflows = payments.filter(F.col("type_name").isin(*OUTFLOW_TYPES))
    aggregations = {"flagged": F.count("*"), "fraud_flagged": F.count_if("is_fraud")}
    return running_sums(
        outflows, "amount", aggregations, ["type_name"], descending=True
    ).selectExpr(
        "type_name",
        "amount AS threshold",
        "flagged",
        "fraud_flagged",
        "fraud_flagged / flagged AS rule_precision",
        "try_divide(fraud_flagged, fraud_flagged_total) AS rule_recall",
    )
