"""Fraud prevalence and the characteristics of fraudulent payments. All rates are percentages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detection.rules import emptied_by_large_amount
from tallyhouse.functions import ledger, stats
from tallyhouse.functions.calendar import LAST_HIGH_VOLUME_DAY, up_to_day
from tallyhouse.functions.reshape import stack
from tallyhouse.operators import distributions
from tallyhouse.operators.materialize import checkpoint, materialize
from tallyhouse.operators.quantiles import (
    exact_quantiles,
    overall_quantile,
    overall_quantiles,
)

DRAIN_QUANTILES = {"75th": 0.75, "90th": 0.9, "95th": 0.95, "99th": 0.99}
AMOUNT_QUANTILES = {"median": 0.5, "p95": 0.95}
SUMMARY_SECTIONS = (
    "overall",
    "fraud_by_type",
    "amount",
    "zero_balance",
    "conditional",
    "bayes",
)


def fraud_rates(payments: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute the payment count, fraud count and fraud rate, overall or per group."""
    return payments.groupBy(*group_keys).agg(
        *_alias_aggregates(_prevalence_aggregates())
    )


def compute_fraud_rate_by_period(
    payments: DataFrame, last_early_day: int = LAST_HIGH_VOLUME_DAY
) -> DataFrame:
    """Apply :func:`fraud_rates` to the ``early`` and ``late`` periods."""
    return fraud_rates(
        payments,
        F.when(up_to_day(last_early_day), "early").otherwise("late").alias("period"),
    )


def amount_statistics(payments: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile of fraud and non-fraud amounts."""
    labelled = payments.withColumn("group_name", ledger.label_group())
    probabilities = {f"{name}_amount": p for name, p in AMOUNT_QUANTILES.items()}
    means = labelled.groupBy("group_name").agg(F.avg("amount").alias("mean_amount"))
    return means.join(
        exact_quantiles(labelled, "amount", probabilities, ["group_name"]).drop("n"),
        "group_name",
    )


def compute_amount_ratios(payments: DataFrame) -> DataFrame:
    """Return the fraud and non-fraud values of each :func:`amount_statistics` metric, and their ratio."""
    statistics = ("mean", *AMOUNT_QUANTILES)
    groups = ("fraud", "non_fraud")
    pivoted = amount_statistics(payments).selectExpr(
        *(
            f"max(if(group_name = '{group}', {name}_amount, NULL)) AS {group}_{name}"
            for group in groups
            for name in statistics
        )
    )
    rows = [
        (name, *(F.col(f"{group}_{name}") for group in groups)) for name in statistics
    ]
    return pivoted.select(stack(["statistic", *groups], rows)).withColumn(
        "ratio", F.try_divide(*groups)
    )


def compute_zero_balance_rates(payments: DataFrame) -> DataFrame:
    """Compute the percentage of fraudulent payments that leave a zero balance, for senders and for receivers."""
    return payments.filter("is_fraud").agg(
        *_alias_aggregates(_zero_balance_aggregates())
    )


def compute_z_scores(payments: DataFrame) -> DataFrame:
    """Compute each fraudulent amount's z-score against all payments of its type, as a production rule would."""
    scored = distributions.with_z_score(
        payments.filter("is_fraud"), payments, "amount", ["type_name"]
    )
    return scored.select("payment_id", "type_name", "z_score")


def z_score_boxes(payments: DataFrame) -> DataFrame:
    """Compute box plot statistics of :func:`compute_z_scores` per type."""
    scores = checkpoint(
        compute_z_scores(payments).select("type_name", "z_score").dropna()
    )
    return distributions.box_stats(scores, "z_score", ["type_name"]).withColumnRenamed(
        "n", "fraud_count"
    )


def compute_conditional_probabilities(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate above each percentile cutoff of absolute drain, omitting cutoffs no payment exceeds."""
    quantiles = overall_quantiles(
        payments, {"drain": _absolute_drain()}, DRAIN_QUANTILES
    )["drain"]
    cutoffs = {level: _double_literal(cutoff) for level, cutoff in quantiles.items()}
    cutoff_map = F.map_from_arrays(F.lit(list(cutoffs)), F.array(*cutoffs.values()))
    return (
        _compute_conditional_fraud_rates(
            payments,
            {level: _absolute_drain() > cutoff for level, cutoff in cutoffs.items()},
        )
        .filter("matching > 0")
        .select(
            F.col("condition_name").alias("level_name"),
            cutoff_map[F.col("condition_name")].alias("cutoff"),
            F.col("matching").alias("transactions_above"),
            F.col("matching_fraud").alias("fraud_above"),
            "fraud_probability",
        )
    )


def compute_rule_posterior(payments: DataFrame) -> DataFrame:
    """Compute the Bayes' theorem terms for the rule that an above-median payment empties the sender's account."""
    return payments.agg(
        *_alias_aggregates(
            _bayes_terms(
                emptied_by_large_amount(overall_quantile(payments, "amount", 0.5))
            )
        )
    )


def compute_lift(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate under each candidate condition and its lift over the base rate."""
    measures = {"drain": _absolute_drain(), "amount": F.col("amount")}
    quantiles = overall_quantiles(
        payments, measures, {**DRAIN_QUANTILES, "median": 0.5}
    )
    conditions = {
        **_drain_conditions(quantiles["drain"]),
        "consistent": ledger.is_consistent(),
        "r01": emptied_by_large_amount(quantiles["amount"]["median"]),
    }
    return _compute_conditional_fraud_rates(payments, conditions).selectExpr(
        "condition_name",
        "matching AS transaction_count",
        "fraud_probability",
        "try_divide(fraud_probability, base_rate) AS lift",
    )


def summary(payments: DataFrame) -> DataFrame:
    """Return the full fraud analysis as ``section``, ``metric`` and ``value`` rows, with a ``position`` sort key.

    All percentiles share two scans, and a third scan computes the remaining metrics.
    """
    metrics = [
        (section, *item)
        for section, aggs in _overall_aggregates(payments).items()
        for item in aggs.items()
    ]
    values = F.array(*(value.cast("double") for _, _, value in metrics)).alias("values")
    rollup = materialize(
        payments.rollup("type_name").agg(
            values, _prevalence_aggregates()["fraud_rate"].alias("fraud_rate")
        )
    )
    # A rollup on empty input produces no grand total row.
    totals = (
        rollup.frame.filter("type_name IS NULL")
        if rollup.rows
        else payments.limit(0).agg(values)
    )
    rows = [
        (section, metric, totals["values"][i], float(i))
        for i, (section, metric, _) in enumerate(metrics)
    ]
    rates_by_type = rollup.frame.filter("type_name IS NOT NULL").selectExpr(
        "'fraud_by_type' AS section",
        "type_name AS metric",
        "fraud_rate AS value",
        "-fraud_rate AS position",
    )
    section_index = F.array_position(F.lit(list(SUMMARY_SECTIONS)), F.col("section"))
    return (
        totals.select(stack(rates_by_type.columns, rows))
        .filter("value IS NOT NULL OR section NOT IN ('amount', 'conditional')")
        .unionByName(rates_by_type)
        .withColumn("position", F.struct(section_index, "position", "metric"))
    )


def _overall_aggregates(payments: DataFrame) -> dict[str, dict[str, Column]]:
    """Build the summary's aggregate expressions over all payments, keyed by section and metric."""
    amount = F.col("amount")
    is_fraud = F.col("is_fraud")
    amounts_by_label = {
        "fraud": F.when(is_fraud, amount),
        "non_fraud": F.when(~is_fraud, amount),
    }
    measures = {**amounts_by_label, "all": amount, "drain": _absolute_drain()}
    quantiles = overall_quantiles(
        payments, measures, {**DRAIN_QUANTILES, **AMOUNT_QUANTILES}
    )
    prevalence = _prevalence_aggregates()
    amount_section = {}
    for group, group_amount in amounts_by_label.items():
        amount_section[f"{group}_mean"] = F.avg(group_amount)
        amount_section |= {
            f"{group}_{name}": _double_literal(quantiles[group][name])
            for name in AMOUNT_QUANTILES
        }
    return {
        "overall": {
            "fraud_rate_pct": prevalence["fraud_rate"],
            "fraud_transactions": prevalence["fraud_transactions"],
            "total_transactions": prevalence["total_transactions"],
        },
        "amount": amount_section,
        "zero_balance": _zero_balance_aggregates(),
        "conditional": {
            f"P(fraud|{name})": stats.percent_where(is_fraud, among=condition)
            for name, condition in _drain_conditions(quantiles["drain"]).items()
        },
        "bayes": _bayes_terms(emptied_by_large_amount(quantiles["all"]["median"])),
    }


def _prevalence_aggregates() -> dict[str, Column]:
    return {
        "total_transactions": F.count("*"),
        "fraud_transactions": F.count_if("is_fraud"),
        "fraud_rate": stats.percent_where(F.col("is_fraud")),
    }


def _zero_balance_aggregates() -> dict[str, Column]:
    return {
        "pct_fraud_sender_zero": stats.percent_where(
            ledger.sender_emptied(), among=F.col("is_fraud")
        ),
        "pct_fraud_receiver_zero": stats.percent_where(
            ledger.receiver_emptied(), among=F.col("is_fraud")
        ),
    }


def _bayes_terms(matches_rule: Column) -> dict[str, Column]:
    is_fraud = F.col("is_fraud")
    return {
        "p_fraud": stats.percent_where(is_fraud),
        "p_r01_given_fraud": stats.percent_where(matches_rule, among=is_fraud),
        "p_r01": stats.percent_where(matches_rule),
        "p_fraud_given_r01": stats.percent_where(is_fraud, among=matches_rule),
    }


def _compute_conditional_fraud_rates(
    payments: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute the fraud rate per condition in one scan, using conditional aggregation because conditions overlap."""
    is_fraud = F.col("is_fraud")
    counts = payments.agg(
        stats.percent_where(is_fraud).alias("base_rate"),
        F.array(*(F.count_if(condition) for condition in conditions.values())).alias(
            "all"
        ),
        F.array(
            *(F.count_if(condition & is_fraud) for condition in conditions.values())
        ).alias("fraud"),
    )
    rows = [
        (name, counts["all"][i], counts["fraud"][i])
        for i, name in enumerate(conditions)
    ]
    return counts.select(
        "base_rate", stack(["condition_name", "matching", "matching_fraud"], rows)
    ).withColumn(
        "fraud_probability", stats.percent(F.col("matching_fraud"), F.col("matching"))
    )


def _drain_conditions(cutoffs: Mapping[str, float | None]) -> dict[str, Column]:
    return {
        f"drain>{level}": _absolute_drain() > _double_literal(cutoffs[level])
        for level in DRAIN_QUANTILES
    }


def _absolute_drain() -> Column:
    return F.abs("balance_drain")


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
