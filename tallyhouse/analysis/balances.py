"""Reconciliation of sender balances against payment amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ledger, stats
from tallyhouse.operators.distributions import histogram
from tallyhouse.operators.quantiles import exact_quantiles, overall_quantiles

HALF_A_CENT = 0.005


def compute_inconsistency_rate(payments: DataFrame) -> DataFrame:
    """Compute the percentage of all payments whose ledger is known to be inconsistent."""
    return payments.agg(_pct_inconsistent())


def compute_drain_histogram(
    payments: DataFrame, bins: int = 100, trim_fraction: float = 0.01
) -> DataFrame:
    """Compute a histogram of balance drain, excluding the lowest ``trim_fraction``, whose extremes would flatten it.

    Every row also includes the :func:`compute_inconsistency_rate` value. Returns no rows if there are no drain values.
    """
    measures = {"drain": F.col("balance_drain")}
    probabilities = {"low": trim_fraction, "high": 1.0}
    low, high = overall_quantiles(payments, measures, probabilities, interpolate=False)[
        "drain"
    ].values()
    rate_conditions = {"pct_inconsistent": ~ledger.is_consistent()}
    bin_counts = histogram(
        payments, "balance_drain", low or 0.0, high or 0.0, bins, rate_conditions
    )
    return bin_counts.filter(F.lit(low is not None)).withColumnRenamed(
        "count", "transaction_count"
    )


def compute_diagnostics_by_type(payments: DataFrame) -> DataFrame:
    """Compute per-type rates of inconsistency and of two benign causes: booked inflows and untracked balances."""
    is_booked_inflow = (
        F.abs(F.expr("new_balance_org - (old_balance_org + amount)")) < HALF_A_CENT
    )
    is_untracked = F.expr("old_balance_org = 0 AND new_balance_org = 0 AND amount > 0")
    return payments.groupBy("type_name").agg(
        F.count("*").alias("transaction_count"),
        _pct_inconsistent(),
        stats.percent_where(is_booked_inflow).alias("pct_inflow_identity"),
        stats.percent_where(is_untracked).alias("pct_unpopulated"),
    )


def profile_drain_by_label(payments: DataFrame) -> DataFrame:
    """Compute the consistency rate and the median and range of balance drain for fraud and non-fraud payments."""
    labelled = payments.withColumn("group_name", ledger.label_group())
    profile = labelled.groupBy("group_name").agg(
        stats.percent_where(ledger.is_consistent()).alias("pct_consistent"),
        F.min("balance_drain").alias("min_drain"),
        F.max("balance_drain").alias("max_drain"),
    )
    medians = exact_quantiles(
        labelled, "balance_drain", {"median_drain": 0.5}, ["group_name"]
    )
    return profile.join(medians, "group_name").select(
        "group_name", "pct_consistent", "median_drain", "min_drain", "max_drain"
    )


def _pct_inconsistent() -> Column:
    return stats.percent_where(~ledger.is_consistent()).alias("pct_inconsistent")
