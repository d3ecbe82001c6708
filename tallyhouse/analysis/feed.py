"""Exploratory queries on the raw staged feed, including invalid and duplicate rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ledger
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.ordering import running_sums
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.schemas import PAYMENT_VALUES, TRANSFER


def total_amount_by_type(staged: DataFrame) -> DataFrame:
    """Sum amounts by raw ``type`` value."""
    return staged.groupBy("type").agg(F.sum("amount").alias("total_amount"))


def p90_amount_by_type(staged: DataFrame) -> DataFrame:
    """Compute the exact 90th percentile of amounts by raw ``type`` value."""
    return exact_quantiles(staged, "amount", {"p90_amount": 0.9}, ["type"]).drop("n")


def frequent_senders(staged: DataFrame, count_threshold: int = 3) -> DataFrame:
    """Return senders with more than ``count_threshold`` payments."""
    counts = staged.groupBy("name_orig").agg(F.count("*").alias("transaction_count"))
    return counts.filter(F.col("transaction_count") > count_threshold)


def running_transfer_total(staged: DataFrame) -> DataFrame:
    """Return each transfer with the running total of all transfers through its step. Null steps sort last.

    Totals are computed per step and joined back, which avoids sorting the individual transfers.
    """
    transfers = staged.filter(F.col("type") == TRANSFER).withColumn(
        "time", F.coalesce("step", F.lit(math.inf))
    )
    totals = running_sums(
        transfers,
        "time",
        {"moved": F.expr("coalesce(sum(amount), 0)"), "known": F.count("amount")},
    )
    totals_by_step = materialize(
        totals.selectExpr(
            "time", "if(known > 0, moved, NULL) AS running_transfer_total"
        )
    )
    return lookup(transfers, totals_by_step, ["time"]).selectExpr(
        "payment_id", "step", "amount AS transfer_amount", "running_transfer_total"
    )


def compute_emptied_account_fraud_rate(staged: DataFrame) -> DataFrame:
    """Count payments that emptied a funded account and compute the percentage that were fraudulent."""
    # Use integer arithmetic for exact half-up rounding; a double could fall just below the midpoint.
    basis_points = F.expr(
        "(20000 * fraud_count + total_count) div nullif(2 * total_count, 0)"
    )
    return (
        staged.filter((F.col("old_balance_org") > 0) & ledger.sender_emptied())
        .agg(
            F.count("*").alias("total_count"),
            F.count_if(F.col("is_fraud") != 0).alias("fraud_count"),
        )
        .withColumn("fraud_percentage", basis_points / 100)
    )


def find_duplicate_payments(staged: DataFrame) -> DataFrame:
    """Return one row per group of duplicate payments, comparing all fields except ``payment_id``."""
    return (
        staged.groupBy(*PAYMENT_VALUES.names)
        .agg(
            F.min("payment_id").alias("first_payment_id"),
            F.max("payment_id").alias("last_payment_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select(
            "first_payment_id",
            "last_payment_id",
            "copies",
            "step",
            "name_orig",
            "amount",
        )
    )


def filter_by_id_range(staged: DataFrame, first_id: int, last_id: int) -> DataFrame:
    """Return payments in an inclusive ID range. Parquet statistics let the scan skip data outside the range."""
    return staged.filter(F.col("payment_id").between(first_id, last_id))
