"""Feature engineering and aggregation of payments into weighted training rows.

All features except the log amount are binary. Payments with the same binary features, label and
log-amount bin are aggregated into one weighted row. This takes a single scan and produces a table
whose size no longer depends on the number of payments, so iterative training is cheap without
downsampling.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ledger
from tallyhouse.operators.materialize import SizedFrame, materialize
from tallyhouse.schemas import CASH_OUT, TRANSFER

BASIC_SIGNALS = (
    "is_transfer",
    "is_cash_out",
    "sender_zero",
    "receiver_zero",
    "consistent",
)
ALL_SIGNALS = (*BASIC_SIGNALS, "whole_balance", "uncredited_transfer")

# Each bin spans 1% in amount and is represented by its mean, which shifts fitted coefficients by about 1e-5.
BINS_PER_LOG_UNIT = 100


def with_signals(payments: DataFrame) -> DataFrame:
    """Add ``ALL_SIGNALS`` as 0/1 columns. A signal is 0 if a balance it depends on is null."""
    is_transfer = F.col("type_name") == TRANSFER
    signals = {
        "is_transfer": is_transfer,
        "is_cash_out": F.col("type_name") == CASH_OUT,
        "sender_zero": ledger.sender_emptied(),
        "receiver_zero": ledger.receiver_emptied(),
        "consistent": ledger.is_consistent(),
        "whole_balance": ledger.sender_emptied() & ledger.is_consistent(),
        "uncredited_transfer": is_transfer & ledger.receiver_emptied(),
    }
    return payments.withColumns(
        {name: F.when(signal, 1.0).otherwise(0.0) for name, signal in signals.items()}
    )


def feature_vector(signals: Sequence[str]) -> Column:
    """Assemble a feature vector of ``log_amount`` followed by ``signals``."""
    return array_to_vector(F.array("log_amount", *signals))


def aggregate_training_data(
    payments: DataFrame, signals: Sequence[str], *extra_group_cols: Column | str
) -> SizedFrame:
    """Aggregate payments into rows with feature columns, a ``features`` vector, ``label`` and a ``payments`` count.

    The ``has_both_classes`` metric indicates whether both fraud and non-fraud examples are present.
    """
    amount_bin = F.floor(F.col("log_amount") * BINS_PER_LOG_UNIT).alias("cell")
    binned = (
        with_signals(payments)
        .groupBy(
            *extra_group_cols,
            *signals,
            amount_bin,
            F.col("is_fraud").cast("double").alias("label")
        )
        .agg(F.count("*").alias("payments"), F.avg("log_amount").alias("log_amount"))
        .withColumn("features", feature_vector(signals))
        .drop("cell")
    )
    return materialize(binned, has_both_classes=F.min("label") < F.max("label"))
