"""Payment validation rules and features derived from amounts and balances."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# These columns must be non-null. Balance columns are nullable.
MANDATORY_COLUMNS = (
    "step",
    "type",
    "amount",
    "name_orig",
    "name_dest",
    "is_fraud",
    "is_flagged_fraud",
)

# A ledger is consistent if the balance change matches the amount within this tolerance.
LEDGER_TOLERANCE = 1.0


def _is_complete() -> Column:
    return reduce(and_, map(F.isnotnull, MANDATORY_COLUMNS))


def is_valid() -> Column:
    """Check whether a staged payment is valid to load. The whole predicate is pushed down to the Parquet scan."""
    return _is_complete() & (F.col("amount") >= 0)


def reject_reason() -> Column:
    """Return the rejection reason for a staged payment, or null if it is valid."""
    return F.when(~_is_complete(), "missing_value").when(
        F.col("amount") < 0, "negative_amount"
    )


def balance_drain() -> Column:
    """Return the decrease in the sender's balance minus the payment amount.

    This is zero for a consistent outflow and ``-2 * amount`` for a correctly booked inflow.
    """
    return F.expr("(old_balance_org - new_balance_org) - amount")


def log_amount() -> Column:
    """Return the natural logarithm of 1 + amount, or null where it is undefined."""
    return F.log1p("amount")


def is_consistent() -> Column:
    """Check whether ``balance_drain`` is within tolerance. Null if a sender balance is missing."""
    return F.abs("balance_drain") <= LEDGER_TOLERANCE


def sender_emptied() -> Column:
    """Check whether the sender's closing balance is exactly zero."""
    return F.col("new_balance_org") == 0


def receiver_emptied() -> Column:
    """Check whether the receiver's closing balance is exactly zero."""
    return F.col("new_balance_dest") == 0


def label_group() -> Column:
    """Map ``is_fraud`` to the label ``fraud`` or ``non_fraud``."""
    return F.when(F.col("is_fraud"), "fraud").otherwise("non_fraud")
