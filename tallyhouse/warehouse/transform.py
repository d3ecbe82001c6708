"""Transform staged payments for loading and analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, ledger
from tallyhouse.operators.ordering import number_rows


def with_features(payments_df: DataFrame) -> DataFrame:
    """Cast both fraud labels to boolean, preserving nulls, and add ``balance_drain`` and ``log_amount``."""
    return payments_df.withColumns(
        {
            "is_fraud": F.expr("is_fraud <> 0"),
            "is_flagged_fraud": F.expr("is_flagged_fraud <> 0"),
            "balance_drain": ledger.balance_drain(),
            "log_amount": ledger.log_amount(),
        }
    )


def transform(payments_df: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Add the feature columns and a gapless ``transaction_id`` starting at 1, ordered by ``payment_id``.

    If the payments were already split into ``num_blocks`` blocks by that id, they are partitioned by block.
    """
    return with_features(
        number_rows(payments_df, "payment_id", "transaction_id", blocks=num_blocks)
    )


def prepare_for_analysis(payments_df: DataFrame) -> DataFrame:
    """Return the valid staged payments with their feature columns, ``sim_day`` and ``type_name``.

    Every function in ``analysis`` and ``detection`` that takes a payments DataFrame expects this schema.
    """
    valid_df = with_features(payments_df.filter(ledger.is_valid()))
    return valid_df.withColumn("sim_day", calendar.sim_day()).withColumnRenamed(
        "type", "type_name"
    )
