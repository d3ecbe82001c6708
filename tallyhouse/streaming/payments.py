"""Streaming load, aggregation, deduplication and fraud detection for staged payments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyhouse.analysis.volumes import select_measures, hourly_totals
from tallyhouse.detection import rules
from tallyhouse.functions.reshape import explode_range
from tallyhouse.schemas import OUTFLOW_TYPES, PAYMENT, PAYMENT_VALUES
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming import runner
from tallyhouse.warehouse.load import get_invalid_payments
from tallyhouse.warehouse.transform import prepare_for_analysis

PROBE_AMOUNT_THRESHOLD = 10
DRAIN_AMOUNT_THRESHOLD = 100_000


def load(
    staged_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append each payment exactly once to ``loaded_payments`` or ``rejected_payments``, and return both tables."""

    def split_by_validity(payments_df: DataFrame) -> dict[str, DataFrame]:
        loaded_df = prepare_for_analysis(payments_df).withColumnRenamed(
            "type_name", "type"
        )
        return {
            "loaded_payments": loaded_df,
            "rejected_payments": get_invalid_payments(payments_df),
        }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.write_micro_batch(lake, split_by_validity(batch_df), batch_id)

    runner.run_query(
        staged_df.writeStream.foreachBatch(write_batch),
        lake,
        "load_payments",
        trigger_interval,
    )
    loaded_df, rejected_df = (
        lake.read_all_batches(table, df.schema)
        for table, df in split_by_validity(staged_df).items()
    )
    return loaded_df, rejected_df


def maintain_hourly_totals(
    staged_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> DataFrame:
    """Write a snapshot of ``hourly_volume`` after each micro-batch. The state holds one row per hour and type."""
    table = "hourly_volume"
    totals_df = hourly_totals(select_measures(prepare_for_analysis(staged_df)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.write_batch(table, batch_df, batch_id)

    runner.run_query(
        totals_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        lake,
        table,
        trigger_interval,
    )
    return lake.read_latest_batch(table, totals_df.schema)


def deduplicate_payments(
    staged_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> DataFrame:
    """Deduplicate payments on all columns except the id, appending the first occurrence to ``distinct_payments``.

    A single ``dropDuplicates`` would send all duplicates of a payment to one task, so a salted pass runs first
    to reduce skew.
    """
    table = "distinct_payments"
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_doubles = {
        field.name: F.col(field.name) + 0.0
        for field in PAYMENT_VALUES
        if field.dataType == DoubleType()
    }
    salt = F.pmod(
        F.hash("payment_id"), F.lit(runner.get_state_partition_count(lake, table))
    )
    salted_df = staged_df.withColumns(normalized_doubles).select(
        *PAYMENT_VALUES.names, salt.alias("salt")
    )
    deduplicated_df = (
        salted_df.dropDuplicates().dropDuplicates(PAYMENT_VALUES.names).drop("salt")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.write_batch(table, batch_df, batch_id)

    runner.run_query(
        deduplicated_df.writeStream.foreachBatch(write_batch),
        lake,
        table,
        trigger_interval,
    )
    return lake.read_all_batches(table, PAYMENT_VALUES)


def detect_rule_alerts(
    staged_df: DataFrame, thresholds: rules.RuleThresholds
) -> DataFrame:
    """Return the payments, valid or not, that trigger at least two fraud rules. This is stateless."""
    flagged_df = rules.apply_rules(
        staged_df.withColumnRenamed("type", "type_name"), thresholds
    )
    return flagged_df.filter("is_alert").select(
        "payment_id", *rules.RULES, "flag_count"
    )


def detect_probe_then_drain(
    staged_df: DataFrame, num_state_partitions: int
) -> DataFrame:
    """Return large outflows whose sender made a small purchase (a probe) in the same or the previous step.

    The two events may arrive in either order. Probes are deduplicated by sender and covered step, so an
    outflow matches at most once. The join key is salted to spread a sender's rows across state partitions.
    More salts reduce skew from hot senders but replicate each probe more often, so the salt count scales
    with the square root of the partition count.
    """
    num_salts = min(
        num_state_partitions, math.ceil(4 * math.sqrt(num_state_partitions))
    )
    amount, hour = F.col("amount"), F.col("hour")
    payments_df = staged_df.filter(
        "step IS NOT NULL AND name_orig IS NOT NULL"
    ).withColumns(
        {
            "hour": F.col("step").cast("long"),
            "salt": F.pmod(F.hash("payment_id"), num_salts),
        }
    )
    outflows_df = payments_df.filter(
        F.col("type").isin(*OUTFLOW_TYPES) & (amount > DRAIN_AMOUNT_THRESHOLD)
    )
    probes_df = (
        payments_df.filter(
            (F.col("type") == PAYMENT)
            & (amount > 0)
            & (amount < PROBE_AMOUNT_THRESHOLD)
        )
        .select("name_orig", explode_range(hour, hour + 1).alias("hour"), "salt")
        .dropDuplicates()
        .dropDuplicates(["name_orig", "hour"])
        .withColumn("salt", explode_range(0, num_salts - 1))
    )
    alerts_df = outflows_df.join(probes_df, ["name_orig", "hour", "salt"])
    return alerts_df.select("payment_id", "name_orig", "step", "amount")
