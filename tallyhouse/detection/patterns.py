"""Account activity over time: transaction velocity, account profiles and pass-through transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import HOURS_PER_DAY
from tallyhouse.functions.reshape import explode_range, stack
from tallyhouse.operators.joins import SAMPLE_FRACTION, hot_keys, lookup, salted_join
from tallyhouse.operators.materialize import materialize
from tallyhouse.schemas import CASH_OUT, TRANSFER

SKEWED_SENDER_THRESHOLD = 5000


def match_transfers_to_cash_outs(
    payments: DataFrame, max_steps: int = HOURS_PER_DAY
) -> DataFrame:
    """Match each transfer to its receiver's first cash-out of the same amount within ``max_steps``.

    Cash-outs are deduplicated to the first per account, amount and step, then joined on time buckets.
    Each transfer has at most two buckets of steps as candidates, regardless of the account's volume.
    """

    def to_bucket(step: Column) -> Column:
        return F.floor(step / (max_steps + 1))

    sent_step = F.col("sent_step")
    transfers = (
        payments.filter(F.col("type_name") == TRANSFER)
        .withColumn("sent_step", F.col("step").cast("long"))
        .selectExpr(
            "payment_id AS transfer_id",
            "name_dest AS account",
            "amount",
            "sent_step",
            "is_fraud",
        )
        .withColumn(
            "block",
            explode_range(to_bucket(sent_step), to_bucket(sent_step + max_steps)),
        )
    )
    cash_outs = (
        payments.filter(F.col("type_name") == CASH_OUT)
        .groupBy(F.col("name_orig").alias("account"), "amount", "step")
        .agg(
            F.min("payment_id").alias("cash_out_id"),
            F.min_by("is_fraud", "payment_id").alias("cash_out_fraud"),
        )
        .withColumn("block", to_bucket(F.col("step")))
    )
    join_keys = ["account", "amount", "block"]
    return (
        salted_join(transfers, cash_outs, join_keys, hot_keys(transfers, join_keys))
        .filter(F.col("step").between(sent_step, sent_step + max_steps))
        .groupBy("transfer_id", "account", "amount")
        .agg(
            F.min_by("cash_out_id", "step").alias("cash_out_id"),
            F.min(F.col("step") - sent_step).cast("int").alias("steps_between"),
            F.min_by(F.col("is_fraud") & F.col("cash_out_fraud"), "step").alias(
                "both_fraud"
            ),
        )
        .select(
            "transfer_id",
            "cash_out_id",
            "account",
            "amount",
            "steps_between",
            "both_fraud",
        )
    )


def compute_sender_velocity(
    payments: DataFrame, busy_from: int = SKEWED_SENDER_THRESHOLD
) -> DataFrame:
    """For each payment, compute the sender's activity in the prior 24 steps and the steps since they last paid.

    Most senders use a single window over their payments. Skewed senders, detected by sampling, would
    overload a task, so their window runs over hourly totals and is joined back to their payments.
    """
    measures = ("1L AS payments", "amount AS paid", "amount AS largest")
    sent = payments.selectExpr("payment_id", "name_orig", "step", *measures)
    sample_counts = sent.sample(SAMPLE_FRACTION, seed=0).groupBy("name_orig").count()
    hot_senders = materialize(
        sample_counts.filter(F.col("count") >= busy_from * SAMPLE_FRACTION).select(
            "name_orig"
        )
    )
    if not hot_senders.rows:
        return _compute_prior_activity(sent, "payment_id")
    hot = () if hot_senders.is_small else hot_keys(sent, ["name_orig"])
    non_skewed, skewed = (
        lookup(sent, hot_senders, ["name_orig"], how, hot=hot)
        for how in ("left_anti", "left_semi")
    )
    keys = ["name_orig", "step"]
    hourly = skewed.groupBy(*keys).agg(
        F.sum("payments").alias("payments"),
        F.sum("paid").alias("paid"),
        F.max("largest").alias("largest"),
    )
    joined = lookup(
        skewed.select("payment_id", *keys),
        materialize(_compute_prior_activity(hourly, *keys)),
        keys,
    )
    return _compute_prior_activity(non_skewed, "payment_id").unionByName(
        joined.drop(*keys)
    )


def _compute_prior_activity(sent: DataFrame, *key_cols: str) -> DataFrame:
    sender_window = Window.partitionBy("name_orig").orderBy("hour")
    lookback_window = sender_window.rangeBetween(-HOURS_PER_DAY, -1)
    previous_step = F.max("step").over(
        sender_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return sent.withColumn("hour", F.col("step").cast("long")).select(
        *key_cols,
        F.coalesce(F.sum("payments").over(lookback_window), F.lit(0)).alias(
            "count_24h"
        ),
        F.coalesce(F.sum("paid").over(lookback_window), F.lit(0.0)).alias("amount_24h"),
        F.max("largest").over(lookback_window).alias("max_amount_24h"),
        (F.col("step") - previous_step).alias("steps_since_last"),
    )


def build_account_profiles(payments: DataFrame) -> DataFrame:
    """Compute each account's sent and received totals, counterparty and fraud counts, and first and last step.

    Payments are pre-aggregated by account pair, which distributes a skewed account across tasks and
    replaces a distinct count of counterparties with a plain count.
    """

    def aggregate_flow(condition: str) -> Column:
        return F.expr(
            f"struct(count_if({condition}) AS count, sum(if({condition}, amount, 0)) AS amount)"
        )

    pair_keys = F.expr("least(name_orig, name_dest) AS a"), F.expr(
        "greatest(name_orig, name_dest) AS b"
    )
    pair_totals = payments.groupBy(*pair_keys).agg(
        aggregate_flow("name_orig <= name_dest").alias("ab"),
        aggregate_flow("name_orig >= name_dest").alias("ba"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    a, b, a_to_b, b_to_a = map(F.col, ("a", "b", "ab", "ba"))
    sides = stack(
        ["account", "sent", "received", "is_first_side"],
        [(a, a_to_b, b_to_a, True), (b, b_to_a, a_to_b, False)],
    )
    return (
        pair_totals.select("*", sides)
        .filter("is_first_side OR a <> b")
        .groupBy("account")
        .agg(
            F.sum("sent.count").alias("sent_count"),
            F.sum("sent.amount").alias("sent_amount"),
            F.sum("received.count").alias("received_count"),
            F.sum("received.amount").alias("received_amount"),
            F.count_if(a != b).alias("counterparties"),
            F.sum("fraud_count").alias("fraud_count"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
    )
