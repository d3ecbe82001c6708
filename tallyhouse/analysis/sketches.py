"""Single-pass approximate aggregations that use fixed-size sketches to avoid large shuffles."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.fraud import DRAIN_QUANTILES
from tallyhouse.functions.reshape import stack
from tallyhouse.operators.sketching import group_for_partial_merge, merged_quantiles

# A KLL sketch of this size has a standard error of about 0.00014 in rank.
KLL_PRECISION = 8192
# HyperLogLog with 2^15 registers estimates distinct counts with a standard error of 0.6%.
HLL_PRECISION = 15


def estimate_drain_cutoffs(payments: DataFrame) -> DataFrame:
    """Estimate percentile cutoffs of absolute drain per type and overall. Overall rows have a null ``type_name``."""
    rows = [
        (level, F.col("n"), F.col("cutoffs")[index])
        for index, level in enumerate(DRAIN_QUANTILES)
    ]
    return (
        group_for_partial_merge(
            payments.filter("balance_drain IS NOT NULL"), "type_name"
        )
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double(F.abs("balance_drain"), KLL_PRECISION).alias(
                "sketch"
            ),
        )
        .rollup("type_name")
        .agg(
            F.sum("n").alias("n"),
            merged_quantiles("sketch", KLL_PRECISION, DRAIN_QUANTILES.values()).alias(
                "cutoffs"
            ),
        )
        .select("type_name", stack(["level_name", "n", "cutoff"], rows))
    )


def estimate_active_accounts(payments: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct account counts."""

    def build_sketch(account_col: str) -> Column:
        # Hash the names first: sketches skip empty strings, but an empty name still counts as an account.
        return F.hll_sketch_agg(F.xxhash64(account_col), HLL_PRECISION)

    def estimate_rolling_accounts(frame_start: int) -> Column:
        window = Window.orderBy("sim_day").rangeBetween(frame_start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window))

    return (
        group_for_partial_merge(payments, "sim_day")
        .agg(
            F.count("*").alias("n"),
            F.hll_union(build_sketch("name_orig"), build_sketch("name_dest")).alias(
                "accounts"
            ),
        )
        .groupBy("sim_day")
        .agg(
            F.sum("n").alias("transaction_count"),
            F.hll_union_agg("accounts").alias("accounts"),
        )
        .select(
            "sim_day",
            "transaction_count",
            F.hll_sketch_estimate("accounts").alias("accounts_day"),
            estimate_rolling_accounts(-6).alias("accounts_7d"),
            estimate_rolling_accounts(Window.unboundedPreceding).alias(
                "accounts_to_date"
            ),
        )
    )


def find_frequent_receivers(staged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every receiver with at least ``min_share`` of all payments, and none with less than half that share.

    The frequent-items sketch never underestimates. It overestimates by at most 3.5 / ``max_items_tracked``
    of all payments, and is sized to keep that error below a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(14 / min_share)
    # Group by a constant key so empty partitions do not emit an empty combined sketch, which makes Spark fail.
    return (
        group_for_partial_merge(staged.filter("name_dest IS NOT NULL"))
        .agg(
            F.count("*").alias("n"),
            F.expr(
                f"approx_top_k_accumulate(name_dest, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("total_count"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_count",
        )
        .filter(F.col("count") >= F.col("total_count") * (0.75 * min_share))
        .selectExpr("item AS name_dest", "count AS estimated_count", "total_count")
    )
