"""Per-group Pearson and Spearman correlation, with p-values and an OLS regression line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import stats
from tallyhouse.operators.ordering import average_ranks


def correlate_rows(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Correlate the columns ``x`` and ``y`` in groups of any size, skipping rows where either is null."""
    complete_pairs = pairs.select(*by, "x", "y").filter(_is_complete_pair())
    return _compute_correlation_stats(average_ranks(complete_pairs, ["x", "y"], by), by)


def correlate_series(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Correlate ``x`` and ``y`` in small groups with one row per calendar period.

    Rows where either is null are skipped. A group with no complete pairs is kept, with null statistics.
    """

    def average_rank(column: str) -> Column:
        window = Window.partitionBy(*by).orderBy(F.asc_nulls_last(column))
        return F.when(
            F.isnotnull(column), (F.rank().over(window) + F.count("*").over(window)) / 2
        )

    masked = pairs.select(
        *by,
        *(
            F.when(_is_complete_pair(), F.col(name).cast("double")).alias(name)
            for name in "xy"
        ),
    )
    return _compute_correlation_stats(
        masked.withColumns({"x_rank": average_rank("x"), "y_rank": average_rank("y")}),
        by,
    )


def _is_complete_pair() -> Column:
    return F.isnotnull("x") & F.isnotnull("y")


def _compute_correlation_stats(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    group_stats = ranked.groupBy(*by).agg(
        F.count("x").alias("n"),
        stats.pearson("x", "y").alias("pearson_r"),
        stats.pearson("x_rank", "y_rank").alias("spearman_r"),
        stats.ols_slope("x", "y").alias("ols_slope"),
        stats.ols_intercept("x", "y").alias("ols_intercept"),
    )
    return group_stats.select(
        *by,
        "n",
        "pearson_r",
        stats.correlation_p_value(F.col("pearson_r"), F.col("n")).alias("pearson_p"),
        "spearman_r",
        stats.correlation_p_value(F.col("spearman_r"), F.col("n")).alias("spearman_p"),
        "ols_slope",
        "ols_intercept",
        F.pow("pearson_r", 2).alias("r_squared"),
    )
