"""Payment volume over time.

These aggregations operate on *totals*: rows with ``step``, ``type_name`` and the additive ``MEASURES``.
Individual payments and the warehouse's hourly aggregates produce the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, stats

MEASURES = {
    "transaction_count": "1L",
    "total_amount": "amount",
    "fraud_count": "bigint(is_fraud)",
}


def select_measures(payments: DataFrame) -> DataFrame:
    """Project each payment to the totals schema without aggregating."""
    return payments.selectExpr(
        "step", "type_name", *(f"{expr} AS {name}" for name, expr in MEASURES.items())
    )


def aggregate_totals(totals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the measures by ``group_cols``."""
    return totals.groupBy(*group_cols).agg(*_sum_measures())


def hourly_totals(totals: DataFrame) -> DataFrame:
    """Sum the measures by step and type. Supports batch and streaming input."""
    return aggregate_totals(totals, "step", "type_name")


def daily_totals(totals: DataFrame) -> DataFrame:
    """Sum the measures by day and type. All three daily series derive from this single scan."""
    return aggregate_totals(totals, calendar.sim_day().alias("sim_day"), "type_name")


def daily_volume(daily: DataFrame) -> DataFrame:
    """Return the payment count per day and type from the output of :func:`daily_totals`."""
    return daily.select("sim_day", "type_name", "transaction_count")


def daily_mean_amount(daily: DataFrame) -> DataFrame:
    """Return the mean amount per day and type from the output of :func:`daily_totals`."""
    return daily.selectExpr(
        "sim_day", "type_name", "total_amount / transaction_count AS mean_amount"
    )


def daily_fraud(daily: DataFrame) -> DataFrame:
    """Return the fraud count per day from any totals with a ``sim_day``, omitting days without fraud."""
    return aggregate_totals(daily.filter("fraud_count > 0"), "sim_day").select(
        "sim_day", "fraud_count"
    )


def stack_daily_series(daily: DataFrame) -> DataFrame:
    """Union the three daily series into a long-format table, labelled by ``series_name``."""

    def to_series(
        name: str, df: DataFrame, type_expr: str, value_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS series_name",
            "sim_day",
            type_expr,
            f"double({value_col}) AS value",
        )

    return (
        to_series("volume", daily_volume(daily), "type_name", "transaction_count")
        .unionByName(
            to_series(
                "mean_amount", daily_mean_amount(daily), "type_name", "mean_amount"
            )
        )
        .unionByName(
            to_series(
                "fraud", daily_fraud(daily), "string(NULL) AS type_name", "fraud_count"
            )
        )
    )


def build_calendar_cube(totals: DataFrame) -> DataFrame:
    """Build a cube of volume and fraud by week, hour of day and type. A null dimension marks a subtotal.

    The cube expands each input row eightfold, so the input is pre-aggregated to hourly totals.
    """
    return (
        hourly_totals(totals)
        .withColumns(
            {"sim_week": calendar.sim_week(), "hour_of_day": calendar.hour_of_day()}
        )
        .cube("sim_week", "hour_of_day", "type_name")
        .agg(*_sum_measures())
        .withColumn(
            "fraud_rate",
            stats.percent(F.col("fraud_count"), F.col("transaction_count")),
        )
    )


def _sum_measures() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in MEASURES]
