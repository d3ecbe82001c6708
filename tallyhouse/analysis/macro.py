"""Analysis of payments against macroeconomic indicators.

The feed spans one month, too short for monthly indicators to vary, so each day with payments is
mapped to one calendar month. The ordered windows in this module run after payments are aggregated,
so they process only one row per day or date.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import LAST_HIGH_VOLUME_DAY, up_to_day
from tallyhouse.functions.reshape import create_literal_df, stack
from tallyhouse.operators.constraints import require_same_row_count
from tallyhouse.operators.correlation import correlate_series
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize
from tallyhouse.schemas import CASH_OUT, CPI, TRANSFER, UNEMPLOYMENT, USD_PER_EUR

FIRST_MONTH = datetime.date(2019, 1, 1)


def with_calendar_month(
    daily_data: DataFrame, day_col: str, first_month: datetime.date = FIRST_MONTH
) -> DataFrame:
    """Map days to consecutive ``month`` start dates. Expects one row per day; missing days leave no gaps."""
    return daily_data.withColumn(
        "month",
        F.add_months(
            F.lit(first_month), F.row_number().over(Window.orderBy(day_col)) - 1
        ),
    )


def compute_monthly_volumes(payments: DataFrame) -> DataFrame:
    """Count transfers, cash-outs and total payments per day, and map each day to a calendar month."""
    type_name = F.col("type_name")
    daily_counts = payments.groupBy(F.col("sim_day").alias("month_number")).agg(
        F.count_if(type_name == TRANSFER).alias("transfer_count"),
        F.count_if(type_name == CASH_OUT).alias("cash_out_count"),
        F.count("*").alias("total_count"),
    )
    return with_calendar_month(daily_counts, "month_number").select(
        "month_number", "month", *daily_counts.columns[1:]
    )


def pivot_indicators_by_date(observations: DataFrame) -> DataFrame:
    """Pivot ``cpi`` and ``unrate`` by date (as ``month``). ``has_both`` is true if both were observed, even as null."""
    return (
        observations.filter(F.col("series_id").isin(CPI, UNEMPLOYMENT))
        .groupBy(F.col("obs_date").alias("month"))
        .agg(
            F.max(_series_value(CPI)).alias("cpi"),
            F.max(_series_value(UNEMPLOYMENT)).alias("unrate"),
            (F.count("*") == 2).alias("has_both"),
        )
    )


def build_macro_dataset(payments: DataFrame, observations: DataFrame) -> DataFrame:
    """Join :func:`compute_monthly_volumes` to CPI and unemployment. Raise rather than drop a month missing either."""
    volumes = compute_monthly_volumes(payments)
    joined = volumes.join(pivot_indicators_by_date(observations), "month", "left")
    monthly_data = materialize(joined, matched=F.count_if("has_both"))
    require_same_row_count(
        "Joining the indicators to the months",
        monthly_data.rows,
        monthly_data.metrics["matched"],
    )
    return monthly_data.frame.select(*volumes.columns, "cpi", "unrate")


def compute_volume_correlations(monthly_data: DataFrame) -> DataFrame:
    """Correlate transfer volume with CPI and cash-out volume with unemployment in :func:`build_macro_dataset` output."""
    return _indicator_correlations(
        monthly_data, "D1 CPI vs TRANSFER volume", "D2 Unemployment vs CASH_OUT volume"
    )


def compute_early_correlations(
    payments: DataFrame, observations: DataFrame, last_day: int = LAST_HIGH_VOLUME_DAY
) -> DataFrame:
    """Compute the same correlations as :func:`compute_volume_correlations` for the early period only.

    This excludes the sharp drop in volume, which would correlate spuriously with any trending series.
    """
    monthly_data = build_macro_dataset(
        payments.filter(up_to_day(last_day)), observations
    )
    return _indicator_correlations(
        monthly_data, f"D1 (months 1-{last_day})", f"D2 (months 1-{last_day})"
    )


def fit_inflation_regression(payments: DataFrame, observations: DataFrame) -> DataFrame:
    """Regress transfer and cash-out volume on the month-over-month percentage change in CPI."""
    cpi = observations.filter(F.col("series_id") == CPI)
    previous_cpi = cpi.filter("day(obs_date) = 1").selectExpr(
        "add_months(obs_date, 1) AS month", "obs_value AS old"
    )
    inflation = (
        cpi.selectExpr("obs_date AS month", "obs_value AS new")
        .join(previous_cpi, "month")
        .selectExpr("month", "try_divide(new - old, old) * 100 AS inflation")
    )
    monthly_data = compute_monthly_volumes(payments).join(inflation, "month", "left")
    column_pairs = {
        TRANSFER: ("inflation", "transfer_count"),
        CASH_OUT: ("inflation", "cash_out_count"),
    }
    return _correlate(monthly_data, "type_name", column_pairs).drop(
        "spearman_r", "spearman_p", "r_squared"
    )


def adjust_for_inflation(payments: DataFrame, observations: DataFrame) -> DataFrame:
    """Convert amounts to first-month prices and to euros, using the CPI and exchange rate as of each month's start."""
    day_to_month = with_calendar_month(payments.select("sim_day").distinct(), "sim_day")
    indicators = observations.filter(F.col("series_id").isin(CPI, USD_PER_EUR)).select(
        F.col("obs_date").alias("month"),
        _series_value(CPI).alias("cpi"),
        _series_value(USD_PER_EUR).alias("usd_per_eur"),
    )
    # Observations have a null sim_day, so those dated on the 1st sort before that month's row in the forward fill.
    as_of_window = Window.orderBy("month", F.asc_nulls_first("sim_day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rates = (
        day_to_month.unionByName(indicators, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(as_of_window)
                for name in ("cpi", "usd_per_eur")
            }
        )
        .filter("sim_day IS NOT NULL")
        .withColumn("base_cpi", F.first("cpi").over(as_of_window))
    )
    return lookup(payments, materialize(rates), ["sim_day"]).selectExpr(
        "payment_id",
        "month",
        "cpi",
        "usd_per_eur",
        "try_divide(amount * base_cpi, cpi) AS real_amount",
        "try_divide(amount, usd_per_eur) AS amount_eur",
    )


def _series_value(series_id: str) -> Column:
    return F.when(F.col("series_id") == series_id, F.col("obs_value"))


def _indicator_correlations(
    monthly_data: DataFrame, cpi_label: str, unemployment_label: str
) -> DataFrame:
    column_pairs = {
        cpi_label: ("cpi", "transfer_count"),
        unemployment_label: ("unrate", "cash_out_count"),
    }
    return _correlate(monthly_data, "correlation", column_pairs).drop("n")


def _correlate(
    monthly_data: DataFrame, label_col: str, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    rows = [(label, F.col(x), F.col(y)) for label, (x, y) in column_pairs.items()]
    # Add a null (x, y) pair per label so every label appears in the result even when the input is empty.
    placeholders = create_literal_df(
        monthly_data.sparkSession, [label_col], zip(column_pairs)
    )
    stacked = monthly_data.select(stack([label_col, "x", "y"], rows)).unionByName(
        placeholders, allowMissingColumns=True
    )
    return correlate_series(stacked, [label_col])
