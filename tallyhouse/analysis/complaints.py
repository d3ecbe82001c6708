"""Complaint trend analysis. All counts are deduplicated by complaint ID.

Complaints are always aggregated before window functions are applied, so each window partition holds
one row per month for a product or company, regardless of complaint volume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.analysis.macro import pivot_indicators_by_date
from tallyhouse.functions import stats
from tallyhouse.functions.calendar import month_index
from tallyhouse.functions.reshape import explode_range
from tallyhouse.operators.joins import lookup, lookup_each
from tallyhouse.operators.materialize import SizedFrame, checkpoint, materialize
from tallyhouse.schemas import INDICATOR_SERIES
from tallyhouse.session import run_concurrently

BASELINE_MONTHS = 6
SPIKE_DEVIATIONS = 2
SPIKE_MARGIN = 1e-6
MIN_COMPANY_SPIKE = 5
MIN_FORECAST_HISTORY = 24


def count_by(complaints: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct complaints as ``complaint_count``, grouped by ``keys``."""
    return complaints.groupBy(*keys).agg(
        F.count_distinct("complaint_id").alias("complaint_count")
    )


def monthly_counts(complaints: DataFrame, *keys: str) -> DataFrame:
    """Count distinct complaints by ``keys`` and ``month`` received, omitting undated complaints and empty months."""
    dated_complaints = complaints.filter("date_received IS NOT NULL")
    return count_by(
        dated_complaints, *keys, F.trunc("date_received", "month").alias("month")
    )


def get_top_issues(complaints: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the most frequent issues per product. Tied issues share a rank and are all included."""
    rank = F.rank().over(
        Window.partitionBy("product").orderBy(F.desc("complaint_count"))
    )
    ranked = count_by(complaints, "product", "issue").withColumn("issue_rank", rank)
    return ranked.filter(F.col("issue_rank") <= max_rank).select(
        "product", "issue_rank", "issue", "complaint_count"
    )


def detect_monthly_spikes(counts: DataFrame, include_current: bool = True) -> DataFrame:
    """Return the per-product :func:`monthly_counts` rows that exceed their rolling ``threshold``.

    The baseline is the latest six months with data. When it includes the current month, the z-score
    cannot exceed 2.04, so spikes only ever exceed the threshold by a small margin.
    """
    frame_end = 0 if include_current else -1
    baseline_window = (
        Window.partitionBy("product")
        .orderBy("month")
        .rowsBetween(frame_end - BASELINE_MONTHS + 1, frame_end)
    )
    flagged = _with_spike_flag(
        counts.withColumn("months", F.count("*").over(baseline_window)), baseline_window
    )
    return flagged.filter(
        F.col("is_spike") & (F.col("months") == BASELINE_MONTHS)
    ).select(*counts.columns, "threshold")


def with_indicators(monthly_data: DataFrame, observations: DataFrame) -> DataFrame:
    """Left join the ``cpi`` and ``unrate`` observations dated exactly on ``month``. Unmatched rows get nulls."""
    indicators = materialize(pivot_indicators_by_date(observations))
    return lookup(monthly_data, indicators, ["month"], "left").select(
        *monthly_data.columns, "cpi", "unrate"
    )


def detect_seasonal_spikes(complaints: DataFrame) -> DataFrame:
    """Return all seasonally adjusted monthly counts per product, flagging spikes against the previous six months."""
    product_window = Window.partitionBy("product")
    season_window = product_window.orderBy(F.month("month")).rangeBetween(0, 0)
    baseline_window = product_window.orderBy("month").rowsBetween(-BASELINE_MONTHS, -1)
    mean_count = F.avg("complaint_count")
    adjusted = F.col("adjusted_count")
    threshold = F.avg(adjusted).over(
        baseline_window
    ) + SPIKE_DEVIATIONS * F.stddev_samp(adjusted).over(baseline_window)
    return (
        monthly_counts(complaints, "product")
        .withColumn(
            "seasonal_index",
            mean_count.over(season_window) / mean_count.over(product_window),
        )
        .withColumn(
            "adjusted_count", F.col("complaint_count") / F.col("seasonal_index")
        )
        .withColumn(
            "threshold",
            F.when(F.count("*").over(baseline_window) == BASELINE_MONTHS, threshold),
        )
        .withColumn(
            "is_spike",
            F.coalesce(adjusted - F.col("threshold") > SPIKE_MARGIN, F.lit(False)),
        )
    )


def detect_company_spikes(complaints: DataFrame) -> DataFrame:
    """Return each company's monthly spikes relative to the previous six calendar months, with the top issue."""
    top_issue = F.min(
        F.when(F.isnotnull("issue"), F.struct(-F.col("complaint_count"), "issue"))
    )["issue"]
    company_counts = materialize(
        monthly_counts(complaints.filter("company IS NOT NULL"), "company", "issue")
        .groupBy("company", "month")
        .agg(
            F.sum("complaint_count").alias("complaint_count"),
            top_issue.alias("top_issue"),
        ),
        first_month=F.min(month_index("month")),
    )
    baseline_window = (
        Window.partitionBy("company")
        .orderBy(month_index("month"))
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    has_history = month_index("month") - BASELINE_MONTHS >= F.lit(
        company_counts.metrics["first_month"]
    )
    return (
        _with_spike_flag(company_counts.frame, baseline_window)
        .filter(
            F.col("is_spike")
            & has_history
            & (F.col("complaint_count") >= MIN_COMPANY_SPIKE)
        )
        .select("company", "month", "complaint_count", "threshold", "top_issue")
    )


def compute_resolution_shares(complaints: DataFrame) -> DataFrame:
    """Compute each resolution's share of complaints per company and product, alongside its market-wide share."""
    counts = checkpoint(count_by(complaints, "company", "product", "resolution"))
    group_keys = {
        "of_company": ["company", "product"],
        "alike": ["product", "resolution"],
        "of_all": ["product"],
    }

    def compute_totals(name: str) -> SizedFrame:
        return materialize(
            counts.groupBy(*group_keys[name]).agg(F.sum("complaint_count").alias(name))
        )

    totals = run_concurrently(
        complaints.sparkSession, *(partial(compute_totals, name) for name in group_keys)
    )
    return lookup_each(
        counts, list(zip(totals, group_keys.values(), strict=True)), null_safe=True
    ).select(
        *counts.columns,
        stats.percent(F.col("complaint_count"), F.col("of_company")).alias(
            "company_pct"
        ),
        stats.percent(F.col("alike"), F.col("of_all")).alias("market_pct"),
    )


def compute_indicator_correlations(
    complaints: DataFrame, observations: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Correlate each product's monthly count with each indicator's monthly mean, lagged 0 to ``max_lag`` months."""
    monthly_means = (
        observations.filter(F.col("series_id").isin(*INDICATOR_SERIES))
        .groupBy("series_id", F.trunc("obs_date", "month").alias("observed_month"))
        .agg(stats.mean("obs_value").alias("x"))
    )
    return (
        monthly_counts(complaints, "product")
        .withColumn("series_id", F.explode(F.lit(list(INDICATOR_SERIES))))
        .withColumn("lag_months", explode_range(0, max_lag))
        .withColumn("observed_month", F.add_months("month", -F.col("lag_months")))
        .join(monthly_means, ["series_id", "observed_month"], "left")
        .withColumn("y", F.when(F.isnotnull("x"), F.col("complaint_count")))
        .groupBy("product", "series_id", "lag_months")
        .agg(F.count("x").alias("n"), stats.pearson("x", "y").alias("pearson_r"))
    )


def forecast(complaints: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each product's next ``horizon`` months using a linear trend and month-of-year fixed effects.

    The least-squares fit has a closed form: the slope pools the covariances within each month of
    the year, and each month's fitted line passes through that month's means.
    """
    product_window = Window.partitionBy("product")
    gap = F.coalesce(
        month_index(F.lead("month").over(product_window.orderBy("month")))
        - month_index("month"),
        F.lit(1),
    )
    zero_filled_counts = (
        monthly_counts(complaints, "product")
        .withColumn("gap", gap)
        .withColumn("skipped", explode_range(0, F.col("gap") - 1))
        .selectExpr(
            "product",
            "add_months(month, skipped) AS month",
            "if(skipped = 0, complaint_count, 0) AS y",
        )
        .withColumn("t", month_index("month"))
    )
    seasonal_stats = zero_filled_counts.groupBy(
        "product", F.month("month").alias("month_of_year")
    ).agg(
        F.count("*").alias("months"),
        F.max("month").alias("last_month"),
        F.avg("t").alias("mean_t"),
        F.avg("y").alias("mean_y"),
        F.regr_sxy("y", "t").alias("sxy"),
        F.regr_sxx("y", "t").alias("sxx"),
    )
    fitted = seasonal_stats.withColumns(
        {
            "months": F.sum("months").over(product_window),
            "last_month": F.max("last_month").over(product_window),
            "monthly_trend": F.try_divide(
                F.sum("sxy").over(product_window), F.sum("sxx").over(product_window)
            ),
        }
    )
    prediction = F.col("mean_y") + F.col("monthly_trend") * (
        month_index("month") - F.col("mean_t")
    )
    return (
        fitted.filter(F.col("months") >= MIN_FORECAST_HISTORY)
        .withColumn("ahead", explode_range(1, horizon))
        .withColumn("month", F.add_months("last_month", "ahead"))
        .filter(F.month("month") == F.col("month_of_year"))
        .select("product", "month", prediction.alias("forecast"), "monthly_trend")
    )


def _with_spike_flag(counts: DataFrame, baseline_window: WindowSpec) -> DataFrame:
    """Add ``threshold`` and ``is_spike`` columns, treating months missing from the baseline window as 0.

    Counts often equal their threshold exactly, so the comparison is squared and cross-multiplied into
    integer arithmetic to avoid floating-point rounding errors.
    """
    n, k = BASELINE_MONTHS, SPIKE_DEVIATIONS
    count = F.col("complaint_count").cast("decimal(18, 0)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    sum_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    scaled_excess = F.col("excess")
    scaled_variance = F.col("spread")
    baseline_stats = {
        "total": total,
        "excess": n * count - total,
        "spread": n * sum_squares - total * total,
    }
    return counts.withColumns(baseline_stats).select(
        *counts.columns,
        (
            F.col("total").cast("double") / n
            + k * F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))
        ).alias("threshold"),
        (
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess * (n - 1) > scaled_variance * (k * k * n))
        ).alias("is_spike"),
    )
