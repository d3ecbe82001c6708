"""Jobs that profile valid payments: volumes, amounts and balances."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import amounts, balances, sketches, volumes
from tallyhouse.functions.calendar import sim_day
from tallyhouse.operators.materialize import checkpoint
from tallyhouse.plans._folders import (
    sort_and_maybe_write_report,
    open_output_lake,
    payment_totals,
    valid_payments,
    volume_series,
)
from tallyhouse.plans._sql import VALID_PAYMENTS
from tallyhouse.session import run_concurrently


def _daily_series(
    spark: SparkSession, data_dir: str, series: Callable, *order: str
) -> DataFrame:
    return volume_series(
        spark,
        data_dir,
        lambda totals_df: series(volumes.daily_totals(totals_df)),
        *order,
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by day and transaction type."""
    return _daily_series(spark, data_dir, volumes.daily_volume, "sim_day", "type_name")


DAILY_VOLUME_SQL = f"""
WITH {VALID_PAYMENTS} SELECT sim_day, type AS type_name, count(*) AS transaction_count FROM valid GROUP BY ALL
"""


def daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent payments by day, omitting days with no fraud."""
    return volume_series(
        spark,
        data_dir,
        lambda totals_df: volumes.daily_fraud(
            totals_df.withColumn("sim_day", sim_day())
        ),
        "sim_day",
    )


DAILY_FRAUD_SQL = f"WITH {VALID_PAYMENTS} SELECT sim_day, count(*) AS fraud_count FROM valid WHERE fraud GROUP BY ALL"


def daily_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount by day and transaction type."""
    return _daily_series(
        spark, data_dir, volumes.daily_mean_amount, "sim_day", "type_name"
    )


DAILY_MEAN_AMOUNT_SQL = f"""
WITH {VALID_PAYMENTS} SELECT sim_day, type AS type_name, avg(amount) AS mean_amount FROM valid GROUP BY ALL
"""


def daily_series_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily volume, fraud count and mean amount as chart data from one scan, and return them in long format."""
    write_report = open_output_lake(spark, data_dir, out_dir).write_report
    daily_df = checkpoint(volumes.daily_totals(payment_totals(spark, data_dir)))
    run_concurrently(
        spark,
        partial(
            write_report,
            "daily_volume",
            volumes.daily_volume(daily_df),
            ["sim_day", "type_name"],
        ),
        partial(
            write_report, "daily_fraud", volumes.daily_fraud(daily_df), ["sim_day"]
        ),
        partial(
            write_report,
            "daily_mean_amount",
            volumes.daily_mean_amount(daily_df),
            ["sim_day", "type_name"],
        ),
    )
    return volumes.stack_daily_series(daily_df)


DAILY_SERIES_REPORT_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT 'volume' AS series_name, sim_day, type AS type_name, count(*)::DOUBLE AS value FROM valid GROUP BY ALL
UNION ALL SELECT 'mean_amount', sim_day, type, avg(amount) FROM valid GROUP BY ALL
UNION ALL SELECT 'fraud', sim_day, NULL, count(*) FROM valid WHERE fraud GROUP BY sim_day
"""


def fraud_calendar_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume and fraud rate by week, hour of day and transaction type, with all subtotals."""
    return volumes.build_calendar_cube(payment_totals(spark, data_dir))


FRAUD_CALENDAR_CUBE_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT (step - 1) // 168 + 1 AS sim_week, (step - 1) % 24 AS hour_of_day, type AS type_name,
       count(*) AS transaction_count, sum(amount) AS total_amount, count(*) FILTER (fraud) AS fraud_count,
       100 * avg(fraud::INT) AS fraud_rate
FROM valid GROUP BY CUBE (sim_week, hour_of_day, type_name) HAVING count(*) > 0
"""


def log_amounts_for_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log amount of every transfer and cash-out."""
    return amounts.get_log_amounts(valid_payments(spark, data_dir))


LOG_AMOUNTS_FOR_TYPES_SQL = f"""
WITH {VALID_PAYMENTS} SELECT payment_id, type AS type_name, log_amount FROM valid WHERE type IN ('TRANSFER', 'CASH_OUT')
"""


def log_amount_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, skewness and range of transfer and cash-out log amounts."""
    return amounts.compute_log_amount_moments(valid_payments(spark, data_dir))


LOG_AMOUNT_MOMENTS_SQL = f"""
SELECT type_name, count(*) AS n, avg(v) AS mean, if(min(v) < max(v), 1, 0) * stddev_samp(v) AS sd,
       CASE WHEN min(v) < max(v) THEN skewness(centred) END AS skew, min(v) AS low, max(v) AS high
FROM (SELECT type_name, log_amount AS v, v - avg(v) OVER (PARTITION BY type_name) AS centred
      FROM ({LOG_AMOUNTS_FOR_TYPES_SQL}))
GROUP BY type_name
"""


def amount_distribution_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit normal distributions to transfer and cash-out log amounts, and write the density curves as chart data."""
    curves_df = amounts.fit_normal_distribution(valid_payments(spark, data_dir))
    return open_output_lake(spark, data_dir, out_dir).write_report(
        "amount_distribution", curves_df, ["type_name", "point_no"]
    )


AMOUNT_DISTRIBUTION_REPORT_SQL = f"""
SELECT type_name, point_no::INT AS point_no, n, mean AS mean_log, sd AS sd_log, skew AS skew_log,
       low + (high - low) * point_no / 199 AS x,
       exp(-pow((x - mean) / nullif(sd, 0), 2) / 2) / (sd * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(200)) AS point_no FROM ({LOG_AMOUNT_MOMENTS_SQL}))
"""


def kde_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute kernel density estimates of transfer and cash-out log amounts, for comparison with the normal fits."""
    curves_df = amounts.estimate_kernel_density(valid_payments(spark, data_dir))
    return sort_and_maybe_write_report(
        spark, data_dir, out_dir, "amount_density", curves_df, ["type_name", "point_no"]
    )


def sample_per_type(
    spark: SparkSession,
    data_dir: str,
    size: int = amounts.PLOT_SAMPLE_SIZE,
    seed: int = amounts.PLOT_SAMPLE_SEED,
) -> DataFrame:
    """Draw a reproducible sample of transfers and cash-outs, stratified by type, for distribution plots."""
    return amounts.sample_for_plot(valid_payments(spark, data_dir), size, seed)


def normality_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-type log amount statistics to check whether a z > 3 cutoff flags the share expected under normality."""
    return amounts.compute_normality_diagnostics(valid_payments(spark, data_dir))


NORMALITY_DIAGNOSTICS_SQL = f"""
WITH {VALID_PAYMENTS},
scored AS (
    SELECT type, log_amount AS v,
           CASE WHEN min(v) OVER t < max(v) OVER t THEN (v - avg(v) OVER t) / stddev_samp(v) OVER t END AS z
    FROM valid WINDOW t AS (PARTITION BY type)
)
SELECT type AS type_name, count(*) AS n, kurtosis(z) AS excess_kurtosis, 100 * avg((z > 3)::INT) AS pct_above_z3,
       quantile_cont(v, 0.999) AS p999
FROM scored GROUP BY type
"""


def daily_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of the amount by day and transaction type."""
    return amounts.compute_daily_quantiles(valid_payments(spark, data_dir))


DAILY_AMOUNT_QUANTILES_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT sim_day, type AS type_name, count(*) AS transaction_count, quantile_cont(amount, 0.5) AS median_amount,
       quantile_cont(amount, 0.95) AS p95_amount, quantile_cont(amount, 0.999) AS p999_amount
FROM valid GROUP BY ALL
"""


def amount_drift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-type amount drift between the high- and low-volume periods with the Kolmogorov-Smirnov statistic."""
    return amounts.compute_period_drift(valid_payments(spark, data_dir))


AMOUNT_DRIFT_BY_PERIOD_SQL = f"""
WITH {VALID_PAYMENTS},
cumulative AS (
    SELECT type, count(*) FILTER (sim_day <= 18) OVER upto AS early, count(*) FILTER (sim_day > 18) OVER upto AS late,
           count(*) FILTER (sim_day <= 18) OVER whole AS early_count,
           count(*) FILTER (sim_day > 18) OVER whole AS late_count
    FROM valid WINDOW whole AS (PARTITION BY type), upto AS (PARTITION BY type ORDER BY amount)
)
SELECT type AS type_name, early_count, late_count,
       max(abs(early / nullif(early_count, 0) - late / nullif(late_count, 0))) AS max_cdf_gap
FROM cumulative GROUP BY type, early_count, late_count
"""


def clipped_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-type amount thresholds, using sigma clipping so that outliers do not inflate them."""
    return amounts.compute_sigma_clipped_thresholds(valid_payments(spark, data_dir))


def amount_balance_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-type Pearson and Spearman correlations and an OLS fit of amount against sender opening balance."""
    return amounts.compute_balance_correlations(valid_payments(spark, data_dir))


AMOUNT_BALANCE_CORRELATIONS_SQL = f"""
WITH {VALID_PAYMENTS},
ranked AS (
    SELECT type, old_balance_org AS x, amount AS y,
           rank() OVER (PARTITION BY type ORDER BY x) + (count(*) OVER (PARTITION BY type, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY type ORDER BY y) + (count(*) OVER (PARTITION BY type, y) - 1) / 2 AS y_rank
    FROM valid WHERE x IS NOT NULL
)
SELECT type AS type_name, count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson_r,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman_r,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS ols_slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS ols_intercept,
       pearson_r * pearson_r AS r_squared
FROM ranked GROUP BY type
"""


def inconsistent_balance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of payments whose sender balance change does not match the amount."""
    return balances.compute_inconsistency_rate(valid_payments(spark, data_dir))


INCONSISTENT_BALANCE_PCT_SQL = f"""
WITH {VALID_PAYMENTS} SELECT 100 * count(*) FILTER (abs(drain) > 1) / nullif(count(*), 0) AS pct_inconsistent FROM valid
"""


def balance_drain_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a trimmed histogram of the balance drain as chart data, including the inconsistency rate."""
    histogram_df = balances.compute_drain_histogram(valid_payments(spark, data_dir))
    return open_output_lake(spark, data_dir, out_dir).write_report(
        "balance_drain", histogram_df, ["bin_no"]
    )


BALANCE_DRAIN_REPORT_SQL = f"""
WITH {VALID_PAYMENTS},
kept AS (SELECT drain FROM valid WHERE drain >= (SELECT quantile_cont(drain, 0.01) FROM valid)),
span AS (
    SELECT if(min(drain) = max(drain), 0.5, 0) AS margin, min(drain) - margin AS low, max(drain) + margin AS high
    FROM kept HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * ((high - low) / 100) AS lower_edge,
           if(bin_no = 100, high, low + bin_no * ((high - low) / 100)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 101)) AS bin_no FROM span)
)
SELECT *,
       (SELECT count(*) FROM kept WHERE drain >= lower_edge AND (drain < upper_edge OR bin_no = 100))
           AS transaction_count,
       ({INCONSISTENT_BALANCE_PCT_SQL}) AS pct_inconsistent
FROM bins
"""


def ledger_diagnostics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down balance inconsistencies per type: true mismatches, inflows and unpopulated balances."""
    return balances.compute_diagnostics_by_type(valid_payments(spark, data_dir))


LEDGER_DIAGNOSTICS_BY_TYPE_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT type AS type_name, count(*) AS transaction_count,
       100 * count(*) FILTER (abs(drain) > 1) / count(*) AS pct_inconsistent,
       100 * count(*) FILTER (abs(old_balance_org + amount - new_balance_org) < 0.005) / count(*)
           AS pct_inflow_identity,
       100 * count(*) FILTER (old_balance_org = 0 AND new_balance_org = 0 AND amount > 0) / count(*) AS pct_unpopulated
FROM valid GROUP BY type
"""


def drain_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare balance consistency between fraudulent and non-fraudulent payments."""
    return balances.profile_drain_by_label(valid_payments(spark, data_dir))


DRAIN_PROFILE_BY_LABEL_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT if(fraud, 'fraud', 'non_fraud') AS group_name,
       100 * count(*) FILTER (abs(drain) <= 1) / count(*) AS pct_consistent,
       median(drain) AS median_drain, min(drain) AS min_drain, max(drain) AS max_drain
FROM valid GROUP BY fraud
"""


def approx_drain_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentile cutoffs of the absolute balance drain, per type and overall, in a single scan."""
    return sketches.estimate_drain_cutoffs(valid_payments(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of active accounts."""
    return sketches.estimate_active_accounts(valid_payments(spark, data_dir))
