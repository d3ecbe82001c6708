"""Jobs that join payments to economic indicators, mapping each simulation day to a calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import macro
from tallyhouse.plans._folders import observations, open_output_lake, valid_payments
from tallyhouse.plans._sql import VALID_PAYMENTS
from tallyhouse.session import run_concurrently

# Correlation and regression CTEs over pairs(label, x, y). With r = sin t, the null density of t is proportional to
# cos(t)^(n - 3), so the p-value is a ratio of two integrals, approximated here with the midpoint rule.
_CORRELATED = """ranked AS (
    SELECT *, rank() OVER (PARTITION BY label ORDER BY x) + (count(*) OVER (PARTITION BY label, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY label ORDER BY y) + (count(*) OVER (PARTITION BY label, y) - 1) / 2 AS y_rank
    FROM pairs WHERE x IS NOT NULL
),
fitted AS (
    SELECT label, count(x) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson_r,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman_r,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS ols_slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS ols_intercept
    FROM labels LEFT JOIN ranked USING (label) GROUP BY label
),
angles AS (
    SELECT *, acos(abs(pearson_r) / greatest(abs(pearson_r), 1)) AS a,
           acos(abs(spearman_r) / greatest(abs(spearman_r), 1)) AS b,
           CASE WHEN n >= 3 THEN n - 3 END AS power, (unnest(range(200000)) + 0.5) / 200000 AS u
    FROM fitted
),
correlated AS (
    SELECT label, n, pearson_r, spearman_r, ols_slope, ols_intercept, pearson_r * pearson_r AS r_squared,
           sum(a * pow(sin(a * u), power)) / sum(pi() / 2 * pow(sin(pi() / 2 * u), power)) AS pearson_p,
           sum(b * pow(sin(b * u), power)) / sum(pi() / 2 * pow(sin(pi() / 2 * u), power)) AS spearman_p
    FROM angles GROUP BY ALL
)"""


def _indicator_correlations_sql(
    cpi_label: str, unemployment_label: str, months: str
) -> str:
    return f"""
WITH labels AS (SELECT unnest(['{cpi_label}', '{unemployment_label}']) AS label),
pairs AS (
    SELECT unnest(['{cpi_label}', '{unemployment_label}']) AS label, unnest([cpi, unrate]) AS x,
           unnest([transfer_count, cash_out_count]) AS y
    FROM {months}
),
{_CORRELATED}
SELECT label AS correlation, pearson_r, pearson_p, spearman_r, spearman_p, ols_slope, ols_intercept, r_squared
FROM correlated
"""


def volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers, cash-outs and total payments per simulation day, and map each day to a calendar month."""
    return macro.compute_monthly_volumes(valid_payments(spark, data_dir))


VOLUME_PIVOT_SQL = f"""
WITH {VALID_PAYMENTS}
SELECT sim_day AS month_number,
       (DATE '2019-01-01' + to_months((row_number() OVER (ORDER BY sim_day) - 1)::INT))::DATE AS month,
       count(*) FILTER (type = 'TRANSFER') AS transfer_count, count(*) FILTER (type = 'CASH_OUT') AS cash_out_count,
       count(*) AS total_count
FROM valid GROUP BY sim_day
"""


def macro_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly payment volumes to CPI and unemployment, failing if either is missing for a month."""
    return macro.build_macro_dataset(
        valid_payments(spark, data_dir), observations(spark, data_dir)
    )


MACRO_DATASET_SQL = f"""
SELECT months.*, prices.obs_value AS cpi, jobless.obs_value AS unrate
FROM ({VOLUME_PIVOT_SQL}) months
JOIN macro_observations prices ON prices.obs_date = month AND prices.series_id = 'CPIAUCSL'
JOIN macro_observations jobless ON jobless.obs_date = month AND jobless.series_id = 'UNRATE'
"""


def macro_correlation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the CPI vs. transfer and unemployment vs. cash-out correlations, and the underlying monthly series."""
    lake = open_output_lake(spark, data_dir, out_dir)
    monthly_series = macro_dataset(spark, data_dir)
    report, _ = run_concurrently(
        spark,
        lambda: lake.write_report(
            "macro_correlations",
            macro.compute_volume_correlations(monthly_series),
            ["correlation"],
        ),
        lambda: lake.write_report("macro_series", monthly_series, ["month"]),
    )
    return report


MACRO_CORRELATION_REPORT_SQL = _indicator_correlations_sql(
    "D1 CPI vs TRANSFER volume",
    "D2 Unemployment vs CASH_OUT volume",
    f"({MACRO_DATASET_SQL})",
)


def subperiod_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the indicator correlations for the months before the volume drop, to detect spurious ones."""
    return macro.compute_early_correlations(
        valid_payments(spark, data_dir), observations(spark, data_dir)
    )


SUBPERIOD_CORRELATIONS_SQL = _indicator_correlations_sql(
    "D1 (months 1-18)",
    "D2 (months 1-18)",
    f"({MACRO_DATASET_SQL}) WHERE month_number <= 18",
)


def inflation_volume_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress payment volume on month-over-month CPI change, which removes the trend in the CPI level."""
    return macro.fit_inflation_regression(
        valid_payments(spark, data_dir), observations(spark, data_dir)
    )


INFLATION_VOLUME_REGRESSION_SQL = f"""
WITH labels AS (SELECT unnest(['TRANSFER', 'CASH_OUT']) AS label),
prices AS (FROM macro_observations WHERE series_id = 'CPIAUCSL'),
pairs AS (
    SELECT unnest(['TRANSFER', 'CASH_OUT']) AS label,
           100 * (later.obs_value / nullif(earlier.obs_value, 0) - 1) AS x,
           unnest([transfer_count, cash_out_count]) AS y
    FROM ({VOLUME_PIVOT_SQL})
    JOIN prices later ON later.obs_date = month
    JOIN prices earlier ON earlier.obs_date = month - INTERVAL 1 MONTH
),
{_CORRELATED}
SELECT label AS type_name, n, pearson_r, pearson_p, ols_slope, ols_intercept FROM correlated
"""


def payments_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inflation-adjusted amount and the euro amount of each payment."""
    return macro.adjust_for_inflation(
        valid_payments(spark, data_dir), observations(spark, data_dir)
    )


PAYMENTS_WITH_MACRO_SQL = f"""
WITH {VALID_PAYMENTS},
prices AS (FROM macro_observations WHERE series_id = 'CPIAUCSL' AND obs_value IS NOT NULL),
euros AS (FROM macro_observations WHERE series_id = 'DEXUSEU' AND obs_value IS NOT NULL),
rates AS (
    SELECT month_number AS sim_day, month, prices.obs_value AS cpi, euros.obs_value AS usd_per_eur,
           (SELECT arg_max(obs_value, obs_date) FROM prices WHERE obs_date <= DATE '2019-01-01') AS base
    FROM ({VOLUME_PIVOT_SQL})
    ASOF LEFT JOIN prices ON month >= prices.obs_date
    ASOF LEFT JOIN euros ON month >= euros.obs_date
)
SELECT payment_id, month, cpi, usd_per_eur, amount * base / nullif(cpi, 0) AS real_amount,
       amount / nullif(usd_per_eur, 0) AS amount_eur
FROM valid JOIN rates USING (sim_day)
"""
