"""Jobs that analyze complaint trends by product and company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis import complaints
from tallyhouse.operators.ordering import sorted_summary
from tallyhouse.plans._folders import (
    all_complaints,
    in_scope_complaints,
    observations,
    open_output_lake,
)
from tallyhouse.plans._sql import IN_SCOPE_COMPLAINTS, MONTHLY_COMPLAINTS


def monthly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by in-scope product and month."""
    counts = complaints.monthly_counts(in_scope_complaints(spark, data_dir), "product")
    return sorted_summary(counts, F.asc_nulls_last("month"), "product")


MONTHLY_COMPLAINTS_SQL = f"WITH {MONTHLY_COMPLAINTS} SELECT * FROM monthly"


def complaint_top_issues_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five most frequent issues for each in-scope product, including ties."""
    top_issues = complaints.get_top_issues(in_scope_complaints(spark, data_dir))
    lake = open_output_lake(spark, data_dir, out_dir)
    return lake.write_report(
        "complaint_top_issues", top_issues, ["product", "issue_rank", "issue"]
    )


COMPLAINT_TOP_ISSUES_REPORT_SQL = f"""
WITH {IN_SCOPE_COMPLAINTS}
SELECT product, (rank() OVER (PARTITION BY product ORDER BY count(*) DESC))::INT AS issue_rank, issue,
       count(*) AS complaint_count
FROM kept GROUP BY product, issue QUALIFY issue_rank <= 5
"""


def complaint_spike_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Write monthly complaint counts per product and a spike report enriched with CPI and unemployment."""
    lake = open_output_lake(spark, data_dir, out_dir)
    counts = complaints.monthly_counts(in_scope_complaints(spark, data_dir), "product")
    counts = lake.write_report(
        "monthly_complaints", counts, [F.asc_nulls_last("month"), "product"]
    )
    spikes = complaints.with_indicators(
        complaints.detect_monthly_spikes(counts, include_current),
        observations(spark, data_dir),
    )
    return lake.write_report("complaint_spikes", spikes, ["product", "month"])


COMPLAINT_SPIKE_REPORT_SQL = f"""
WITH {MONTHLY_COMPLAINTS},
tested AS (
    SELECT *, avg(complaint_count) OVER six + 2 * stddev_samp(complaint_count) OVER six AS threshold
    FROM monthly WINDOW six AS (PARTITION BY product ORDER BY month ROWS 5 PRECEDING)
    QUALIFY count(*) OVER six = 6
)
SELECT *, (SELECT obs_value FROM macro_observations WHERE obs_date = month AND series_id = 'CPIAUCSL') AS cpi,
       (SELECT obs_value FROM macro_observations WHERE obs_date = month AND series_id = 'UNRATE') AS unrate
FROM tested WHERE complaint_count > threshold + 1e-9
"""


def seasonal_complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly spikes against a seasonally adjusted baseline, so normal seasonal peaks are not flagged."""
    return complaints.detect_seasonal_spikes(in_scope_complaints(spark, data_dir))


SEASONAL_COMPLAINT_SPIKES_SQL = f"""
WITH {MONTHLY_COMPLAINTS},
adjusted AS (
    SELECT *, avg(complaint_count) OVER (PARTITION BY product, month(month))
              / avg(complaint_count) OVER (PARTITION BY product) AS seasonal_index,
           complaint_count / seasonal_index AS adjusted_count
    FROM monthly
)
SELECT *, CASE WHEN count(*) OVER six = 6
               THEN avg(adjusted_count) OVER six + 2 * stddev_samp(adjusted_count) OVER six END AS threshold,
       coalesce(adjusted_count > threshold + 1e-6, false) AS is_spike
FROM adjusted WINDOW six AS (PARTITION BY product ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""


def company_complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect complaint spikes against each company's previous six months and report each spike's top issue."""
    return complaints.detect_company_spikes(all_complaints(spark, data_dir))


COMPANY_COMPLAINT_SPIKES_SQL = """
WITH dated AS (
    SELECT DISTINCT complaint_id, company, date_trunc('month', date_received)::DATE AS month, issue
    FROM complaints WHERE company IS NOT NULL AND date_received IS NOT NULL
),
monthly AS (SELECT company, month, count(*) AS complaint_count FROM dated GROUP BY ALL),
issues AS (
    SELECT company, month, issue AS top_issue FROM dated WHERE issue IS NOT NULL GROUP BY company, month, issue
    QUALIFY row_number() OVER (PARTITION BY company, month ORDER BY count(*) DESC, issue) = 1
),
tested AS (
    SELECT m.company, m.month, m.complaint_count,
           avg(coalesce(p.complaint_count, 0)) + 2 * stddev_samp(coalesce(p.complaint_count, 0)) AS threshold
    FROM (SELECT *, unnest(range(1, 7))::INT AS back FROM monthly) m
    LEFT JOIN monthly p ON p.company = m.company AND p.month = m.month - to_months(back)
    WHERE m.month >= (SELECT min(month) FROM monthly) + INTERVAL 6 MONTH
    GROUP BY ALL
)
SELECT * FROM tested LEFT JOIN issues USING (company, month)
WHERE complaint_count >= 5 AND complaint_count > threshold + 1e-9
"""


def company_resolution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's resolution shares per product with the market-wide shares."""
    return complaints.compute_resolution_shares(all_complaints(spark, data_dir))


COMPANY_RESOLUTION_SHARES_SQL = """
SELECT company, product, resolution, count(*) AS complaint_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY company, product) AS company_pct,
       100 * sum(count(*)) OVER (PARTITION BY product, resolution) / sum(count(*)) OVER (PARTITION BY product)
           AS market_pct
FROM (SELECT DISTINCT * FROM complaints) GROUP BY company, product, resolution
"""


def complaint_macro_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate complaint volume with each macro indicator, lagged by zero to three months."""
    return complaints.compute_indicator_correlations(
        in_scope_complaints(spark, data_dir), observations(spark, data_dir)
    )


COMPLAINT_MACRO_CORRELATIONS_SQL = f"""
WITH {MONTHLY_COMPLAINTS},
lagged AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_months
    FROM (SELECT *, unnest(['CPIAUCSL', 'UNRATE', 'DEXUSEU']) AS series_id FROM monthly)
),
pairs AS (
    SELECT *, (SELECT avg(obs_value) FROM macro_observations o
               WHERE o.series_id = lagged.series_id
                 AND date_trunc('month', obs_date) = lagged.month - to_months(lag_months)) AS x
    FROM lagged
)
SELECT product, series_id, lag_months, count(x) AS n, nullif(corr(x, complaint_count), 'NaN') AS pearson_r
FROM pairs GROUP BY ALL
"""


def complaint_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 6
) -> DataFrame:
    """Forecast monthly complaint volume for each in-scope product from its trend and seasonality."""
    return complaints.forecast(in_scope_complaints(spark, data_dir), horizon)
