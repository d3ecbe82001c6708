"""The four SQL views exposed by the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.volumes import aggregate_totals
from tallyhouse.functions import calendar

ANOMALY_TOLERANCE = 0.1

# Aggregate before joining: without catalog statistics for the small type dimension, the join would shuffle every fact.
_TOTALS_BY_TYPE_SQL = """(
            SELECT transaction_type_id, sim_day, count(*) AS facts, count_if(is_fraud) AS frauds, sum(amount) AS amount
            FROM {prefix}fact_transactions GROUP BY 1, 2
        ) totals JOIN {prefix}dim_transaction_type ON transaction_type_id = id"""

# Equivalent SQL definitions over catalog tables, with a prefix placeholder for each table name.
VIEW_DEFINITIONS = {
    "v_monthly_volume": f"""
        SELECT int(floor((sim_day - 1) / {calendar.DAYS_PER_MONTH}) + 1) AS sim_month, type_name AS transaction_type,
               sum(facts) AS transaction_count, sum(amount) AS total_amount
        FROM {_TOTALS_BY_TYPE_SQL} GROUP BY 1, 2""",
    "v_fraud_by_type": f"""
        SELECT type_name AS transaction_type, sum(frauds) AS fraud_count, sum(facts) AS total_count,
               sum(frauds) / sum(facts) AS fraud_rate
        FROM {_TOTALS_BY_TYPE_SQL} GROUP BY 1""",
    "v_monthly_complaints": """
        SELECT product, year(date_received) AS year, month(date_received) AS month, count(*) AS complaint_count
        FROM {prefix}complaints GROUP BY 1, 2, 3""",
    "v_balance_anomalies": f"""
        SELECT transaction_id, step, amount, balance_drain, is_fraud
        FROM {{prefix}}fact_transactions WHERE NOT is_fraud AND abs(balance_drain) > {ANOMALY_TOLERANCE}""",
}


def monthly_volume(totals_df: DataFrame) -> DataFrame:
    """Build ``v_monthly_volume``: payment count and total amount per 30-day month and type."""
    with_day_df = totals_df.withColumn("sim_day", calendar.sim_day())
    monthly_df = aggregate_totals(
        with_day_df,
        calendar.sim_month().alias("sim_month"),
        F.col("type_name").alias("transaction_type"),
    )
    return monthly_df.drop("fraud_count")


def fraud_by_type(totals_df: DataFrame) -> DataFrame:
    """Build ``v_fraud_by_type``: fraud count and fraud rate (as a fraction) per type."""
    return aggregate_totals(totals_df, "type_name").selectExpr(
        "type_name AS transaction_type",
        "fraud_count",
        "transaction_count AS total_count",
        "fraud_count / transaction_count AS fraud_rate",
    )


def monthly_complaints(complaints_df: DataFrame) -> DataFrame:
    """``v_monthly_complaints``: distinct complaints per product, year and month; undated ones under nulls."""
    year = F.year("date_received").alias("year")
    month = F.month("date_received").alias("month")
    return complaints_df.groupBy("product", year, month).agg(
        F.count_distinct("complaint_id").alias("complaint_count")
    )


def balance_anomalies(
    payments_df: DataFrame,
    key: str = "payment_id",
    tolerance: float = ANOMALY_TOLERANCE,
) -> DataFrame:
    """Build ``v_balance_anomalies``: non-fraud payments whose sender balance change does not match the amount."""
    anomalies_df = payments_df.filter(
        ~F.col("is_fraud") & (F.abs("balance_drain") > tolerance)
    )
    return anomalies_df.select(key, "step", "amount", "balance_drain", "is_fraud")


def publish(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and return a DataFrame that reads from the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_all(
    facts_df: DataFrame, totals_df: DataFrame, complaints_df: DataFrame | None
) -> None:
    """Register all temp views over a warehouse's facts, hourly totals and, if present, complaints."""
    publish("v_monthly_volume", monthly_volume(totals_df))
    publish("v_fraud_by_type", fraud_by_type(totals_df))
    publish("v_balance_anomalies", balance_anomalies(facts_df, key="transaction_id"))
    if complaints_df is not None:
        publish("v_monthly_complaints", monthly_complaints(complaints_df))
    else:
        facts_df.sparkSession.catalog.dropTempView("v_monthly_complaints")
