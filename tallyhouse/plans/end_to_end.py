"""End-to-end pipelines from raw files to reports.

Each stage persists its tables for the next stage to read. A rerun with the same ``out_dir``
resumes after the last completed stage, unless the input files have changed.

With ``strict``, a rejected file fails the run. A delivery with no valid payments does not overwrite a
populated warehouse unless ``allow_empty`` is set.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis.fraud import fraud_rates
from tallyhouse.ingest.complaints import read_staged_complaints
from tallyhouse.ingest.payments import read_staged_files, read_staged_payments
from tallyhouse.plans import complaints, fraud, ingest, macro, transactions
from tallyhouse.plans._folders import open_output_lake
from tallyhouse.plans._sql import IS_VALID, STAGED_PAYMENTS
from tallyhouse.plans.warehouse import LOAD_COMPLAINTS_SQL
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import compute_input_fingerprint
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.complaints import conform
from tallyhouse.warehouse.load import load
from tallyhouse.warehouse.stored import Warehouse
from tallyhouse.warehouse.transform import transform

logger = logging.getLogger(__name__)

_REPORTS = (
    transactions.daily_series_report,
    transactions.amount_distribution_report,
    transactions.kde_curve,
    transactions.balance_drain_report,
    fraud.z_score_box_stats,
    fraud.fraud_summary_report,
    macro.macro_correlation_report,
    complaints.complaint_top_issues_report,
    complaints.complaint_spike_report,
)


def raw_files_to_fraud_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Ingest, transform and load the raw payment files, then report the fraud rate by transaction type."""
    lake = open_output_lake(spark, data_dir, out_dir)

    def write_fraud_rates() -> None:
        rates = lake.replace(
            "fraud_rates", fraud_rates(Warehouse.open(lake).payments(), "type_name")
        )
        lake.write_report("fraud_rates", rates, [F.desc("fraud_rate"), "type_name"])

    stages = {
        "ingest": lambda: ingest.ingest_transactions(
            spark, data_dir, lake.root, strict
        ),
        "transform": lambda: _transform(lake),
        "load": lambda: _load(lake, None, False, allow_empty),
        "report": write_fraud_rates,
    }
    _run_pending_stages(
        lake,
        [
            "fraud_rates",
            compute_input_fingerprint(spark, data_dir, ["payment_csv"]),
            strict,
        ],
        stages,
    )
    return lake.read("fraud_rates")


RAW_FILES_TO_FRAUD_RATES_SQL = f"""
WITH {STAGED_PAYMENTS}
SELECT type AS type_name, count(*) AS total_transactions, count(*) FILTER (is_fraud <> 0) AS fraud_transactions,
       100 * fraud_transactions / total_transactions AS fraud_rate
FROM staged_payments WHERE {IS_VALID} GROUP BY type
"""


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload: bool = False,
    strict: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Ingest all three sources, rebuild the warehouse, write the standard reports and return table row counts."""
    lake = open_output_lake(spark, data_dir, out_dir)

    def ingest_sources() -> None:
        run_concurrently(
            spark,
            lambda: ingest.ingest_transactions(spark, data_dir, lake.root, strict),
            lambda: ingest.ingest_complaints(spark, data_dir, lake.root, strict),
            lambda: ingest.ingest_macro_series(spark, data_dir, lake.root),
        )

    def load_tables() -> None:
        typed_complaints, rejected_complaints = conform(read_staged_complaints(lake))
        lake.replace("rejected_complaints", rejected_complaints)
        _load(lake, typed_complaints, reload, allow_empty)

    def write_reports() -> None:
        run_concurrently(
            spark,
            *(
                partial(job, spark, lake.root, f"{lake.root}/analysis")
                for job in _REPORTS
            ),
        )

    stages = {
        "ingest": ingest_sources,
        "transform": lambda: _transform(lake),
        "load": load_tables,
        "report": write_reports,
    }
    input_fingerprint = compute_input_fingerprint(
        spark, data_dir, ["payment_csv", "complaint_csv", "macro_observations"]
    )
    _run_pending_stages(
        lake, ["full_refresh", input_fingerprint, reload, strict], stages
    )
    return Warehouse.open(lake).row_counts()


FULL_REFRESH_SQL = f"""
WITH {STAGED_PAYMENTS}, valid AS (FROM staged_payments WHERE {IS_VALID})
SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM valid
UNION ALL SELECT 'rejected_transactions', count(*) - (SELECT count(*) FROM valid) FROM staged_payments
UNION ALL SELECT 'dim_transaction_type', count(DISTINCT type) FROM valid
UNION ALL SELECT 'dim_account', count(*) FROM (SELECT name_orig FROM valid UNION SELECT name_dest FROM valid)
UNION ALL SELECT 'dim_time', count(DISTINCT step) FROM valid
UNION ALL SELECT 'complaints', count(*) FROM ({LOAD_COMPLAINTS_SQL})
"""


def _transform(lake: Lake) -> None:
    lake.replace("transformed_payments", transform(read_staged_payments(lake)))


def _load(
    lake: Lake, typed_complaints: DataFrame | None, reload: bool, allow_empty: bool
) -> None:
    payments = lake.read("transformed_payments")
    load(
        lake,
        payments,
        typed_complaints,
        reload,
        allow_empty or None,
        read_staged_files(lake),
    )


def _run_pending_stages(
    lake: Lake, run: list, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run ``stages`` in order, skipping completed ones if the checkpoint in ``lake`` matches ``run``."""
    checkpoint = lake.read_note("stages")
    if checkpoint.get("run") != run:
        checkpoint = {"run": run, "finished": []}
        lake.write_note("stages", checkpoint)
    for name, stage in stages.items():
        if name in checkpoint["finished"]:
            logger.info("The stage %s is already finished", name)
            continue
        stage()
        checkpoint["finished"].append(name)
        lake.write_note("stages", checkpoint)
