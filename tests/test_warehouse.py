from dataclasses import replace

import pytest

from tallyhouse import cli
from tallyhouse.analysis.fraud import summary
from tallyhouse.errors import DataQualityError, RowCountMismatchError, WarehouseError
from tallyhouse.plans import detection, fraud, quality, transactions, warehouse
from tallyhouse.plans._folders import stored_star
from tallyhouse.schemas import COMPLAINTS, PAYMENTS
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.lake import OWN_FOLDER, Lake
from tallyhouse.warehouse import load
from tallyhouse.warehouse.quality import build_gate_report
from tallyhouse.warehouse.transform import prepare_for_analysis, transform
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import new_session
from tests.stopping import stops_while_writing


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, sample_dir, tmp_path_factory):
    """Load the sample data into a warehouse, then interrupt and retry a load of the edge-case data."""
    lake = Lake(new_session(spark), str(tmp_path_factory.mktemp("warehouse")))
    warehouse.load_warehouse(lake.spark, sample_dir, lake.root)
    with stops_while_writing(load.FACTS_TABLE):
        warehouse.load_warehouse(lake.spark, odd_dir, lake.root)
    for job, sql in [
        (fraud.overall_fraud_rate, fraud.OVERALL_FRAUD_RATE_SQL),
        (transactions.daily_volume, transactions.DAILY_VOLUME_SQL),
        (warehouse.complaints_by_year_month, warehouse.COMPLAINTS_BY_YEAR_MONTH_SQL),
    ]:
        assert_matches_sql(job(lake.spark, lake.root), sample_dir, sql)
    warehouse.load_warehouse(lake.spark, odd_dir, lake.root)
    return lake


@pytest.mark.parametrize(
    ("table", "sql"),
    [
        (load.FACTS_TABLE, warehouse.FACT_TRANSACTIONS_SQL),
        (load.ACCOUNT_DIM_TABLE, warehouse.DIM_ACCOUNT_SQL),
        (load.TYPE_DIM_TABLE, warehouse.DIM_TRANSACTION_TYPE_SQL),
        (load.TIME_DIM_TABLE, warehouse.DIM_TIME_SQL),
    ],
    ids=["facts", "accounts", "types", "steps"],
)
def test_retried_load_matches_uninterrupted_load(loaded, odd_dir, table, sql):
    assert_matches_sql(
        load.Warehouse.open(loaded).tables[table].drop("payment_id"), odd_dir, sql
    )


def test_views_match_reference_sql(loaded, odd_dir):
    for view, sql in {
        "v_monthly_volume": warehouse.MONTHLY_VOLUME_SQL,
        "v_fraud_by_type": warehouse.FRAUD_BY_TYPE_SQL,
        "v_monthly_complaints": warehouse.COMPLAINTS_BY_YEAR_MONTH_SQL,
        "v_balance_anomalies": f"""SELECT transaction_id, step, amount, balance_drain, is_fraud
            FROM ({warehouse.FACT_TRANSACTIONS_SQL}) WHERE NOT is_fraud AND abs(balance_drain) > 0.1""",
    }.items():
        assert_matches_sql(loaded.spark.sql(f"SELECT * FROM {view}"), odd_dir, sql)


def test_cli_runs_sql_over_tables_and_views(loaded, capsys):
    statement = "SELECT sum(total_count) = (SELECT count(*) FROM fact_transactions) AS agree FROM v_fraud_by_type"
    assert cli.main(["sql", loaded.root, "--statement", statement]) == 0
    assert "true" in capsys.readouterr().out


def test_jobs_return_same_results_from_warehouse_and_staged_tables(
    spark, loaded, odd_dir
):
    assert_matches_sql(
        fraud.fraud_summary_report(spark, loaded.root),
        odd_dir,
        fraud.FRAUD_SUMMARY_REPORT_SQL,
    )
    assert_matches_sql(
        detection.account_flow_profile(spark, loaded.root),
        odd_dir,
        detection.ACCOUNT_FLOW_PROFILE_SQL,
    )


def test_warehouse_preserves_staged_payment_ids(spark, loaded, odd_dir):
    assert_matches_sql(
        fraud.fraud_z_scores(spark, loaded.root), odd_dir, fraud.FRAUD_Z_SCORES_SQL
    )
    assert_matches_sql(
        warehouse.balance_anomalies(spark, loaded.root),
        odd_dir,
        warehouse.BALANCE_ANOMALIES_SQL,
    )
    assert_matches_sql(
        detection.fraud_rule_flags(spark, loaded.root),
        odd_dir,
        detection.FRAUD_RULE_FLAGS_SQL,
    )


def test_volume_queries_read_aggregate_table_instead_of_fact_table(
    spark, loaded, odd_dir
):
    for job, sql in [
        (transactions.daily_series_report, transactions.DAILY_SERIES_REPORT_SQL),
        (transactions.fraud_calendar_cube, transactions.FRAUD_CALENDAR_CUBE_SQL),
    ]:
        assert_matches_sql(job(spark, loaded.root), odd_dir, sql)
    input_files = transactions.daily_volume(spark, loaded.root).inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {
        f"{load.HOURLY_TOTALS_TABLE}.parquet"
    }


def test_loaded_warehouse_passes_all_quality_checks(spark, loaded, tmp_path):
    assert (
        quality.quality_gate(spark, loaded.root, enforce=True)
        .filter("violations > 0 OR stops_run")
        .isEmpty()
    )
    quality.dq_table_constraints(spark, loaded.root, str(tmp_path), enforce=True)
    assert (
        Lake(spark, str(tmp_path)).read("wh_facts").count()
        == load.Warehouse.open(loaded).star.facts.count()
    )


@pytest.fixture
def two_payments(spark):
    return made_up.frame(
        spark, [made_up.make_payment(1), made_up.make_payment(2)], PAYMENTS
    )


def test_schema_change_requires_reload(spark, two_payments, tmp_path):
    lake = Lake(spark, str(tmp_path))
    load.load(lake, two_payments, made_up.frame(spark, [], COMPLAINTS))
    changed_schema_df = made_up.frame(spark, [], COMPLAINTS).drop("state")
    with pytest.raises(WarehouseError, match="complaints has other columns"):
        load.load(lake, two_payments, changed_schema_df)
    reloaded = load.load(lake, two_payments, changed_schema_df, reload=True).tables
    assert "state" not in reloaded[load.COMPLAINTS_TABLE].columns and reloaded[
        load.TIME_DIM_TABLE
    ].first()[:] == (1, 1, 1, 0)


def test_input_read_failure_leaves_warehouse_usable(spark, loaded, two_payments):
    with pytest.raises(Exception, match="unreadable"):
        load.load(
            loaded,
            two_payments.repartition(2).filter(
                "raise_error(concat('unreadable ', payment_id)) IS NULL"
            ),
        )
    assert load.Warehouse.open(loaded).tables[load.FACTS_TABLE].count() > 2


def test_load_fails_on_row_count_mismatch(spark, two_payments, tmp_path, monkeypatch):
    build_facts = load.build_facts
    monkeypatch.setattr(load, "build_facts", lambda *args: build_facts(*args).limit(1))
    with pytest.raises(RowCountMismatchError, match="2 rows into 1"):
        load.load(Lake(spark, str(tmp_path)), two_payments)


def test_quality_gate_failure_prevents_publishing(spark, two_payments, tmp_path):
    lake = Lake(spark, str(tmp_path))
    transformed_df = transform(two_payments)
    with pytest.raises(DataQualityError, match="duplicate_ids found 2"):
        load.load(lake, transformed_df.union(transformed_df))
    with pytest.raises(WarehouseError):
        load.Warehouse.open(lake)


def test_quality_gate_failure_keeps_previous_load_published(loaded, two_payments):
    with pytest.raises(DataQualityError, match="duplicate_ids found 2"):
        load.load(
            loaded, transform(two_payments).union(transform(two_payments)), reload=True
        )
    assert load.Warehouse.open(loaded).tables[load.FACTS_TABLE].count() > 2


def test_load_quality_gate_and_summary_limit_input_scans(
    spark, large_data_spark, odd_dir, tmp_path
):
    def count_scans(input_df, job):
        rows_read = large_data_spark.sparkContext.accumulator(0)
        job(
            input_df.mapInArrow(
                lambda batches: (
                    rows_read.add(len(batch)) or batch for batch in batches
                ),
                input_df.schema,
            )
        )
        return rows_read.value / input_df.count()

    payments_df = read_table(large_data_spark, odd_dir, "payments")
    star = stored_star(large_data_spark, odd_dir)
    assert (
        count_scans(
            payments_df, lambda df: load.load(Lake(large_data_spark, str(tmp_path)), df)
        )
        <= 5
    )
    assert (
        count_scans(
            star.facts, lambda df: build_gate_report(replace(star, facts=df)).collect()
        )
        <= 3
    )
    assert (
        count_scans(
            read_table(spark, odd_dir, "payments"),
            lambda df: summary(prepare_for_analysis(df)).collect(),
        )
        <= 3
    )


def test_enforced_checks_fail_on_invalid_warehouse_data(spark, odd_dir, tmp_path):
    with pytest.raises(DataQualityError, match="duplicate_ids found"):
        quality.quality_gate(spark, odd_dir, enforce=True)
    with pytest.raises(RowCountMismatchError):
        quality.dq_row_reconciliation(spark, odd_dir, enforce=True)
    with pytest.raises(DataQualityError, match="wh_steps.step unique: 1"):
        quality.dq_table_constraints(spark, odd_dir, str(tmp_path), enforce=True)
    assert [path.name for path in tmp_path.iterdir()] == [OWN_FOLDER]


def test_clean_and_quarantined_facts_reconcile_with_input(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    quality.dq_offending_rows(spark, odd_dir, lake.root)
    combined_df = lake.read("clean_facts").unionByName(
        lake.read("quarantined_facts").drop("reasons")
    )
    assert_same_rows(combined_df.collect(), made_up.make_edge_case_tables()["wh_facts"])
