"""Tests for live warehouse operations: appends, backfills, catalog registration, rollback and retention."""

import re
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.errors import (
    QualityGateError,
    OutputError,
    RowCountMismatchError,
    WarehouseError,
)
from tallyhouse.plans import (
    complaints,
    feed,
    fraud,
    maintenance,
    quality,
    transactions,
    warehouse,
)
from tallyhouse.schemas import PAYMENTS
from tallyhouse.sources import files
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import incremental, load, retention, sql_catalog, star, views
from tallyhouse.warehouse.draft import drafting
from tallyhouse.warehouse.history import LoadHistory
from tallyhouse.warehouse.stored import (
    FACTS_TABLE,
    HOURLY_TOTALS_TABLE,
    REJECTED_TABLE,
    Warehouse,
)
from tests import made_up
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_valid_payments,
)
from tests.conftest import new_session
from tests.stopping import stops_while_writing


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(new_session(spark), str(tmp_path / "it's a warehouse"))


def load_days(lake, days=(1, 2, 3)):
    """Run a full load with one payment for each entry in `days`."""
    rows = [
        made_up.make_payment(payment_id, step=24 * day)
        for payment_id, day in enumerate(days)
    ]
    return load.load(lake, made_up.frame(lake.spark, rows, PAYMENTS))


def read_facts(lake):
    return sorted(
        Warehouse.open(lake)
        .star.facts.select("transaction_id", "step", "amount")
        .collect()
    )


def get_file_mtimes(lake):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.root, "loads").rglob("*.parquet")
        if path.is_file()
    }


def assert_all_readers_count(spark, warehouse_dir, expected):
    assert (
        fraud.overall_fraud_rate(spark, warehouse_dir).first().total_transactions
        == expected
    )
    assert (
        sum(
            row.transaction_count
            for row in transactions.daily_volume(spark, warehouse_dir).collect()
        )
        == expected
    )
    assert (
        spark.sql("SELECT sum(total_count) FROM v_fraud_by_type").first()[0] == expected
    )


def test_delivery_and_incremental_appends_are_visible_to_all_readers(
    lake, odd_dir, folder
):
    spark = lake.spark
    initial_count = len(read_valid_payments(odd_dir))
    warehouse.load_warehouse(spark, odd_dir, lake.root)
    initial_facts = read_facts(lake)
    initial_mtimes = get_file_mtimes(lake)
    warehouse.append_delivery(
        spark,
        folder("a", payment_csv=made_up.make_payment_file_records("a.csv", 100)),
        lake.root,
    )
    assert_all_readers_count(spark, lake.root, initial_count + 100)
    assert read_facts(lake) == initial_facts + [
        (initial_facts[-1][0] + offset, 1, 5.0) for offset in range(1, 101)
    ]
    assert initial_mtimes.items() < get_file_mtimes(lake).items()

    increment_dir = folder(
        "more",
        payments=[
            made_up.make_payment(2**50 + i, type="NEW", step=9000) for i in range(7)
        ],
    )
    assert (
        warehouse.fact_incremental_append(
            spark, lake.root, folder("copy"), increment_dir
        ).count()
        == 7
    )
    assert_all_readers_count(spark, folder("copy"), initial_count + 107)
    assert warehouse.star_join(spark, folder("copy")).count() == initial_count + 107
    assert ("NEW", 70.0) in feed.total_amount_by_type(spark, folder("copy")).select(
        "type", "total_amount"
    ).collect()
    assert_matches_sql(
        complaints.monthly_complaints(spark, folder("copy")),
        odd_dir,
        complaints.MONTHLY_COMPLAINTS_SQL,
    )
    quality.dq_table_constraints(spark, folder("copy"), enforce=True)


def test_warehouse_built_from_unvalidated_tables_supports_queries_and_appends(
    lake, odd_dir, folder
):
    warehouse.fact_incremental_append(lake.spark, odd_dir, lake.root)
    delivery_dir = folder(
        "a", payment_csv=made_up.make_payment_file_records("a.csv", 100)
    )
    counts = dict(
        warehouse.append_delivery(
            lake.spark, delivery_dir, lake.root, list_facts=False
        ).collect()
    )
    assert (
        counts[FACTS_TABLE]
        == len(made_up.make_edge_case_tables()["wh_facts"])
        + len(read_valid_payments(odd_dir))
        + 100
    )
    type_ids = [
        row.id for row in Warehouse.open(lake).star.types.dropna(subset="id").collect()
    ]
    valid_count_sql = f"""SELECT count(*) FROM wh_facts WHERE transaction_type_id IN {type_ids} AND amount >= 0
        AND COLUMNS('^(transaction_id|step|.*account_id|is_.*)$') IS NOT NULL"""
    expected = run_sql(odd_dir, valid_count_sql)[0][0].as_py() + len(
        read_valid_payments(odd_dir)
    )
    assert_all_readers_count(lake.spark, lake.root, expected + 100)
    assert_matches_sql(
        complaints.monthly_complaints(lake.spark, lake.root),
        odd_dir,
        complaints.MONTHLY_COMPLAINTS_SQL,
    )


def test_append_that_fails_validation_is_not_published(lake, folder, monkeypatch):
    load_days(lake)
    initial_facts = read_facts(lake)
    delivery_dir = folder(
        "a", payment_csv=made_up.make_payment_file_records("a.csv", 4)
    )
    add_keys = star.with_dimension_keys
    for error_type, corrupt in {
        RowCountMismatchError: lambda df: df.limit(1),
        QualityGateError: lambda df: df.withColumn(
            "sender_account_id", -df.sender_account_id
        ),
    }.items():
        with monkeypatch.context() as patcher, pytest.raises(error_type):
            patcher.setattr(
                star,
                "with_dimension_keys",
                lambda *args, corrupt=corrupt: corrupt(add_keys(*args)),
            )
            warehouse.append_delivery(lake.spark, delivery_dir, lake.root)
        assert read_facts(lake) == initial_facts
    assert warehouse.append_delivery(lake.spark, delivery_dir, lake.root).count() == 4
    loads = (
        maintenance.list_loads(lake.spark, lake.root)
        .select("state", "fact_rows")
        .collect()
    )
    assert loads == [
        ("superseded", 3),
        ("refused", None),
        ("refused", None),
        ("live", 7),
    ]


def test_append_rejects_incomplete_or_unpublished_warehouse(lake, folder):
    delivery_dir = folder(
        "a", payment_csv=made_up.make_payment_file_records("a.csv", 4)
    )
    with stops_while_writing(FACTS_TABLE):
        load_days(lake)
    with pytest.raises(WarehouseError, match="never finished"):
        warehouse.append_delivery(lake.spark, delivery_dir, lake.root)
    Lake.at(lake.spark, folder("repaired")).replace("wh_facts", lake.spark.range(1))
    with pytest.raises(WarehouseError, match="no load has published"):
        warehouse.append_delivery(lake.spark, delivery_dir, folder("repaired"))


def test_load_fails_when_concurrent_load_commits_first(lake):
    live = load_days(lake)
    with pytest.raises(WarehouseError, match="Another load went live"), drafting(
        lake, "append", live, base=live
    ):
        retention.restore(lake, 1)


def test_backfill_overwrites_only_target_days_and_is_idempotent(lake, folder):
    load_days(lake, days=(1, 4, 2, 3, 3))
    initial_facts = read_facts(lake)
    corrected_records = [
        *made_up.make_payment_file_records("b.csv", 2, amount=7.0, step=48),
        *made_up.make_payment_file_records("a.csv", 1, amount=6.0, step=25),
        *made_up.make_payment_file_records("other day.csv", 3, step=24),
        *made_up.make_payment_file_records("invalid.csv", 1, amount=-1.0, step=30),
        *made_up.make_payment_file_records(
            "refused.csv", 2, amount_header="sum", step=30
        ),
    ]
    delivery_dir = folder("corrected", payment_csv=corrected_records)
    with stops_while_writing(HOURLY_TOTALS_TABLE):
        maintenance.restate_days(lake.spark, delivery_dir, lake.root, 2, 3)
    assert read_facts(lake) == initial_facts

    for _ in range(2):
        assert (
            cli.main(
                [
                    "restate_days",
                    delivery_dir,
                    "--out-dir",
                    lake.root,
                    "--first-day",
                    "2",
                    "--last-day",
                    "3",
                ]
            )
            == 0
        )
        assert read_facts(lake) == [
            *initial_facts[:2],
            (6, 25, 6.0),
            (7, 48, 7.0),
            (8, 48, 7.0),
        ]
    assert [
        row[::2] for row in transactions.daily_volume(lake.spark, lake.root).collect()
    ] == [(1, 1), (2, 3), (4, 1)]

    maintenance.restate_days(lake.spark, delivery_dir, lake.root, 1, 1)
    live = Warehouse.open(lake)
    assert [row.transaction_id for row in read_facts(lake)] == [2, *range(6, 12)]
    assert live.table(REJECTED_TABLE).count() == 1
    assert (
        live.table(incremental.DELIVERED_RECORDS_TABLE)
        .filter("outcome = 'quarantined'")
        .count()
        == 2
    )

    facts_before_expiry = read_facts(lake)
    removed = retention.expire(lake, keep_earlier=0)[0].removed
    assert {Path(path).name for path in removed} == {
        "hourly_totals.parquet",
        "sim_day=1",
        "sim_day=2",
        "sim_day=3",
    }
    assert read_facts(lake) == facts_before_expiry
    quality.quality_gate(lake.spark, lake.root, enforce=True)


def test_expiry_preserves_live_retained_and_running_loads(lake, monkeypatch):
    for days in ([1], [1, 2], [1, 2, 3]):
        live = load_days(lake, days)
    with stops_while_writing(FACTS_TABLE):
        load_days(lake)
    initial_mtimes = get_file_mtimes(lake)
    initial_facts = read_facts(lake)

    def get_load_mtimes(*load_numbers):
        load_dirs = [LoadHistory(lake).load(load_no).folder for load_no in load_numbers]
        return {
            path: mtime
            for path, mtime in initial_mtimes.items()
            if any(load_dir in str(path) for load_dir in load_dirs)
        }

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(files, "remove_folder", lambda *_: 1 / 0)
        retention.expire(lake)
    with pytest.raises(WarehouseError, match="expired"):
        retention.restore(lake, 1)
    report = maintenance.expire_loads(lake.spark, lake.root).collect()
    assert [row.state for row in report] == ["expired", "kept", "live", "expired"]
    assert [len(row.removed) for row in report] == [1, 0, 0, 1]
    assert get_file_mtimes(lake) == get_load_mtimes(2, 3)
    assert not any(expiry.removed for expiry in retention.expire(lake))

    with pytest.raises(WarehouseError, match="abandoned"), drafting(
        lake, "restore", live, Warehouse.open(lake, 2)
    ):
        assert retention.expire(lake, keep_earlier=0)[-1].state == "running"
        assert get_file_mtimes(lake) == get_load_mtimes(2, 3)
        retention.expire(lake, keep_earlier=0, abandoned_after_hours=0)
    assert (
        get_file_mtimes(lake) == get_load_mtimes(3)
        and read_facts(lake) == initial_facts
    )


def test_expiry_reports_but_does_not_delete_directories_from_other_runs(
    lake, monkeypatch
):
    load_days(lake)
    monkeypatch.setattr(files, "_own_folders", set())
    load_days(lake, [5])
    initial_mtimes = get_file_mtimes(lake)
    for _ in range(2):
        previous, live = retention.expire(lake, keep_earlier=0)
        assert (
            previous.state,
            previous.removed,
            len(previous.to_remove),
            live.to_remove,
        ) == ("expired", [], 1, [])
    assert get_file_mtimes(lake) == initial_mtimes


def test_append_can_be_rolled_back_replayed_and_compacted(lake, folder):
    load_days(lake)
    initial_facts = read_facts(lake)
    delivery_dir = folder(
        "a", payment_csv=made_up.make_payment_file_records("a.csv", 4)
    )
    appended_rows = warehouse.append_delivery(
        lake.spark, delivery_dir, lake.root
    ).collect()
    maintenance.restore_load(lake.spark, lake.root, 1)
    assert read_facts(lake) == initial_facts
    assert (
        maintenance.sql(
            lake.spark, lake.root, "SELECT * FROM fact_transactions", load_no=2
        ).count()
        == 7
    )
    warehouse.append_delivery(lake.spark, delivery_dir, lake.root)
    maintenance.compact_warehouse(lake.spark, lake.root)
    retention.expire(lake, keep_earlier=0)
    assert len(list(Path(lake.root, "loads").iterdir())) == 1
    assert_same_rows(
        warehouse.append_delivery(lake.spark, delivery_dir, lake.root).collect(),
        appended_rows,
    )


def test_catalog_tracks_latest_published_load(lake, odd_dir, folder):
    reader = new_session(lake.spark)
    warehouse.load_warehouse(lake.spark, odd_dir, lake.root)
    for _ in range(2):
        assert (
            maintenance.register_catalog(lake.spark, lake.root, "served").count() == 9
        )
    assert (
        sorted(table.tableType for table in reader.catalog.listTables("served"))
        == ["EXTERNAL"] * 5 + ["VIEW"] * 4
    )
    for view in views.VIEW_DEFINITIONS:
        assert reader.table(f"served.{view}").dtypes == lake.spark.table(view).dtypes
        assert_same_rows(
            reader.table(f"served.{view}").collect(), lake.spark.table(view).collect()
        )

    def get_fact_counts(session, namespace="served"):
        table_count_sql = f"SELECT count(*) FROM {namespace}.{FACTS_TABLE}"
        statement = f"SELECT sum(total_count), ({table_count_sql}) FROM {namespace}.v_fraud_by_type"
        return set(session.sql(statement).first())

    with stops_while_writing(FACTS_TABLE):
        load_days(lake)
    assert get_fact_counts(reader) == {len(read_valid_payments(odd_dir))}
    load_days(lake)
    assert (
        get_fact_counts(reader) == {3} and reader.table("served.complaints").isEmpty()
    )
    maintenance.restate_days(
        lake.spark,
        folder("a", payment_csv=made_up.make_payment_file_records("a.csv", 4)),
        lake.root,
        1,
        2,
    )
    retention.expire(lake, keep_earlier=0)
    assert get_fact_counts(reader) == {5}

    script = Path(lake.root, sql_catalog.SCRIPT).read_text()
    for statement in [
        "CREATE DATABASE elsewhere",
        "USE elsewhere",
        *script.split(";\n")[:-1],
    ]:
        reader.sql(statement)
    assert get_fact_counts(new_session(lake.spark), "elsewhere") == {5}


def test_catalog_registration_does_not_overwrite_unrelated_tables(lake):
    live = load_days(lake)
    lake.spark.sql("CREATE DATABASE taken")
    lake.spark.range(2).write.saveAsTable("taken.dim_time")
    with pytest.raises(OutputError, match="taken.dim_time exists"):
        sql_catalog.register(live, "taken")
    assert lake.spark.table(
        "taken.dim_time"
    ).count() == 2 and not sql_catalog.namespaces(live)


def test_warehouse_daily_series_require_no_shuffle(lake, odd_dir):
    warehouse.load_warehouse(lake.spark, odd_dir, lake.root)
    for name in ("daily_volume", "daily_fraud", "daily_mean_amount"):
        series_df = getattr(transactions, name)(lake.spark, lake.root)
        assert not re.search(
            "Exchange", series_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_matches_sql(
            series_df, odd_dir, getattr(transactions, f"{name.upper()}_SQL")
        )
        days = [row.sim_day for row in series_df.collect()]
        assert days == sorted(days)
