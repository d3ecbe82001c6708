"""Tests that successive deliveries never lose or duplicate payments and that payment IDs stay stable."""

import pytest

from tallyhouse.errors import EmptyLoadError, IngestionError
from tallyhouse.plans import (
    end_to_end,
    fraud,
    ingest,
    quality,
    recovery,
    streams,
    warehouse,
)
from tallyhouse.plans._folders import staged_payments
from tallyhouse.plans._sql import delivered_facts_sql
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.stored import Warehouse
from tests import made_up
from tests.compare import assert_matches_sql
from tests.stopping import stops_while_writing


def ids(df):
    return sorted(row.payment_id for row in df.collect())


def test_separate_ingests_are_appended_exactly_once(spark, folder):
    for name in "ab":
        delivery_dir = folder(
            name, payment_csv=made_up.make_payment_file_records(f"{name}.csv", 100)
        )
        ingest.ingest_transactions(spark, delivery_dir, folder(f"staged {name}"))
    warehouse.load_warehouse(spark, folder("staged a", complaints=[]), folder("loaded"))

    def append_and_count(source, target, staging):
        return warehouse.fact_incremental_append(
            spark, folder(source), folder(target), folder(staging)
        ).count()

    assert append_and_count("loaded", "extended", "staged a") == 0
    assert append_and_count("loaded", "extended", "staged b") == 100
    assert append_and_count("extended", "extended again", "staged b") == 0
    assert warehouse.star_join(spark, folder("extended again")).count() == 200


def test_payment_with_conflicting_id_is_quarantined(spark, folder):
    warehouse.load_warehouse(
        spark,
        folder("old", payments=[made_up.make_payment(1)], complaints=[]),
        folder("loaded"),
    )
    new_dir = folder(
        "new", payments=[made_up.make_payment(1, amount=77.0), made_up.make_payment(2)]
    )
    assert ids(
        warehouse.fact_incremental_append(
            spark, folder("loaded"), folder("out"), new_dir
        )
    ) == [2]
    (rejected,) = (
        Warehouse.open(Lake(spark, folder("out")))
        .table("rejected_transactions")
        .collect()
    )
    assert (rejected.amount, rejected.reject_reason) == (77.0, "conflicting_id")


def test_next_delivery_completes_interrupted_delivery(spark, folder):
    first = made_up.make_payment_file_records("a.csv", 20)
    bad_header = made_up.make_payment_file_records("a2.csv", 3, amount_header="Amount")
    second = made_up.make_payment_file_records(
        "b.csv", 30
    ) + made_up.make_payment_file_records("c.csv", 2, amount=-1.0)
    for table in ("payment_file_register", "dim_account"):
        with stops_while_writing(table):
            warehouse.append_delivery(
                spark, folder(table, payment_csv=first + bad_header), folder("out")
            )
    facts = warehouse.append_delivery(
        spark, folder("second", payment_csv=bad_header + second), folder("out")
    )

    assert_matches_sql(
        facts,
        folder("all", payment_csv=first + second),
        delivered_facts_sql("if(file_name < 'b', 1, 2)"),
    )
    published = Warehouse.open(Lake(spark, folder("out")))
    assert (
        published.table("ingested_payments").filter("outcome = 'quarantined'").count()
        == 3
    )
    assert published.table("rejected_transactions").count() == 2
    assert ids(published.star.facts.filter("is_fraud")) == ids(
        fraud.fraud_z_scores(spark, folder("out"))
    )


def test_invalid_delivery_does_not_overwrite_warehouse(spark, folder):
    valid_dir = folder(
        "good", payment_csv=made_up.make_payment_file_records("z.csv", 100)
    )
    invalid_dir = folder(
        "bad",
        payment_csv=made_up.make_payment_file_records(
            "a.csv", 100, amount_header="Amount"
        ),
    )
    end_to_end.raw_files_to_fraud_rates(spark, valid_dir, folder("out"))
    original_ids = ids(staged_payments(spark, folder("out")))
    with pytest.raises(IngestionError, match="lacks the column amount"):
        end_to_end.raw_files_to_fraud_rates(
            spark, invalid_dir, folder("out"), strict=True
        )
    with pytest.raises(EmptyLoadError):
        end_to_end.raw_files_to_fraud_rates(spark, invalid_dir, folder("out"))
    assert (
        fraud.overall_fraud_rate(spark, folder("out")).first().total_transactions == 100
    )
    assert end_to_end.raw_files_to_fraud_rates(
        spark, invalid_dir, folder("out"), allow_empty=True
    ).isEmpty()
    ingest.ingest_transactions(spark, valid_dir, folder("out"))
    assert ids(staged_payments(spark, folder("out"))) == original_ids


def test_streamed_files_are_available_to_warehouse_and_downstream_jobs(spark, folder):
    landing_dir = folder(
        "landed", payment_csv=made_up.make_payment_file_records("b.csv", 10)
    )
    streams.stream_ingest_transactions(spark, landing_dir, folder("staged"))
    made_up.write_parquet_file(
        landing_dir,
        "payment_csv",
        made_up.make_payment_file_records("a.csv", 10, amount=6.0),
        1,
    )
    streams.stream_ingest_transactions(spark, landing_dir, folder("staged"))
    assert len(set(ids(staged_payments(spark, folder("staged"))))) == 20
    warehouse.load_warehouse(spark, folder("staged", complaints=[]), folder("loaded"))

    new_dir = folder(
        "new",
        payments=[
            made_up.make_payment(
                7, amount=900.0, old_balance_org=900.0, new_balance_org=0.0
            )
        ],
    )
    assert ids(
        streams.stream_rule_alerts(spark, folder("loaded"), payments_dir=new_dir)
    ) == [7]
    accounts = warehouse.account_dimension_upsert(
        spark, folder("loaded"), payments_dir=new_dir
    )
    assert sorted(row.id for row in accounts.filter("is_new").collect()) == [41, 42]


def test_enforced_publish_stops_at_first_failure(spark, odd_dir, folder):
    with pytest.raises(IngestionError):
        recovery.publish_checked_warehouse(spark, odd_dir, folder("out"), enforce=True)
    assert_matches_sql(
        fraud.overall_fraud_rate(spark, folder("out")),
        odd_dir,
        fraud.OVERALL_FRAUD_RATE_SQL,
    )


def test_warehouse_repair_is_idempotent(spark, odd_dir, folder):
    recovery.repair_warehouse(spark, odd_dir, folder("once"))
    quality.quality_gate(spark, folder("once"), enforce=True)
    second_repair = recovery.repair_warehouse(spark, folder("once"), folder("twice"))
    assert_matches_sql(second_repair, odd_dir, recovery.REPAIR_WAREHOUSE_SQL)
    for table in ("quarantined_facts", "dropped_types", "dropped_accounts"):
        assert [
            Lake(spark, folder(run)).read(table).isEmpty() for run in ("once", "twice")
        ] == [False, True]
