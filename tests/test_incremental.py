import pytest

from tallyhouse import schemas
from tallyhouse.plans import warehouse
from tallyhouse.plans._folders import all_complaints
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse.complaints import (
    MERGED_TABLE,
    MERGED_COMPLAINTS_SCHEMA,
    read_merged,
)
from tallyhouse.warehouse.stored import FACTS_TABLE, Warehouse
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, read_valid_payments
from tests.stopping import stops_while_writing


def test_account_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        warehouse.account_dimension_upsert(spark, odd_dir, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert any(row.is_new for row in first)
    assert_same_rows(second, [(row.id, row.name, False) for row in first])


@pytest.mark.parametrize(
    "committed", [False, True], ids=["half written", "just written"]
)
def test_append_recovers_from_interrupted_write(spark, odd_dir, tmp_path, committed):
    tables = made_up.make_edge_case_tables()
    lake = Lake(spark, str(tmp_path / "out"))
    no_payments_dir = made_up.write_tables(tmp_path / "in", {**tables, "payments": []})
    warehouse.fact_incremental_append(spark, no_payments_dir, lake.root)
    with stops_while_writing(FACTS_TABLE, committed):
        warehouse.fact_incremental_append(spark, odd_dir, lake.root)
    appended_df = warehouse.fact_incremental_append(spark, odd_dir, lake.root)

    assert_matches_sql(appended_df, odd_dir, warehouse.FACT_INCREMENTAL_APPEND_SQL)
    valid_payments = read_valid_payments(odd_dir)
    live = Warehouse.open(lake)
    existing_facts_df = live.star.facts.filter("payment_id IS NULL").select(
        *schemas.STORED_FACTS.names
    )
    assert_same_rows(existing_facts_df.collect(), tables["wh_facts"])
    assert live.table("rejected_transactions").count() == len(tables["payments"]) - len(
        valid_payments
    )
    new_steps = {(step,) for step in valid_payments.step.tolist()} - set(
        tables["wh_steps"]
    )
    assert_same_rows(
        live.star.steps.select("step").collect(), [*tables["wh_steps"], *new_steps]
    )


def test_complaints_upsert_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, tmp_path
):
    tables = made_up.make_edge_case_tables()
    newest_first = sorted(
        tables["complaint_updates"],
        key=lambda update: (update[1], update[0]),
        reverse=True,
    )
    for batch_no, updates in enumerate(
        [newest_first[:150], newest_first[150:], newest_first[100:200]]
    ):
        inputs = {"complaints": tables["complaints"], "complaint_updates": updates}
        data_dir = made_up.write_tables(tmp_path / str(batch_no), inputs)
        merged_df = warehouse.complaints_upsert(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(merged_df, odd_dir, warehouse.COMPLAINTS_UPSERT_SQL)
    assert all_complaints(spark, str(tmp_path / "out")).count() == merged_df.count()


def test_incremental_upsert_writes_only_changed_rows(
    large_data_spark, odd_dir, tmp_path
):
    tables = made_up.make_edge_case_tables()
    lake = Lake(large_data_spark, str(tmp_path / "out"))
    initial_dir = made_up.write_tables(
        tmp_path / "in",
        {**tables, "complaint_updates": tables["complaint_updates"][:100]},
    )
    initial_rows = set(
        warehouse.complaints_upsert(lake.spark, initial_dir, lake.root).collect()
    )
    stored_rows = set(read_merged(lake).collect())
    with stops_while_writing(MERGED_TABLE, committed=False):
        warehouse.complaints_upsert(lake.spark, odd_dir, lake.root)
    assert set(read_merged(lake).drop("update_id").collect()) == initial_rows

    for _ in range(2):
        warehouse.complaints_upsert(lake.spark, odd_dir, lake.root)
    changed_rows, rerun_rows = (
        lake.read_batches(MERGED_TABLE, MERGED_COMPLAINTS_SCHEMA, [batch_no]).collect()
        for batch_no in (1, 2)
    )
    assert changed_rows and not rerun_rows
    assert_same_rows(changed_rows, list(set(read_merged(lake).collect()) - stored_rows))
    lake.compact(MERGED_TABLE)
    assert_matches_sql(
        read_merged(lake).drop("update_id"), odd_dir, warehouse.COMPLAINTS_UPSERT_SQL
    )
