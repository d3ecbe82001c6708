"""Tests for streaming ingestion of payment files into the live warehouse."""

from unittest import mock

import pytest

from tallyhouse.errors import WarehouseError
from tallyhouse.plans import fraud, streams, warehouse
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import sql_catalog
from tallyhouse.warehouse.stored import FACTS_TABLE, Warehouse
from tests import made_up
from tests.conftest import new_session
from tests.stopping import stops_while_writing


def write_landing_file(landing_dir, file_name, row_count):
    made_up.write_csv_files(
        landing_dir / "payment_csv",
        made_up.make_payment_file_records(file_name, row_count),
    )
    return str(landing_dir)


def test_each_file_loads_exactly_once_across_failures_and_batch_appends(
    spark, tmp_path
):
    lake = Lake.at(new_session(spark), str(tmp_path / "warehouse"))
    warehouse.append_delivery(
        lake.spark,
        write_landing_file(tmp_path / "by hand", "a.csv", 3),
        lake.root,
        list_facts=False,
    )
    sql_catalog.register(Warehouse.open(lake), "streamed")

    def run_stream():
        return streams.stream_into_warehouse(
            lake.spark, str(tmp_path / "landing"), lake.root
        )

    def get_transaction_count():
        return (
            fraud.overall_fraud_rate(lake.spark, lake.root).first().total_transactions
        )

    write_landing_file(tmp_path / "landing", "a.csv", 3)
    write_landing_file(tmp_path / "landing", "b.csv", 4)
    with stops_while_writing(FACTS_TABLE):
        run_stream()
    assert get_transaction_count() == 3

    fail_after_publish = mock.patch.object(
        sql_catalog, "refresh", side_effect=RuntimeError("stopped on purpose")
    )
    with fail_after_publish, pytest.raises(Exception, match="on purpose"):
        run_stream()
    assert get_transaction_count() == 7

    assert run_stream().first().transaction_count == 7
    assert sorted(
        row.transaction_id for row in Warehouse.open(lake).star.facts.collect()
    ) == [*range(1, 8)]
    assert new_session(spark).table(f"streamed.{FACTS_TABLE}").count() == 7


def test_stream_without_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "landing" / "payment_csv").mkdir(parents=True)
    assert streams.stream_into_warehouse(spark, str(tmp_path / "landing")).isEmpty()


def test_stream_rejects_target_with_unpublished_warehouse_tables(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "unpublished"))
    lake.replace("wh_facts", spark.range(1))
    with pytest.raises(WarehouseError, match="no load has published"):
        streams.stream_into_warehouse(
            spark, write_landing_file(tmp_path / "landing", "a.csv", 1), lake.root
        )
