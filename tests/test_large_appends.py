"""Tests for appends where the account dimension is too large to broadcast."""

from unittest import mock

from tallyhouse.warehouse import incremental, load, quality
from tests import test_large_loads
from tests.shuffles import collect_shuffle_metrics, shuffles_while_writing
from tests.test_large_loads import ROWS, assert_holds_first_payments, payments

lake = test_large_loads.lake


def test_append_shuffles_each_payment_once(lake):
    live = load.load(lake, payments(lake.spark, 0))
    with shuffles_while_writing(load.FACTS_TABLE) as shuffles:
        appended = incremental.append_payments(live, payments(lake.spark, ROWS))
    assert [
        num_records for columns, num_records in shuffles if "amount" in columns
    ] == [ROWS]
    assert_holds_first_payments(appended, 2 * ROWS)


def test_append_quality_gate_does_not_shuffle_account_ids(lake):
    live = load.load(lake, payments(lake.spark, 0))
    with mock.patch.object(
        quality, "enforce_gate", wraps=quality.enforce_gate
    ) as gate_spy:
        appended = incremental.append_payments(live, payments(lake.spark, ROWS))
    assert (
        sum(
            num_records
            for columns, num_records in collect_shuffle_metrics(
                *gate_spy.call_args.args
            )
            if "parent" in columns
        )
        == 0
    )
    assert_holds_first_payments(appended, 2 * ROWS)
