"""Tests for loads where the account dimension is too large to broadcast. All payments are synthetic."""

import pytest

from tallyhouse.operators import ordering
from tallyhouse.operators.materialize import SMALL_TABLE_SETTING
from tallyhouse.sources.lake import Lake
from tallyhouse.warehouse import draft, load
from tests.conftest import NO_BROADCAST, new_session
from tests.shuffles import shuffles_while_writing

ROWS = 3000


@pytest.fixture
def lake(spark, tmp_path, monkeypatch):
    """Return a lake with thresholds lowered so that a few thousand payments count as a large load."""
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 1000, raising=False)
    monkeypatch.setattr(draft, "_MIN_FACTS_PER_TASK", 1000)
    return Lake(
        new_session(spark, {**NO_BROADCAST, SMALL_TABLE_SETTING: "2000"}), str(tmp_path)
    )


def names(index):
    return f"C{index % 1700}", "M0" if index % 2 else f"C{index}"


def payments(spark, first):
    return spark.range(first, first + ROWS, numPartitions=2).selectExpr(
        *(
            "7 * id AS payment_id",
            "int(id % 48 + 1) AS step",
            "'TRANSFER' AS type",
            "double(id) AS amount",
        ),
        *(
            "'C' || id % 1700 AS name_orig",
            "0D AS old_balance_org",
            "0D AS new_balance_org",
        ),
        *(
            "if(id % 2 = 1, 'M0', 'C' || id) AS name_dest",
            "0D AS old_balance_dest",
            "0D AS new_balance_dest",
        ),
        *("0 AS is_fraud", "0 AS is_flagged_fraud"),
    )


def assert_holds_first_payments(warehouse, count):
    account_names = dict(warehouse.star.accounts.collect())
    facts_df = warehouse.star.facts.select(
        "transaction_id", "amount", "sender_account_id", "receiver_account_id"
    )
    actual = [
        (*fact[:2], account_names[fact[2]], account_names[fact[3]])
        for fact in facts_df.collect()
    ]
    assert sorted(actual) == [(i + 1, i, *names(i)) for i in range(count)]


def test_load_shuffles_each_payment_once(lake):
    with shuffles_while_writing(load.FACTS_TABLE) as shuffles:
        loaded = load.load(lake, payments(lake.spark, 0))
    assert [
        num_records for columns, num_records in shuffles if "amount" in columns
    ] == [ROWS]
    assert_holds_first_payments(loaded, ROWS)
