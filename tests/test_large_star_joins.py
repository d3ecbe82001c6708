"""Tests for star joins where the account dimension is too large to broadcast. All fact rows are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest

from tallyhouse.operators import ordering
from tallyhouse.operators.materialize import SMALL_TABLE_SETTING
from tallyhouse.warehouse.star import join_dimensions
from tests.conftest import NO_BROADCAST, new_session
from tests.shuffles import collect_shuffle_metrics
from tests.stars import NUM_ACCOUNTS, NUM_FACTS, make_star_schema


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 1000)
    return new_session(spark, {**NO_BROADCAST, SMALL_TABLE_SETTING: "100"})


def test_sender_and_receiver_joins_share_one_fact_shuffle(session):
    joined_df = join_dimensions(make_star_schema(session))
    assert [
        num_records
        for columns, num_records in collect_shuffle_metrics(joined_df)
        if "amount" in columns
    ] == [NUM_FACTS]
    actual = sorted(
        (row.transaction_id, row.sender_name, row.receiver_name)
        for row in joined_df.collect()
    )
    assert actual == [
        (i + 1, f"C{i % NUM_ACCOUNTS}", f"C{i % 7}") for i in range(NUM_FACTS)
    ]


@pytest.mark.parametrize(
    "transaction_id", ["nullif(id % 3000, 5)", "if(id % 2 = 0, 7, id)"]
)
def test_shuffle_join_matches_broadcast_join_with_null_and_duplicate_keys(
    spark, session, transaction_id
):
    def count_joined_rows(spark_session):
        star = make_star_schema(spark_session, transaction_id)
        accounts_df = star.accounts.selectExpr("nullif(id % 45, 3) AS id", "name")
        return Counter(join_dimensions(replace(star, accounts=accounts_df)).collect())

    assert count_joined_rows(session) == count_joined_rows(spark)
