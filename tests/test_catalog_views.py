"""Tests for the SQL view definitions on tables of unknown size. All facts are synthetic."""

import pytest

from tallyhouse.warehouse import views
from tests.shuffles import collect_shuffle_metrics
from tests.stars import NUM_FACTS, make_star_schema

EXPECTED_VIEW_ROWS = {
    "v_monthly_volume": [(1, "TRANSFER", NUM_FACTS, sum(range(NUM_FACTS)))],
    "v_fraud_by_type": [("TRANSFER", 64, NUM_FACTS, 64 / NUM_FACTS)],
}


@pytest.mark.parametrize("name", EXPECTED_VIEW_ROWS)
def test_view_aggregates_before_join_to_avoid_shuffling_facts(large_data_spark, name):
    star = make_star_schema(large_data_spark)
    columns = (
        "transaction_type_id",
        "amount",
        "amount < 64 AS is_fraud",
        "int(transaction_id % 3 + 1) AS sim_day",
    )
    star.facts.selectExpr(*columns).createOrReplaceTempView("fact_transactions")
    star.types.createOrReplaceTempView("dim_transaction_type")
    view = large_data_spark.sql(views.VIEW_DEFINITIONS[name].format(prefix=""))
    assert (
        sum(num_records for _, num_records in collect_shuffle_metrics(view))
        < NUM_FACTS / 100
    )
    assert view.collect() == EXPECTED_VIEW_ROWS[name]
