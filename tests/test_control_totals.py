"""Tests for weekly control totals. All facts are synthetic."""

from dataclasses import replace

from tallyhouse.warehouse import quality
from tests.shuffles import collect_shuffle_metrics
from tests.stars import NUM_ACCOUNTS, NUM_FACTS, make_star_schema


def test_distinct_counts_do_not_shuffle_every_id(spark):
    totals = quality.compute_control_totals(make_star_schema(spark))
    assert (
        sum(num_records for _, num_records in collect_shuffle_metrics(totals))
        < NUM_FACTS / 10
    )
    assert totals.collect() == [
        (1, "TRANSFER", NUM_FACTS, NUM_FACTS, NUM_ACCOUNTS, 7, sum(range(NUM_FACTS)))
    ]


def test_distinct_id_and_name_counts_ignore_duplicates_and_nulls(any_spark):
    star = make_star_schema(any_spark, transaction_id="nullif(id % 200 - 100, 5)")
    accounts = star.accounts.selectExpr("id", "nullif('C' || id % 5, 'C0') AS name")
    totals = quality.compute_control_totals(replace(star, accounts=accounts))
    assert totals.collect() == [
        (1, "TRANSFER", NUM_FACTS, 199, 4, 4, sum(range(NUM_FACTS)))
    ]
