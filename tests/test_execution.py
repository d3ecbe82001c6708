"""Tests for job execution behavior rather than job results."""

import re
from types import SimpleNamespace

import pytest

from tallyhouse.plans import detection, feed, transactions, warehouse
from tallyhouse.session import fresh_dir, run_concurrently, shared_dir
from tests.conftest import new_session


@pytest.fixture
def plan_of(spark, sample_dir):
    session = new_session(spark, {"spark.sql.maxMetadataStringLength": "2000"})
    return (
        lambda job: job(session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_validity_and_type_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema",
        plan_of(transactions.log_amounts_for_types),
    )
    for predicate in (
        "IsNotNull(name_dest)",
        "GreaterThanOrEqual(amount,0.0)",
        "In(type, [CASH_OUT,TRANSFER])",
    ):
        assert predicate in pushed_filters


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<type:string,amount:double>" in plan_of(
        feed.total_amount_by_type
    )
    assert "balance" not in plan_of(transactions.daily_volume)


@pytest.mark.parametrize(
    "job",
    [detection.fraud_rule_flags, warehouse.balance_anomalies, warehouse.star_join],
)
def test_joins_with_small_tables_do_not_shuffle(plan_of, job):
    assert not re.search(r"\bExchange", plan_of(job))


def test_intermediate_results_use_shared_directory(spark):
    assert fresh_dir(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    )
    assert fresh_dir(spark, "a") != fresh_dir(spark, "a")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(stub_spark)


def test_concurrent_actions_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
