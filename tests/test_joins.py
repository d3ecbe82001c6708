import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import hot_keys, lookup
from tallyhouse.operators.materialize import (
    SMALL_TABLE_SETTING,
    materialize,
    measure,
    store,
)
from tests.conftest import NO_BROADCAST, new_session

ROWS = 60_000


def make_skewed_df(spark):
    key_expr = "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END) AS key"
    return spark.range(ROWS, numPartitions=8).selectExpr("id", key_expr)


def table(spark):
    """Build a lookup table with two rows per key, including null, and thousands for key 8 (rare in the skewed data)."""
    return measure(
        spark.range(9000).selectExpr(
            "if(id < 2000, nullif(id div 2, 0), 8) AS key", "id AS value"
        )
    )


def compute_checksum(df):
    return df.select(
        F.count("*"), F.sum(F.hash(*sorted(set(df.columns) - {"key"})))
    ).first()[:]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(any_spark, how, null_safe):
    left = make_skewed_df(any_spark)
    right = table(any_spark)
    condition = (
        left.key.eqNullSafe(right.frame.key)
        if null_safe
        else left.key == right.frame.key
    )
    assert compute_checksum(
        lookup(left, right, ["key"], how, null_safe)
    ) == compute_checksum(left.join(right.frame, condition, how))


def test_hot_keys_are_distributed_across_partitions(spark):
    session = new_session(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    )
    assert len(hot_keys(make_skewed_df(session), ["key"])) == 2
    partition_counts_df = (
        lookup(make_skewed_df(session), table(session), ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < ROWS / 3


def test_lookup_table_hot_key_is_distributed_across_partitions(spark):
    session = new_session(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    )
    matched_df = lookup(make_skewed_df(session), table(session), ["key"]).filter(
        "key = 8"
    )
    assert matched_df.select(F.spark_partition_id()).distinct().count() > 3


def test_negative_zero_hot_key_matches_zero(large_data_spark):
    df = large_data_spark.range(ROWS, numPartitions=8).selectExpr(
        "-double(id div 1000000) AS key"
    )
    zero_key_table = measure(large_data_spark.range(1).selectExpr("double(id) AS key"))
    assert lookup(df, zero_key_table, ["key"]).count() == ROWS


@pytest.mark.parametrize("compute", [measure, materialize, store])
def test_string_length_counts_toward_broadcast_threshold(spark, compute):
    session = new_session(
        spark,
        {SMALL_TABLE_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    for length, is_small in [(1, True), (1000, False)]:
        names = compute(
            session.range(10).selectExpr("id AS key", f"repeat('x', {length}) AS name"),
            top=F.max("key"),
        )
        plan = (
            lookup(make_skewed_df(session), names, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert (names.rows, names.metrics, names.is_small, "Broadcast" in plan) == (
            10,
            {"top": 9},
            is_small,
            is_small,
        )
