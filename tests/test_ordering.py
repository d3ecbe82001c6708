import math
import random
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    average_ranks,
    number_rows,
    number_sorted,
    running_sums,
)
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_NAMES, frame


def make_rows_with_ties():
    rng = random.Random(3)

    def random_value():
        return rng.choice(
            [
                0.0,
                -0.0,
                5e-324,
                rng.randint(-5, 5) / 1,
                rng.gauss(0, 1e6),
                sys.float_info.max,
            ]
        )

    return [
        (row_id, rng.choice("aab"), random_value(), random_value())
        for row_id in range(3000)
    ]


def test_number_rows_handles_ids_that_collide_as_doubles(large_data_spark):
    ids = random.Random(4).sample(range(-5000, 5000), 2000) + [
        2**62 + offset for offset in range(500)
    ]
    numbered_df = number_rows(
        frame(large_data_spark, zip(ids), "id long").repartition(5),
        "id",
        "place",
        after=10,
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted(ids), start=11)
    )


def test_names_are_numbered_in_code_point_order(large_data_spark):
    names = EDGE_CASE_NAMES + [f"C{i}" for i in range(500)]
    numbered = number_sorted(
        frame(large_data_spark, zip(names), "name string").repartition(5),
        ["name"],
        "id",
    )
    assert sorted(map(tuple, numbered.frame.collect())) == list(
        enumerate(sorted(names), start=1)
    )
    assert numbered.rows == len(names)


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_match_brute_force(large_data_spark, descending):
    rows = make_rows_with_ties()
    df = frame(large_data_spark, rows, "id long, g string, x double, y double")
    actual = running_sums(df, "x", {"ids": F.sum("id")}, ["g"], descending).collect()

    def sum_ids(group, bound=-math.inf if descending else math.inf):
        return sum(
            i
            for i, g, x, _ in rows
            if g == group and (x >= bound if descending else x <= bound)
        )

    assert set(map(tuple, actual)) == {
        (g, x, sum_ids(g, x), sum_ids(g)) for g, x in {row[1:3] for row in rows}
    }
    assert len(actual) == len({row[1:3] for row in rows})


def test_average_ranks_match_pandas(large_data_spark):
    rows = make_rows_with_ties()
    expected = (
        pd.DataFrame(rows, columns=["id", "g", "x", "y"])
        .groupby("g")[["x", "y"]]
        .rank()
    )
    df = frame(large_data_spark, rows, "id long, g string, x double, y double")
    actual = (
        average_ranks(df, ["x", "y"], ["g"]).select("id", "x_rank", "y_rank").collect()
    )
    assert_same_rows(actual, expected.itertuples())


def test_average_ranks_distribute_skewed_value_across_partitions(large_data_spark):
    skewed_df = large_data_spark.range(80_000, numPartitions=8).selectExpr(
        "double(if(id % 2 = 0, 0, id)) AS x"
    )
    partition_counts_df = (
        average_ranks(skewed_df, ["x"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("x_rank").alias("n"))
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] < 80_000 / 3
