import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, stats
from tests.made_up import frame


def test_moments_are_bias_corrected(spark):
    df = frame(spark, [(1.0,), (2.0,), (4.0,), (8.0,), (30.0,), (None,)], "x double")
    actual = df.agg(
        stats.sample_sd("x"),
        stats.sample_skewness("x"),
        stats.sample_excess_kurtosis("x"),
    ).first()
    assert tuple(actual) == pytest.approx((12.041595, 1.975910, 3.985969))


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(1003, numPartitions=7).selectExpr("0.1D AS x", "double(id) AS y")
    actual_df = df.agg(
        stats.mean("x"),
        stats.sample_sd("x"),
        stats.sample_skewness("x"),
        stats.pearson("x", "y"),
        stats.ols_slope("x", "y"),
        stats.ols_slope("y", "x"),
        stats.ols_intercept("y", "x"),
    )
    assert tuple(actual_df.first()) == (0.1, 0.0, None, None, None, 0.0, 0.1)


def test_p_values_match_the_closed_forms_of_students_t(spark):
    cases = [
        (0.6, 3, 1 - 2 * math.asin(0.6) / math.pi),
        (-0.3, 4, 0.7),
        (0.5, 6, 1 - 0.5 * (1 + 0.75 / 2)),
        (0.0, 31, 1.0),
        (-1.0, 31, 0.0),
        (1.0, 2, None),
        (None, 31, None),
    ]
    df = frame(spark, cases, "r double, n long, expected double")
    for expected, actual in df.select(
        "expected", stats.correlation_p_value(F.col("r"), F.col("n"))
    ).collect():
        assert actual == pytest.approx(expected, abs=1e-13)


def test_calendar_parts_at_their_boundaries(spark):
    expected = {
        1: (1, 1, 0),
        24: (1, 1, 23),
        25: (2, 1, 0),
        168: (7, 1, 23),
        169: (8, 2, 0),
        0: (1, 1, -1),
    }
    expected[-(2**31)] = (-89478484, -12782639, -9)
    steps_df = frame(spark, [(step,) for step in expected], "step int")
    actual = steps_df.select(
        "step", calendar.sim_day(), calendar.sim_week(), calendar.hour_of_day()
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected
