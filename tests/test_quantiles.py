import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quantiles import (
    MAX_SORTED_VALUES,
    exact_quantiles,
    overall_quantiles,
)
from tests.compare import assert_same_rows
from tests.made_up import frame

PROBABILITIES = {
    "low": 0.0,
    "p01": 0.01,
    "median": 0.5,
    "p90": 0.9,
    "p999": 0.999,
    "high": 1.0,
}


def groups():
    rng = random.Random(5)
    return {
        "spread": [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(2000)],
        "crowded": [1e9 + rng.random() ** 8 for _ in range(3000)],
        "tied": [rng.choice([0.0, -0.0, 0.0, 1e-12, 2.5]) for _ in range(1500)],
        "pair": [1.0, 1000.0],
        "single": [7.0],
        None: [1.0, 2.0, 4.0, 8.0, 30.0],
    }


@pytest.mark.parametrize(
    "max_sorted", [MAX_SORTED_VALUES, 500], ids=["sorted at once", "split first"]
)
def test_quantiles_match_numpy(any_spark, max_sorted):
    rows = [
        (group, value)
        for group, values in groups().items()
        for value in [*values, None]
    ] + [("void", None)]
    actual_df = exact_quantiles(
        frame(any_spark, rows, "g string, x double"),
        "x",
        PROBABILITIES,
        ["g"],
        max_sorted,
    )
    expected = [
        (
            group,
            len(values),
            *np.quantile(values, list(PROBABILITIES.values())).tolist(),
        )
        for group, values in groups().items()
    ]
    assert_same_rows(
        actual_df.collect(),
        [*expected, ("void", 0, *[None] * len(PROBABILITIES))],
        tolerance=1e-15,
    )


def test_overall_quantiles_support_multiple_measures(spark):
    measures = {"id": F.col("id"), "doubled": F.col("id") * 2, "absent": F.lit(None)}
    actual = overall_quantiles(spark.range(10), measures, {"median": 0.5})
    assert actual == {
        "id": {"median": 4.5},
        "doubled": {"median": 9.0},
        "absent": {"median": None},
    }
