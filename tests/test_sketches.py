import numpy as np
import pytest

from tallyhouse.analysis.fraud import DRAIN_QUANTILES
from tallyhouse.analysis.sketches import find_frequent_receivers
from tallyhouse.plans import feed, transactions
from tests.compare import run_sql, read_valid_payments


def test_approx_cutoffs_are_within_rank_error_bound(case):
    payments = read_valid_payments(case.data_dir).dropna(subset="drain")
    cutoffs = transactions.approx_drain_cutoffs(*case).collect()
    assert len(cutoffs) == len(DRAIN_QUANTILES) * (payments.type.nunique() + 1)
    for type_name, level, n, cutoff in cutoffs:
        values = np.abs(
            (
                payments if type_name is None else payments[payments.type == type_name]
            ).drain
        )
        assert n == len(values)
        assert values.min() <= cutoff <= values.max()
        assert (values < cutoff).sum() <= (DRAIN_QUANTILES[level] + 0.001) * n + 1
        assert (values <= cutoff).sum() >= (DRAIN_QUANTILES[level] - 0.001) * n - 1


def test_approx_active_accounts_are_close_to_exact_counts(case):
    payments = read_valid_payments(case.data_dir)
    daily_rows = transactions.approx_active_accounts(*case).collect()
    assert {
        row.sim_day: row.transaction_count for row in daily_rows
    } == payments.sim_day.value_counts().to_dict()
    for day, _, *estimates in daily_rows:
        for estimate, first_day in zip(estimates, (day, day - 6, -np.inf), strict=True):
            window_payments = payments[payments.sim_day.between(first_day, day)]
            assert estimate == pytest.approx(
                len({*window_payments.name_orig, *window_payments.name_dest}), rel=0.03
            )


def assert_heavy_hitters(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {name for name, count in exact_counts.items() if count >= total / 1000} <= {
        row.name_dest for row in actual_rows
    }
    for name, estimate, total_count in actual_rows:
        assert total_count == total
        assert exact_counts[name] >= total / 2000
        assert abs(estimate - exact_counts[name]) <= total / 2000


def test_finds_heavy_hitter_receivers(case):
    names = (
        run_sql(case.data_dir, "SELECT name_dest FROM payments").to_pandas().name_dest
    )
    assert_heavy_hitters(
        feed.approx_heavy_receivers(*case).collect(), names.value_counts().to_dict()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 7 = 0 THEN NULL
                   WHEN id < 200000 THEN concat('frequent', int(pow(id, 0.4))) ELSE string(id) END AS name_dest"""
    payments_df = spark.range(900_000, numPartitions=6).selectExpr(name_expr)
    assert_heavy_hitters(
        find_frequent_receivers(payments_df).collect(),
        payments_df.toArrow().to_pandas().name_dest.value_counts().to_dict(),
    )
