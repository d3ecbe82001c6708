import numpy as np
import pandas as pd
import pytest

from tallyhouse.analysis.amounts import sample_for_plot
from tallyhouse.operators import distributions
from tallyhouse.plans import transactions
from tallyhouse.schemas import OUTFLOW_TYPES
from tallyhouse.sources.inputs import read_table
from tallyhouse.warehouse.transform import prepare_for_analysis
from tests.compare import assert_same_rows, read_valid_payments
from tests.made_up import frame


def make_single_group_df(spark, values):
    return frame(spark, [("g", float(value)) for value in values], "g string, v double")


def assert_close_to_exact_density(curve, values, max_bandwidth_rows):
    bandwidth = np.std(values, ddof=1) * min(len(values), max_bandwidth_rows) ** -0.2
    grid = np.linspace(min(values) - 3 * bandwidth, max(values) + 3 * bandwidth, 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - np.array(values)) / bandwidth) ** 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected = kernels.mean(axis=1)
    curve = curve.sort_values("point_no")
    assert curve.point_no.tolist() == list(range(200))
    assert curve.x.tolist() == pytest.approx(grid)
    assert curve.density.tolist() == pytest.approx(expected, abs=0.002 * expected.max())


def test_kde_matches_exact_density(case):
    curves = transactions.kde_curve(*case).toPandas()
    payments = read_valid_payments(case.data_dir)
    assert set(curves.type_name) == set(OUTFLOW_TYPES)
    for type_name, curve in curves.groupby("type_name"):
        assert_close_to_exact_density(
            curve, payments[payments.type == type_name].log_amount, 150_000
        )


def test_kde_is_accurate_when_outliers_widen_grid(spark):
    values = [*np.random.default_rng(0).normal(50, 0.01, 30_000), 0.0, 117.0]
    curve = distributions.kernel_density(
        make_single_group_df(spark, values), "v", ["g"], 20_000
    ).toPandas()
    assert_close_to_exact_density(curve, values, 20_000)


def test_kde_is_empty_for_constant_values(spark):
    assert distributions.kernel_density(
        make_single_group_df(spark, [0.1] * 30), "v", ["g"], 100
    ).isEmpty()


@pytest.mark.parametrize("values", [[0, 10], [3, 3], [step / 10 for step in range(31)]])
def test_histogram_matches_numpy(spark, values):
    bins = distributions.histogram(
        make_single_group_df(spark, values),
        "v",
        float(min(values)),
        float(max(values)),
        30,
    )
    counts, edges = (array.tolist() for array in np.histogram(values, 30))
    assert_same_rows(bins.collect(), zip(range(1, 31), edges, edges[1:], counts))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 4, 8, 30], (5, 2, 4, 8, 1, 8, 1)),
        ([0, 0, 0, 100], (4, 0, 0, 25, 0, 25, 1)),
    ],
)
def test_boxplot_whiskers_end_at_data_points_but_never_inside_box(
    spark, values, expected
):
    assert (
        distributions.box_stats(
            make_single_group_df(spark, values), "v", ["g"]
        ).first()[1:]
        == expected
    )


def run_clipping(values):
    iterations = 0
    while (
        values.nunique() > 1
        and (is_outlier := (values - values.mean()).abs() > 3 * values.std()).any()
    ):
        values = values[~is_outlier]
        iterations = iterations + 1
    return values, iterations


def test_clipped_thresholds_match_reference_implementation(case):
    expected = []
    for type_name, log_amounts in (
        read_valid_payments(case.data_dir).groupby("type").log_amount
    ):
        values, iterations = run_clipping(log_amounts)
        stats = (
            (values.std(), np.expm1(values.mean() + 3 * values.std()))
            if len(values) > 1
            else (None, None)
        )
        expected.append((type_name, iterations, len(values), values.mean(), *stats))
    assert_same_rows(transactions.clipped_amount_thresholds(*case).collect(), expected)


def test_sigma_clipping_iteratively_removes_masked_outliers(spark):
    values = [0.0] * 20 + [(-0.4) ** power for power in range(26)]
    inliers, iterations = run_clipping(pd.Series(values))
    moments = distributions.sigma_clipped_moments(
        make_single_group_df(spark, values), "v", ["g"], 3
    )
    assert moments.first()[1:] == (iterations, len(inliers), 0.0, 0.0)
    assert iterations > 20


def test_samples_have_exact_size_and_are_deterministic_and_unbiased(spark, sample_dir):
    payments = prepare_for_analysis(read_table(spark, sample_dir, "payments"))
    population = read_valid_payments(sample_dir).query(f"type in {OUTFLOW_TYPES}")

    def sample_ids(df, size, seed=42):
        return sorted(
            row.payment_id for row in sample_for_plot(df, size, seed).collect()
        )

    selected_ids = sample_ids(payments, 1000)
    assert (
        selected_ids
        == sample_ids(payments.repartition(7), 1000)
        != sample_ids(payments, 1000, seed=1)
    )
    assert sample_ids(payments, 10**6) == sorted(population.payment_id)
    for _, group in population.groupby("type"):
        sample = group[group.payment_id.isin(selected_ids)]
        assert len(sample) == 1000
        for column in ("log_amount", "step"):
            assert (
                abs(sample[column].mean() - group[column].mean())
                < 4 * group[column].std() / 1000**0.5
            )
