from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.analysis import complaints, macro
from tallyhouse.errors import RowCountMismatchError
from tallyhouse.plans.complaints import MONTHLY_COMPLAINTS_SQL, complaint_forecast
from tallyhouse.schemas import COMPLAINTS, OBSERVATIONS
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_analysis_df, frame, make_payment


def make_complaints_df(spark, rows):
    return frame(
        spark,
        [
            {"complaint_id": complaint_id, **row}
            for complaint_id, row in enumerate(rows)
        ],
        COMPLAINTS,
    )


@pytest.mark.parametrize(
    ("counts", "include_current", "thresholds"),
    [
        ([10, 10, 10, 10, 10, 11], True, [10.983163]),
        ([10**12] * 5 + [10**12 + 1], True, [10**12 + 0.983163]),
        ([1] * 5 + [10**12], True, [0.983163e12]),
        ([10, 12, 9, 11, 10, 20], True, []),
        ([7] * 6, True, []),
        ([1, 1, 1, 1, 99], True, []),
        ([10, 12, 9, 11, 10, 8, 20], False, [12.828427]),
        ([13, 7, 11, 9, 10, 10, 14], False, []),
    ],
)
def test_spikes_require_six_months_and_must_exceed_threshold(
    spark, counts, include_current, thresholds
):
    rows = [
        ("card", date(2020 + index, 1, 1), count) for index, count in enumerate(counts)
    ]
    monthly_df = frame(spark, rows, "product string, month date, complaint_count long")
    spikes_df = complaints.detect_monthly_spikes(monthly_df, include_current)
    assert [row.threshold for row in spikes_df.collect()] == pytest.approx(thresholds)


def test_top_issues_include_ties(spark):
    rows = [
        {"product": "card", "issue": str(issue)}
        for issue, n in enumerate([9, 8, 7, 6, 5, 5, 4])
        for _ in range(n)
    ]
    issues_df = complaints.get_top_issues(make_complaints_df(spark, rows))
    assert sorted(row.issue_rank for row in issues_df.collect()) == [1, 2, 3, 4, 5, 5]


def test_forecast_matches_least_squares(case):
    expected = []
    for product, counts in (
        run_sql(case.data_dir, MONTHLY_COMPLAINTS_SQL).to_pandas().groupby("product")
    ):
        months = pd.date_range(
            counts.month.min(), counts.month.max() + pd.DateOffset(months=6), freq="MS"
        )
        history = counts.set_index("month").complaint_count.reindex(
            months.date[:-6], fill_value=0
        )
        design_matrix = np.column_stack(
            [np.eye(12)[months.month - 1], np.arange(len(months))]
        )
        coefs = np.linalg.lstsq(design_matrix[:-6], history.to_numpy(float))[0]
        expected += [
            (product, month, value, coefs[-1])
            for month, value in zip(months.date[-6:], design_matrix[-6:] @ coefs)
        ]
    assert_same_rows(complaint_forecast(*case).collect(), expected)


def test_forecast_requires_two_years_of_history(spark):
    date_ranges = {
        "short": (date(2020, 1, 31), date(2021, 11, 30)),
        "enough": (date(2020, 1, 31), date(2021, 12, 1)),
    }
    rows = [
        {"product": product, "date_received": day}
        for product, days in date_ranges.items()
        for day in days
    ]
    assert [
        row.product
        for row in complaints.forecast(make_complaints_df(spark, rows)).collect()
    ] == ["enough"] * 6


def test_macro_dataset_skips_missing_day_but_fails_on_missing_indicator(spark):
    payments_df = make_analysis_df(
        spark, [make_payment(step, step=step) for step in (1, 25, 73)]
    )
    observations = [
        (series, date(2019, month, 1), None)
        for series in ("CPIAUCSL", "UNRATE")
        for month in (1, 2, 3)
    ]
    monthly_df = macro.build_macro_dataset(
        payments_df, frame(spark, observations, OBSERVATIONS)
    )
    assert {row.month_number: row.month.month for row in monthly_df.collect()} == {
        1: 1,
        2: 2,
        4: 3,
    }
    with pytest.raises(RowCountMismatchError, match="3 rows into 2"):
        macro.build_macro_dataset(
            payments_df, frame(spark, observations[:-1], OBSERVATIONS)
        )
