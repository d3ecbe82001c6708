"""Tests for the violations reported by the quality gate. All fact rows are synthetic."""

import pytest

from tallyhouse.warehouse import quality
from tests.stars import make_star_schema


def violations(report_df):
    return {
        row.check_name: row.violations for row in report_df.collect() if row.violations
    }


@pytest.mark.parametrize(
    ("transaction_id", "expected"),
    [
        ("if(id = 6000, 63, id)", {"duplicate_ids": 1}),
        ("if(id < 6, -1 - id % 2, id)", {"duplicate_ids": 2}),
        ("if(id < 2, NULL, id)", {"duplicate_ids": 1}),
        ("nullif(id, 0)", {}),
    ],
)
def test_detects_duplicate_transaction_ids(spark, transaction_id, expected):
    assert (
        violations(quality.build_gate_report(make_star_schema(spark, transaction_id)))
        == expected
    )
