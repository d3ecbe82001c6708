"""Helpers for comparing job output with an expected table, ignoring row order."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plans._sql import VALID_PAYMENTS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in an input directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_valid_payments(data_dir: str) -> pd.DataFrame:
    """Read the valid payments with ``fraud``, ``sim_day``, ``drain`` and ``log_amount`` for brute-force checks."""
    return run_sql(data_dir, f"WITH {VALID_PAYMENTS} SELECT * FROM valid").to_pandas()


def read_report(out_dir, name: str) -> list[dict[str, str]]:
    """Read a report's rows in file order. The report must be a single CSV file."""
    (path,) = Path(out_dir, "reports", name).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two collections of tuples are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the output of ``sql``."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _iter_rows(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10)
    return a == b
