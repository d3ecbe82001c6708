from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture
def odd_docs(spark):
    return made_up.documents(spark, made_up.EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return made_up.documents(spark, [])
