import os
from collections import namedtuple
from pathlib import Path

import pytest

from tallyhouse.operators.materialize import SMALL_TABLE_SETTING
from tallyhouse.session import build_session
from tests import made_up

NO_BROADCAST = {SMALL_TABLE_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

Case = namedtuple("Case", ["spark", "data_dir"])


def new_session(spark, settings=None):
    """Create a session with isolated temp views and configuration on the shared Spark context."""
    session = spark.newSession()
    for key, value in (settings or {}).items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_data_spark(spark):
    """Return a session with broadcast joins and AQE coalescing disabled, to exercise the large-input code paths."""
    return new_session(spark, {**NO_BROADCAST, **NO_COALESCING})


@pytest.fixture(params=["spark", "large_data_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    """Return a factory that builds a temp directory path and writes any given tables to it."""
    return lambda name, **tables: (
        made_up.write_tables(tmp_path / name, tables)
        if tables
        else str(tmp_path / name)
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.make_edge_case_tables(), []),
    )


@pytest.fixture(
    params=[("spark", "sample_dir"), ("large_data_spark", "odd_dir")],
    ids=["sample", "odd"],
)
def case(request):
    """Return job arguments: sample tables on the default session, or edge-case tables on the large-input session."""
    return Case(*map(request.getfixturevalue, request.param))
