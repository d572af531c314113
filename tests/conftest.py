import os
from pathlib import Path

import pytest

from rookery.operators import skew
from rookery.plans.warehouse import Warehouse
from rookery.queries import discover_queries
from rookery.session import build_session, settings
from tests.awkward import generate_edge_case_tables
from tests.support import RUN_TIME, values, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that wrongly depend on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Force small tables through the large-table code paths: real shuffles and skewed keys split across blocks."""
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 0)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_folders():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(sample_folders):
    return str(sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def large_data(sample_folders):
    return str(sample_folders / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a named query on tables given as lists of rows and returns the sorted result."""
    return lambda name, **tables: values(
        discover_queries()[name](spark, write_tables(tmp_path, **tables))
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse):
    return warehouse.run(RUN_TIME)
