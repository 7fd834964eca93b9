"""Shared fixtures: one Spark session for the whole test run and three input datasets."""

import os

import pytest

from onblock.session import open_session
from tests.awkward import make_edge_case_rows, write_tables
from tests.helpers import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use an unusual time zone, since results must not depend on this setting.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the supplied dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Dataset(
        write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request):
    """Parametrize a test over the three input datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "table")
