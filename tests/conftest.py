import os

import pytest

from bayledger.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The test data spans a DST gap in this time zone, which must not affect any result.
            "spark.sql.session.timeZone": "Australia/Sydney",
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[8,2]",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.defaultJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
