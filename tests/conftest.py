import os

import pytest

from clubflow.session import build_session
from clubflow.sinks.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Reduce per-job overhead, since the tests run thousands of tiny jobs.
            "spark.default.parallelism": "3",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.buffer.pageSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_data_dir(request):
    """Parametrize a test over the sample tables and the hand-built edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
