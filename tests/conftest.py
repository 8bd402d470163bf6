"""Fixtures shared by all tests."""

import functools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import invented_tables
from tests.helpers import SHUFFLE_JOIN_CONF, run_queries, session_settings
from tritally import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tritally-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Skipping checksum files halves the time spent writing many small tables.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        # Some tests simulate shuffle output loss far more often than it occurs on a real cluster.
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get(settings.CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shuffled_joins(spark):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return invented_tables.write(
        tmp_path_factory.mktemp("awkward"), invented_tables.awkward()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return invented_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_outcomes(request, spark):
    """Return a cached function that concurrently runs the selected tests' queries on a dataset."""

    @functools.cache
    def run_selected_queries(dataset_name, data_dir):
        tests = (
            item for item in request.session.items if "result" in item.fixturenames
        )
        cases = (test.callspec.params for test in tests)
        query_names = {
            case["query"] for case in cases if case["data_dir"] == dataset_name
        }
        return run_queries(spark, data_dir, query_names)

    return run_selected_queries


@pytest.fixture
def result(request, query_outcomes, data_dir, query):
    """Return the result of the catalog query named by the ``query`` parameter on ``data_dir``."""
    return query_outcomes(request.node.callspec.params["data_dir"], data_dir)[
        query
    ].result()
