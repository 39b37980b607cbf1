import os

import pytest

from cardiolake.session import build_session, session_settings
from tests.awkward import write_edge_case_tables
from tests.support import DATA_FOLDERS, MANY_PARTITIONS_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST, to verify that results don't depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Past this limit Spark evicts skipped stages first, even new ones ``measure_input_and_shuffle_records`` needs.
        "spark.ui.retainedStages": "100000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        yield


@pytest.fixture
def without_adaptive_execution(spark):
    """Disable AQE so that queries are fully planned before they run and their generated code can be inspected."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATA_FOLDERS)
def any_dir(request, spark):
    """Parametrize a test over all data directories."""
    with session_settings(spark, DATA_FOLDERS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    """Parametrize a test over the data directories that contain training records."""
    return request.getfixturevalue(request.param)
