import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyreel.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session("tallyreel tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    """Force operators to use their large-scale strategies, even on small inputs."""
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-scale and large-scale operator strategies."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
