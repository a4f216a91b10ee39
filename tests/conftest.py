import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from surveil.session import get_session
from tests.awkward import make_edge_case_tables
from tests.support import write_data_folder, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = get_session("local[*]", spark_conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to get the plans used for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            yield


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
