import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadflow.scaling.crowds import SKEW_THRESHOLD_ROWS_SETTING
from roadflow.scaling.lookup import BROADCAST_ROWS_SETTING
from roadflow.session import build_session
from tests.awkward_dataset import write_edge_case_dataset
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "roadflow-tests",
        {
            # Allow two attempts per task so that tests can force a retry.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            # Tuned for thousands of small jobs in a short-lived JVM.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes code that treats wall-clock timestamps as instants.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["small_dataset", "awkward_dataset"])
def dataset(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths by lowering the skew threshold and disabling broadcast joins."""
    overrides = {
        SKEW_THRESHOLD_ROWS_SETTING: "25",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["ordinary", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
