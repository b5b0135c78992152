from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from corpusfreq.session import get_session
from tests.made_up_tables import make_edge_case_tables, write_tables

# Tests run many tiny jobs, which are fastest with a small heap and the C1 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session with a Turkish locale and UTC+05:30 offset, to expose locale and time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Duser.language=tr -Duser.country=TR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test."""
    original_settings = {}

    def set_conf(key: str, value: object) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over typical tables, edge-case tables planned as if large, and empty tables."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
