"""Shared fixtures for Spark sessions and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadpace.operators.road import Road
from roadpace.schemas import CAMERA
from roadpace.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.builders import THREE_CAMERAS, frame, require_test_data_dir

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # The tables are tiny, so test runtime scales with the number of tasks.
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def far_away_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a half-hour UTC offset and DST. Results must not depend on the zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return require_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def road(spark: SparkSession) -> Road:
    return Road.from_tables(frame(spark, CAMERA, THREE_CAMERAS))
