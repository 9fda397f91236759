"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nextbuy.scratch import CHECKPOINT_DIR
from nextbuy.session import build_session
from nextbuy.settings import BROADCAST_BYTES_KEY, TASK_BYTES_KEY
from nextbuy.sources.tables import SCHEMAS
from tests.shop import generate_edge_case_tables, write_raw_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the supplied marketplace sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic shop dataset with edge-case rows and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def raw_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic session and catalog records as raw files and return their directory."""
    return write_raw_folder(tmp_path_factory.mktemp("raw"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty table for every schema and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "blocks"])
def either_path(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Run a test twice: with the default limits, then with broadcasting disabled and a task size that splits groups."""
    if request.param == "blocks":
        configure(
            {
                BROADCAST_BYTES_KEY: -1,
                TASK_BYTES_KEY: 1024,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
