"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.ordered import HOT_KEY_ROWS_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.store import Store
from tests.hostile import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a fuzzed copy of the small tables with hot keys, timestamp ties, nulls, negative amounts and malformed feed records."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_fuzzed_tables(Path(small), data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def tiny_keys_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the key-splitting code."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "3")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def no_automatic_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty output store in a temporary directory."""
    return Store(spark, str(tmp_path / "output"))
