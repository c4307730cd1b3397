"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(autouse=True)
def session_is_running(spark: SparkSession) -> None:
    """Ensure there is an active SparkSession, which the sample builders require."""
