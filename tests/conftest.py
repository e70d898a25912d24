"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from daybook.session import build_session
from tests.support.compare import sample_dir
from tests.support.hostile import generate_adversarial_tables
from tests.support.tables import write_tables

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    local_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("daybook-tests", "local[*]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of adversarial input tables covering edge cases."""
    path = str(tmp_path_factory.mktemp("hostile"))
    write_tables(path, **generate_adversarial_tables())
    return path


@pytest.fixture(params=["hostile", "sf0.01"])
def any_dir(request: pytest.FixtureRequest, hostile_dir: str) -> str:
    """Parametrize a test over the adversarial and sample data directories."""
    return hostile_dir if request.param == "hostile" else sample_dir(request.param)


@pytest.fixture
def data_dir(spark: SparkSession, tmp_path: Path) -> str:
    """Return a temporary path for a test's input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return a temporary path for a job's output tables."""
    return str(tmp_path / "warehouse")
