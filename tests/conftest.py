"""Shared fixtures for the Spark session, test extracts and an empty warehouse."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chatyard.session import local_session
from chatyard.warehouse.database import Warehouse
from tests.awkward import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["default", "lenient and far east"])
def any_session(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Provide the default session and one with alternative settings that must not affect results."""
    if request.param == "default":
        return spark
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the ``sample``, ``awkward`` (edge-case) and ``empty`` extract directories."""
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": write_extracts(tmp_path_factory.mktemp("awkward")),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="module")
def run_ahead(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Submit ``func(**params)`` to a thread pool for every selected test case in a module.

    Small jobs spend most of their time waiting, so this is several times faster. Each test gets its
    result by calling the returned function with the same parameters.
    """
    pool = ThreadPoolExecutor(6)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]

    def submit_cases(func: Callable) -> Callable:
        futures: dict[frozenset, Future] = {
            frozenset(case.items()): pool.submit(func, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)
