"""Shared fixtures for the Spark session, data directories and built-in job results."""

import os
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.queries.catalog import discover_jobs
from starloom.runtime.session import build_session
from tests.support.frames import to_multiset
from tests.support.messy_shop import write_messy_archive


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small archive dominated by hot keys, nulls and invalid values."""
    archive_dir = tmp_path_factory.mktemp("messy")
    write_messy_archive(archive_dir)
    return str(archive_dir)


@pytest.fixture(scope="module", params=["messy_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if marker := metafunc.definition.get_closest_marker("jobs"):
        metafunc.parametrize("job", marker.args)


@pytest.fixture(scope="module")
def started_jobs(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the jobs for a module's selected tests concurrently, as they mostly idle on small data."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = [
        item.callspec.params["job"]
        for item in module_tests
        if item.get_closest_marker("jobs")
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: to_multiset(job(spark, data_dir)), discover_jobs()[name]
            )
            for name in dict.fromkeys(job_names)
        }


@pytest.fixture
def result(job: str, started_jobs: dict[str, Future]) -> Counter:
    """The output rows of a built-in job named in the test's `jobs` marker, run on `data_dir`."""
    return started_jobs[job].result()
