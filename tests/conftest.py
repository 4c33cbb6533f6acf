"""Shared fixtures for the Spark session, test data and forcing large-data plans on small inputs."""

import os
from pathlib import Path

import pytest

from reelmine.session import get_session
from tests.support import large_data_plans


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "reelmine-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # These settings speed up the many small jobs in a test run.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def at_scale(spark):
    with large_data_plans(spark):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
