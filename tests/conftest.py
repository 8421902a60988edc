"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from farelake.session import get_session
from farelake.sources.code_lists import get_standard_codes
from farelake.sources.store import Store
from tests.builders import generate_city_trips, write_data_folder
from tests.comparison import City
from tests.odd_rows import EDGE_CASE_TRIPS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with task retries, in a time zone whose DST must not affect results."""
    session = get_session(
        {
            "spark.master": "local[*, 2]",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def codes(spark):
    return get_standard_codes(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session", params=["built", "sample"])
def city(request, spark, samples, tmp_path_factory) -> City:
    """Provide a small synthetic dataset with edge cases and many duplicates, or the sample data."""
    if request.param == "sample":
        return City.read(samples / "sf0.01")
    folder = tmp_path_factory.mktemp("city")
    write_data_folder(folder, staged_trips=generate_city_trips(1500) + EDGE_CASE_TRIPS)
    return City.read(folder)
