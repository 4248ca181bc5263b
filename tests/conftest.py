"""Shared fixtures for all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_empty_tables, write_odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local SparkSession in a daylight saving time zone; results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Directory of the sample tables at the smallest scale factor."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=["usual", "odd", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Directory of sample, edge-case (nulls, ties and boundary values) or empty tables."""
    if request.param == "usual":
        return str(data_root / "sf0.01")
    output_dir = tmp_path_factory.mktemp(request.param)
    write_tables = write_odd_tables if request.param == "odd" else write_empty_tables
    write_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)
