"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import settings


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    """Directory of the sample tables with 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions, since the jobs have many stages and the inputs are small."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
