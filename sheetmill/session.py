"""Helpers for creating Spark sessions and shipping this package to executors."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill import storage

Result = TypeVar("Result")

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def build_session(app_name: str = "sheetmill") -> SparkSession:
    """Get or create the session for a CLI run. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the Spark config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. Repeat calls for a context are no-ops."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        scratch_dir = storage.new_scratch_path(spark, "code")
        zip_path = storage.join(
            scratch_dir, f"sheetmill-{scratch_dir.rsplit('/', 1)[1]}.zip"
        )
        storage.make_folder(scratch_dir)
        with storage.publishing(zip_path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        context.addPyFile(zip_path)
        _shipped_contexts.add(context)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        inherit = inheritable_thread_target
        futures = [pool.submit(copy_context().run, inherit(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
