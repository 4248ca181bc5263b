"""Versioned output directories whose files are replaced atomically as a set.

A rerun that writes fewer files must not leave stale files from the previous run. Each run therefore
writes to its own subdirectory, and the ``CURRENT`` pointer file names the latest complete version.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sheetmill import storage

_POINTER_FILE = "CURRENT"


@contextmanager
def new_edition(spark: SparkSession, folder: str, *series: object) -> Iterator[str]:
    """Yield an empty subdirectory that becomes the current version if the block succeeds.

    ``series`` holds path segments, such as a report name and date, that identify the output
    within ``folder``.
    """
    folder = storage.join(storage.qualify_path(spark, folder), *map(str, series))
    with storage.trial_folder(folder) as version_name:
        storage.make_folder(storage.join(folder, version_name))
        yield storage.join(folder, version_name)
    with storage.publishing(storage.join(folder, _POINTER_FILE)) as pointer_file:
        pointer_file.write(version_name.encode())


def get_current_version_dir(spark: SparkSession, folder: str, *series: object) -> str:
    """Return the directory of the latest complete version."""
    folder = storage.join(storage.qualify_path(spark, folder), *map(str, series))
    return storage.join(
        folder, storage.read_bytes(storage.join(folder, _POINTER_FILE)).decode()
    )
