"""File I/O and scratch space on the cluster's shared storage."""

from __future__ import annotations

import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any, BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*|)", re.S
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Matches the temporary file names that :func:`publishing` uses for in-progress writes.
TEMP_FILE_PATTERN = r"^\.[0-9a-f]{32}\.tmp$"

_LOCAL_FS = fs.LocalFileSystem()

_staging_folders: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so Spark and Python tasks resolve it alike."""
    path = str(path)
    if _URI_PATTERN.fullmatch(path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"paths on {default_fs} must be absolute: {path}")
    return default_fs.rstrip("/") + path


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder below the cluster's ``spark.checkpoint.dir``.

    A session on one machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetmill-"))
        root = sc.getCheckpointDir()
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    return join(qualify_path(spark, root), "sheetmill", sc.applicationId, name)


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path registered for cleanup by any enclosing :func:`scratch_scope`."""
    folder = new_scratch_path(spark, label)
    if (staging_folders := _staging_folders.get()) is not None:
        staging_folders.append(folder)
    return folder


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, using ``read_session`` if given.

    This truncates the lineage, survives executor loss and gives the planner size statistics.
    """
    spark = read_session or df.sparkSession
    folder = new_staging_path(spark, "stage")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data that :func:`materialize` staged inside this context.

    DataFrames built inside the context must not be used after it exits.
    """
    staging_folders: list[str] = []
    token = _staging_folders.set(staging_folders)
    try:
        yield
    finally:
        _staging_folders.reset(token)
        for folder in staging_folders:
            _remove_temp_folder(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


@cache
def _get_remote_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None or uri["scheme"] == "file":
        return _LOCAL_FS, os.path.abspath(uri["path"] if uri else path)
    filesystem, root = _get_remote_filesystem(uri["scheme"], uri["authority"] or "")
    return filesystem, root.rstrip("/") + uri["path"].rstrip("/")


def list_files(folder: str, recursive: bool = False) -> dict[str, int]:
    """Return file sizes keyed by relative path. A missing ``folder`` is treated as empty."""
    filesystem, base = _resolve_filesystem(folder)
    file_infos = filesystem.get_file_info(fs.FileSelector(base, True, recursive))
    return {
        info.path[len(base) + 1 :]: info.size for info in file_infos if info.is_file
    }


def iter_files(folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file in ``folder``, lazily on a local file system."""
    filesystem, base = _resolve_filesystem(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from list_files(folder).items()
    elif os.path.isdir(base):
        with os.scandir(base) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    if entry.is_file():
                        yield os.fsencode(entry.name).decode(
                            errors="replace"
                        ), entry.stat().st_size


def list_names(folder: str) -> list[str]:
    """Return the sorted names of the files and subfolders in ``folder``."""
    filesystem, base = _resolve_filesystem(folder)
    return sorted(
        info.base_name for info in filesystem.get_file_info(fs.FileSelector(base))
    )


def make_folder(folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)


def read_bytes(path: str) -> bytes:
    """Read an entire file as bytes."""
    filesystem, path = _resolve_filesystem(path)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


@contextmanager
def publishing(path: str, drafts: str = "") -> Iterator[BinaryIO]:
    """Open an output stream to a temporary file, and move the file to ``path`` on success.

    Each attempt uses a unique file name, so task retries and speculative execution are safe.
    ``drafts`` optionally names a sibling folder of ``path`` to hold the temporary file.
    """
    filesystem, final_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(final_path), drafts, f".{uuid.uuid4().hex}.tmp"
    )
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        filesystem.move(temp_path, final_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Write a small file unless ``path`` exists, and return whether it was written.

    If callers race for the same path, only one succeeds.
    """
    parent, name = posixpath.split(path)
    with draft_folder(parent) as temp_folder:
        temp_path = join(parent, temp_folder, name)
        with publishing(temp_path) as stream:
            stream.write(content)
        filesystem, final_path = _resolve_filesystem(path)
        if not isinstance(filesystem, fs.LocalFileSystem):
            # Unlike Arrow's move, Hadoop's rename does not overwrite an existing file.
            source, target = map(
                spark._jvm.org.apache.hadoop.fs.Path, (temp_path, path)
            )
            return target.getFileSystem(spark._jsc.hadoopConfiguration()).rename(
                source, target
            )
        try:
            os.link(_resolve_filesystem(temp_path)[1], final_path)
        except FileExistsError:
            return False
        return True


@contextmanager
def draft_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary folder in ``parent``, yield its name and delete it on exit.

    This also cleans up any partial files that killed tasks left in the folder.
    """
    name = f".drafts-{uuid.uuid4().hex}"
    make_folder(join(parent, name))
    try:
        yield name
    finally:
        _remove_temp_folder(join(parent, name))


@contextmanager
def trial_folder(parent: str) -> Iterator[str]:
    """Yield a unique folder name in ``parent``, and delete that folder if the block raises."""
    name = uuid.uuid4().hex
    try:
        yield name
    except Exception:
        _remove_temp_folder(join(parent, name))
        raise


def _remove_temp_folder(folder: str) -> None:
    """Delete a folder, best effort. Only use on randomly named paths this process generated."""
    filesystem, path = _resolve_filesystem(folder)
    with suppress(OSError):
        filesystem.delete_dir(path)
