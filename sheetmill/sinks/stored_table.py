"""A versioned Parquet table with atomic commits.

Each write goes to its own directory and is committed by publishing a small JSON manifest that lists
the table's Parquet files. Until then readers see the previous version, even if the write fails.
Committed files are never modified or deleted. Concurrency control is optimistic: when multiple
writers start from the same version, one commits and the others raise :class:`ConcurrentWriteError`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sheetmill import storage
from sheetmill.functions.columns import column, quote_identifier


class BatchId(NamedTuple):
    """Idempotency key for a write, so that replaying it after a restart is a no-op.

    Batch numbers must be strictly increasing for each source.
    """

    source: str
    number: int = 0


class ConstraintViolationError(ValueError):
    """Raised when a write would violate a NOT NULL constraint."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since the base version was read."""


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``files`` maps relative paths to file sizes."""

    number: int
    schema: str
    required: list[str] = field(default_factory=list)
    files: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @cached_property
    def struct(self) -> StructType:
        """The table schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    def includes(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class StoredTable:
    """A table stored at ``path``. The first write creates the table and sets its schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self._data = storage.join(self.path, "data")
        self._versions = storage.join(self.path, "versions")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        manifest_name = self._latest_name()
        if manifest_name is None:
            return None
        return Version(
            **json.loads(
                storage.read_bytes(storage.join(self._versions, manifest_name))
            )
        )

    def current_or_new(self, schema: StructType) -> Version:
        """Return the latest committed version, or an empty one with ``schema`` if none exists."""
        return self.current() or Version(0, schema.toNullable().toDDL())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self.scan(version, version.files)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` if no commit exists."""
        version = self.current() or Version(0, schema)
        return self.scan(version, version.files)

    def scan(self, version: Version, files: Iterable[str]) -> DataFrame:
        """Read the given data files using the schema of ``version``."""
        paths = [storage.escape_glob(storage.join(self._data, name)) for name in files]
        if not paths:
            return self.spark.createDataFrame([], version.struct).limit(0)
        return self.spark.read.schema(version.struct).parquet(*paths)

    def overwrite(self, rows: DataFrame, required: Collection[str] = ()) -> int:
        """Overwrite the table and return the row count. Columns in ``required`` are NOT NULL."""
        base_version = self.current_or_new(rows.schema)
        schema = rows.schema.toNullable().toDDL()
        return self.commit(
            replace(base_version, schema=schema, required=list(required), files={}),
            rows,
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append ``rows`` without rewriting existing files and return the number of rows added."""
        base_version = self.current_or_new(rows.schema)
        return (
            0
            if base_version.includes(batch)
            else self.commit(base_version, rows, batch=batch)
        )

    def commit(
        self,
        base_version: Version,
        rows: DataFrame,
        get_stale_files: Callable[
            [Collection[str]], Collection[str]
        ] = lambda new_files: (),
        batch: BatchId | None = None,
        partition_col: str | None = None,
    ) -> int:
        """Commit ``rows`` on top of ``base_version`` and return the number of rows written.

        ``get_stale_files`` receives the new files and returns the existing files to drop from the
        new version. If ``partition_col`` is set, the output is partitioned by that column into
        ``_part=<value>`` subdirectories.
        """
        with storage.trial_folder(self._data) as write_dir:
            row_count = self._write(
                base_version, rows, storage.join(self._data, write_dir), partition_col
            )
            file_sizes = storage.list_files(
                storage.join(self._data, write_dir), recursive=True
            )
            new_files = {
                f"{write_dir}/{name}": size
                for name, size in file_sizes.items()
                if row_count
                and name.endswith(".parquet")
                and not name.startswith("_temporary")
            }
            stale_files = set(get_stale_files(new_files))
        version = replace(
            base_version,
            number=base_version.number + 1,
            files={
                name: size
                for name, size in base_version.files.items()
                if name not in stale_files
            }
            | new_files,
            batches=base_version.batches
            | ({batch.source: batch.number} if batch else {}),
        )
        manifest_path = storage.join(self._versions, _version_file_name(version.number))
        if not storage.write_if_absent(
            self.spark, manifest_path, json.dumps(asdict(version)).encode()
        ):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {base_version.number}"
            )
        return row_count

    def superseded_files(self) -> list[str]:
        """List Parquet files not referenced by the current version, for a retention policy."""
        version = self.current()
        all_files = storage.list_files(self._data, recursive=True)
        unreferenced = all_files.keys() - (version.files.keys() if version else set())
        return sorted(
            storage.join(self._data, name)
            for name in unreferenced
            if name.endswith(".parquet")
        )

    def _latest_name(self) -> str | None:
        names = storage.list_files(self._versions)
        return max((name for name in names if name.endswith(".json")), default=None)

    def _write(
        self,
        base_version: Version,
        rows: DataFrame,
        output_dir: str,
        partition_col: str | None,
    ) -> int:
        schema = base_version.struct
        if sorted(rows.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.path} has the columns {schema.names}, not {rows.columns}"
            )
        if rows.schema.simpleString() != schema.simpleString():
            rows = rows.select(
                *[column(f.name).cast(f.dataType).alias(f.name) for f in schema]
            )
        has_null_sql = (
            " OR ".join(
                f"{quote_identifier(name)} IS NULL" for name in base_version.required
            )
            or "false"
        )
        observation = Observation()
        rows = rows.observe(
            observation, expr("count(*) AS n"), expr(f"count_if({has_null_sql}) AS bad")
        )
        if partition_col:
            rows.withColumn("_part", column(partition_col)).write.partitionBy(
                "_part"
            ).parquet(output_dir)
        else:
            rows.write.parquet(output_dir)
        metrics = observation.get
        if metrics["bad"]:
            raise ConstraintViolationError(
                f"{metrics['bad']} rows have a null in {base_version.required}"
            )
        return metrics["n"]


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
