"""Read folders into DataFrames with ``file_name`` and ``content`` columns.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``. A report
run must account for every file, so a single task lists the files and they are then read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill import storage
from sheetmill.session import ship_package

LISTING_SCHEMA = "file_name string, size bigint"

# Workbooks are compressed and slow to parse, so a task gets far fewer bytes than in a table scan.
_BYTES_PER_TASK = 2 << 20
_MAX_TASKS_PER_CORE = 32
_BYTES_PER_BATCH = 1 << 20
_NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileSet:
    """A listing of file names and sizes from one folder, with the file count and total size."""

    folder: str
    listing: DataFrame
    count: int
    size: int

    @classmethod
    def record(cls, folder: str, listing: DataFrame) -> FileSet:
        """Materialize ``listing`` so that its job runs only once, and return it as a file set."""
        listing, metrics = storage.materialize_with_metrics(
            listing, n=F.count("*"), size=F.sum("size")
        )
        return cls(folder, listing, metrics["n"], metrics["size"] or 0)

    def load(self) -> DataFrame:
        """Read the files in parallel into a DataFrame of ``file_name`` and ``content``.

        ``content`` is null if a file was deleted after listing or read permission is denied.
        """
        spark = self.listing.sparkSession
        folder = self.folder
        ship_package(spark)
        num_cores = spark.sparkContext.defaultParallelism
        tasks_per_core = min(
            1 + self.size // (num_cores * _BYTES_PER_TASK), _MAX_TASKS_PER_CORE
        )
        names_df = self.listing.select("file_name")
        if self.count > 1:
            names_df = names_df.repartition(min(num_cores * tasks_per_core, self.count))
        return names_df.mapInArrow(
            lambda batches: _read_file_batches(folder, batches),
            "file_name string, content binary",
        )


def list_folder(spark: SparkSession, folder: str, suffix: str = "") -> FileSet:
    """List files ending in ``suffix``, non-recursively. A missing folder is treated as empty."""
    folder = storage.qualify_path(spark, folder)
    ship_package(spark)

    def list_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matching_files = (
            file for file in storage.iter_files(folder) if file[0].endswith(suffix)
        )
        for files in batched(matching_files, _NAMES_PER_BATCH):
            yield pa.record_batch(list(zip(*files)), names=["file_name", "size"])

    return FileSet.record(
        folder, spark.range(1, numPartitions=1).mapInArrow(list_batches, LISTING_SCHEMA)
    )


def read_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read the ``file_name`` and ``content`` of the files listed by :func:`list_folder`."""
    return list_folder(spark, folder, suffix).load()


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a table of files across all cores if it has fewer input files than cores."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if len(files_df.inputFiles()) >= num_cores
        else files_df.repartition(num_cores, "file_name")
    )


def _read_file_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("file_name")
        contents = []
        buffered_bytes = 0
        for num_processed, name in enumerate(names.to_pylist(), 1):
            try:
                contents.append(storage.read_bytes(storage.join(folder, name)))
                buffered_bytes += len(contents[-1])
            except (FileNotFoundError, PermissionError):
                contents.append(None)
            if buffered_bytes >= _BYTES_PER_BATCH or num_processed == len(names):
                columns = [
                    names[num_processed - len(contents) : num_processed],
                    pa.array(contents, pa.binary()),
                ]
                yield pa.record_batch(columns, names=["file_name", "content"])
                contents, buffered_bytes = [], 0
