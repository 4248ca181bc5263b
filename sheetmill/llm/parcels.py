"""Shuffle large numbers of small records by packing them into one row per batch and destination.

A corpus can produce one record per word or byte. As individual Spark rows they would take several
times their size, so tasks pack them into compressed binary rows that Spark shuffles by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from sheetmill.llm.arrays import find_runs
from sheetmill.llm.staging import get_shuffle_partitions

SCHEMA = "address int, records long, content binary"
RECORDS_PER_BUCKET = 2_000_000

_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), "records": pa.int64(), "content": pa.binary()}
)


def compute_bucket_count(df: DataFrame, num_records: int) -> int:
    """Return a multiple of the partition count large enough for each bucket to fit task memory."""
    num_partitions = get_shuffle_partitions(df)
    return (num_records // (RECORDS_PER_BUCKET * num_partitions) + 1) * num_partitions


def repartition_by_address(df: DataFrame) -> DataFrame:
    """Assign addresses to partitions round-robin, which causes less skew than hash partitioning."""
    return df.repartitionById(get_shuffle_partitions(df), "address")


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles records into ``buckets`` buckets. ``fields`` maps field names to NumPy dtypes.

    A batch is split at most ``fan_out`` ways to avoid tiny packed rows. With more buckets than
    that, records reach their bucket over multiple shuffle passes, as in a radix sort.
    """

    fields: dict[str, str]
    buckets: int
    fan_out: int = 4096

    def pack(self, bucket: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Pack records into rows matching ``SCHEMA``, addressed for the first shuffle pass."""
        records = np.empty(len(bucket), self._dtype)
        for name, values in {"bucket": bucket, **fields}.items():
            records[name] = values
        return self._wrap(records, self._strides[0])

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle and group packed rows by bucket. Each group's ``address`` is its bucket id."""
        for stride in self._strides[1:]:
            shuffled_df = repartition_by_address(packed_df).sortWithinPartitions(
                "address"
            )
            packed_df = shuffled_df.mapInArrow(partial(self._forward, stride), SCHEMA)
        return repartition_by_address(packed_df).groupBy("address")

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decode packed rows into records, preserving record order within each row."""
        counts = packed["records"].to_pylist()
        record_size = self._dtype.itemsize
        record_bytes = np.empty((sum(counts), record_size), np.uint8)
        offset = 0
        for count, content in zip(counts, packed["content"], strict=True):
            byte_planes = pa.decompress(
                content.as_buffer(), count * record_size, "zstd"
            )
            record_bytes[offset : offset + count] = (
                np.frombuffer(byte_planes, np.uint8).reshape(record_size, count).T
            )
            offset += count
        return record_bytes.ravel().view(self._dtype)

    @property
    def _dtype(self) -> np.dtype:
        return np.dtype([("bucket", "<u4"), *self.fields.items()])

    @property
    def _strides(self) -> list[int]:
        """The number of buckets per address in each shuffle pass."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _wrap(self, records: np.ndarray, stride: int) -> pa.Table:
        """Pack records into one row per address, transposing their bytes to improve compression."""
        address = (records["bucket"] // stride).astype(
            np.min_scalar_type(self.buckets // stride)
        )
        order = np.argsort(address, kind="stable")
        record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
        starts, sizes = find_runs(address[order])
        payloads = [
            pa.compress(
                record_bytes.take(order[start:end], axis=0).T.copy(),
                "zstd",
                asbytes=True,
            )
            for start, end in zip(starts, starts + sizes, strict=True)
        ]
        return pa.table([address[order[starts]], sizes, payloads], schema=_ARROW_SCHEMA)

    def _forward(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._wrap(self.unpack(batch), stride).to_batches()
