"""Structured Streaming file sources for landing folders."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sheetmill import storage
from sheetmill.session import unless_set
from sheetmill.sinks.stored_table import BatchId

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark's file listing launches one task per file in a micro-batch.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

BatchHandler = Callable[[DataFrame, BatchId], object]


@dataclass(frozen=True)
class Feed:
    """A landing folder and its ingestion settings.

    By default a job processes the available files and stops. Set ``every`` to a trigger interval
    such as ``"1 minute"`` to keep polling. ``files_per_batch`` splits a backlog into micro-batches.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Return a streaming DataFrame of the incoming files, which must match ``schema``."""
        # By default, Spark ignores files modified more than a week before the newest one.
        reader = (
            spark.readStream.format(file_format)
            .schema(schema)
            .option("maxFileAge", "36500d")
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(str(self.folder))

    def run(
        self,
        stream_df: DataFrame,
        output_dir: str,
        handler: BatchHandler,
        output_mode: str = "append",
        conf: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``handler`` on each micro-batch, resuming from the checkpoint in ``output_dir``.

        After a restart, the last micro-batch may be replayed with the same rows and batch ID.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with storage.scratch_scope():
                handler(batch_df, BatchId("feed", batch_number))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", storage.join(output_dir, "checkpoint"))
            .trigger(**trigger)
        )
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
        }
        with unless_set(spark, listing_conf | dict(conf or {})):
            query = writer.start()
        query.awaitTermination()

    def run_stateful(
        self,
        stream_df: DataFrame,
        output_dir: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Like :meth:`run`, for stateful queries such as aggregation or deduplication.

        State is stored in RocksDB rather than on the heap. Each micro-batch is materialized first,
        so state is updated exactly once however often ``handler`` reads the rows. This also lets
        the handler's joins use adaptive query execution, which a stateful query's session disables.
        """
        spark = stream_df.sparkSession

        def materialize_and_process(batch_df: DataFrame, batch_id: BatchId) -> None:
            handler(storage.materialize(batch_df, spark), batch_id)

        self.run(
            stream_df,
            output_dir,
            materialize_and_process,
            output_mode,
            _ROCKSDB_STATE_CONF,
        )
